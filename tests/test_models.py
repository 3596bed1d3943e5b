"""The additive response-time model and the clock-offset comparison, checked by brute force."""

import numpy as np

from emberline.functions.text import PERIOD_LABELS
from emberline.operators import analytics, clean
from emberline.plans import compare, nyc


def test_additive_model_matches_full_least_squares(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    facts = analytics.with_period(clean.nyc_facts(nyc.records(spark, data_dir), ["incident_borough"]))
    pdf = facts.where("incident_borough is not null").select("period", "incident_borough", "response_time").toPandas()
    periods = sorted(pdf.period.unique())
    boroughs = sorted(pdf.incident_borough.unique())
    x = np.zeros((len(pdf), len(periods) + len(boroughs) - 1))
    for i, (p, b) in enumerate(zip(pdf.period, pdf.incident_borough)):
        x[i, periods.index(p)] = 1
        if b != boroughs[0]:
            x[i, len(periods) + boroughs.index(b) - 1] = 1
    coef, *_ = np.linalg.lstsq(x, pdf.response_time.to_numpy(), rcond=None)
    want = {("period", p): coef[i] for i, p in enumerate(periods)}
    want[("borough", boroughs[0])] = 0.0
    want.update({("borough", b): coef[len(periods) + i] for i, b in enumerate(boroughs[1:])})
    got = {(r.term, r.level): r.coefficient for r in nyc.response_time_model(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-8, k


def test_offset_of_one_period_shifts_la_means_by_one_period(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    plain = {r.period: r.la_avg for r in compare.city_period_comparison(spark, data_dir).collect()}
    shifted = {r.period: r.la_avg for r in compare.city_period_comparison(spark, data_dir, offset_minutes=120).collect()}
    for i, label in enumerate(PERIOD_LABELS):
        before = PERIOD_LABELS[i - 1]
        assert abs(shifted[label] - plain[before]) < 1e-12


def test_local_time_follows_daylight_saving(spark, scratch):
    import datetime as dt

    from emberline.sources.schemas import LA_INCIDENTS
    from tests.fixtures import NYC_FIXTURE, nyc_rows

    # Made-up LA units: the same GMT clocks landed in winter and in summer.
    la_data = []
    for seq, (created, on_scene, landed) in enumerate(
        [
            ("20:30:00.000", "20:35:00.000", dt.datetime(2024, 1, 15, 23, 0)),
            ("21:30:00.000", "21:36:00.000", dt.datetime(2024, 7, 15, 23, 0)),
        ]
    ):
        rec = {f.name: None for f in LA_INCIDENTS.fields}
        rec.update(seq=seq, incident_number=f"X{seq}", dispatch_sequence="1", station="FS-001",
                   incident_creation_time_gmt=created, on_scene_time_gmt=on_scene, fetched_at=landed)
        la_data.append(tuple(rec[f.name] for f in LA_INCIDENTS.fields))
    spark.createDataFrame(la_data, LA_INCIDENTS).write.parquet(f"{scratch}/la_incidents.parquet")
    nyc_rows(spark, NYC_FIXTURE).write.parquet(f"{scratch}/nyc_incidents.parquet")
    got = {r.period: (r.la_fires, r.la_avg) for r in compare.city_comparison_local_time(spark, scratch).collect() if r.la_fires}
    # 20:30 GMT is 12:30 PST in January; 21:30 GMT is 14:30 PDT in July.
    assert got == {"12:00 - 13:59": (1, 5.0), "14:00 - 15:59": (1, 6.0)}
