"""One absurd duration must not end a run: it counts in its group's mean like any other number."""

import pytest
from pyspark.sql import functions as F

from emberline.plans import measures, nyc, reports, streams
from emberline.sources.schemas import LA_INCIDENTS, NYC_INCIDENTS


@pytest.fixture()
def folder(spark, scratch):
    fire = {
        "incident_classification_group": "Structural Fires", "valid_incident_rspns_time_indc": "Y", "incident_borough": "EAST",
        "first_activation_datetime": "2024-05-01T10:00:00.000", "page_no": 0, "pos": 0,
    }
    # Made-up seconds, two of them beyond any duration.
    rows = [{**fire, "seq": i, "starfire_incident_id": str(i), "incident_response_seconds_qy": s} for i, s in enumerate(["1e20", "300", "9" * 20, "60"])]
    rows.append({**rows[1], "seq": 9, "first_activation_datetime": "2024-05-01T12:00:00.000"})
    spark.createDataFrame([tuple(r.get(c) for c in NYC_INCIDENTS.fieldNames()) for r in rows], NYC_INCIDENTS).write.parquet(f"{scratch}/nyc_incidents.parquet")
    spark.createDataFrame([], LA_INCIDENTS).write.parquet(f"{scratch}/la_incidents.parquet")
    return scratch


def test_means_in_batch_stream_and_report(spark, folder):
    want = {"10:00 - 11:59": pytest.approx((1e20 + 1e20 + 360) / 240), "12:00 - 13:59": 5.0}
    for job in (nyc.avg_response_by_period, streams.incremental_ingest):
        assert {r["period"]: r["avg_response_time"] for r in job(spark, folder).collect()} == want
    assert nyc.nyc_incident_load(spark, folder).count() == 5
    lines = [r.line for r in reports.fire_report_build(spark, folder).collect()]
    assert "12:00 - 13:59: 5.00 minutes" in lines and any(x.startswith("10:00 - 11:59: 8333333333") for x in lines)
    assert nyc.response_time_model(spark, folder).where(F.col("term") == "period").count() == 2
    assert measures.time_of_day_effect(spark, folder).first().facts == 5
