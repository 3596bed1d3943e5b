"""Studies of fires, histories and audits against plain Python over the same tables."""

import itertools
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberline.operators import names
from emberline.plans import measures, nyc, reports, studies
from tests.compare import same_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def instant(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})?", text):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def table(spark, df):
    return [r.asDict() for r in df.collect()]


def equal(got, want):
    ok, message = same_rows([tuple(r) for r in got.collect()], want)
    assert ok, message


def day_of(text):
    try:
        return date.fromisoformat(text) if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "") else None
    except ValueError:
        return None


def test_fires_waiting_at_once(spark, folder):
    waits = defaultdict(list)
    for r in table(spark, measures.incidents(spark, folder, ["incident_borough", studies.CALL, studies.ARRIVAL])):
        a, b = instant(r[studies.CALL]), instant(r[studies.ARRIVAL])
        if r["incident_borough"] is not None and a and b and b > a:
            waits[r["incident_borough"]].append((a, b))
    want = Counter()
    for borough, spans in waits.items():
        marks = sorted({t for s in spans for t in s})
        for a, b in itertools.pairwise(marks):
            if n := sum(s <= a and b <= e for s, e in spans):
                want[borough, n] += (b - a).total_seconds() / 60
    equal(studies.fires_waiting_at_once(spark, folder), [(*k, v) for k, v in want.items()])


def test_arrival_with_unreached_fires(spark, folder):
    last = {}
    for r in table(spark, nyc.records(spark, folder).where("incident_classification_group = 'Structural Fires'")):
        if r["starfire_incident_id"] not in last or last[r["starfire_incident_id"]]["seq"] < r["seq"]:
            last[r["starfire_incident_id"]] = r
    by_period = defaultdict(list)
    for r in last.values():
        call, end = instant(r[studies.CALL]), r["fetched_at"] if r[studies.ARRIVAL] is None else instant(r[studies.ARRIVAL])
        if call and end and end >= call:
            hour = call.hour // 2 * 2
            by_period[f"{hour:02d}:00 - {hour + 1:02d}:59"].append(((end - call).total_seconds() / 60, r[studies.ARRIVAL] is not None))
    want = []
    for period, times in by_period.items():
        share, found = 1.0, {}
        for u in sorted({t for t, reached in times if reached}):
            share *= 1 - sum(t == u and reached for t, reached in times) / sum(t >= u for t, _ in times)
            for q in (0.5, 0.1):
                if share <= q + 1e-9:
                    found.setdefault(q, u)
        want.append((period, len(times), sum(not reached for _, reached in times), found.get(0.5), found.get(0.1)))
    equal(studies.arrival_with_unreached_fires(spark, folder), want)


def test_rolling_percentiles_are_exact_for_few_fires(spark, folder):
    fires = [(r["incident_borough"], day_of(r["date"]), r["response_time"]) for r in table(spark, measures.incidents(spark, folder, ["incident_borough"]))]
    fires = [f for f in fires if f[0] is not None and f[1]]
    last, windows = max(d for _, d, _ in fires), defaultdict(list)
    for borough, day, minutes in fires:
        for k in range(28):
            if day + timedelta(days=k) <= last:
                windows[borough, day + timedelta(days=k)].append(minutes)
    pick = lambda v, q: sorted(v)[math.ceil(round(q * len(v), 6)) - 1]
    equal(studies.rolling_response_percentiles(spark, folder), [(*k, len(v), pick(v, 0.5), pick(v, 0.9)) for k, v in windows.items()])


def test_cut_series_equals_trying_every_cutting():
    def cost(counts, starts):
        ends = [*starts[1:], len(counts)]
        sums = [(sum(counts[a:b]), b - a) for a, b in zip(starts, ends)]
        return sum(-2 * s * math.log(s / n) if s else 0.0 for s, n in sums) + 3 * math.log(len(counts)) * (len(starts) - 1)

    rng = np.random.default_rng(1)
    for trial in range(30):
        counts = np.concatenate([rng.poisson(m, rng.integers(2, 7)) for m in rng.choice([0, 1, 6, 20], 3)])
        days = len(counts)
        cuttings = [[0, *c] for k in range(days // 3) for c in itertools.combinations(range(3, days - 2), k) if all(b - a >= 3 for a, b in itertools.pairwise(c))]
        want = min(cuttings, key=lambda c: (round(cost(counts, c), 8), len(c), c))
        assert studies.cut_series(counts, 3) == want, counts


def test_daily_fire_shifts_cover_all_days(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = table(spark, studies.daily_fire_shifts(spark, folder))
    totals = {r["neighborhood"]: r["fires"] for r in table(spark, measures.avg_daily_fires_by_borough(spark, folder))}
    for borough, parts in itertools.groupby(sorted(got, key=lambda r: (r["neighborhood"], r["first_day"])), key=lambda r: r["neighborhood"]):
        parts = list(parts)
        assert sum(p["fires"] for p in parts) == totals.pop(borough)
        assert all(b["first_day"] - a["last_day"] == timedelta(days=1) for a, b in itertools.pairwise(parts))
    assert not totals and len({r["last_day"] for r in got if r["last_day"] == max(x["last_day"] for x in got)}) == 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        left = [i + 1]
        for j, y in enumerate(b):
            left.append(min(left[-1] + 1, row[j + 1] + 1, row[j] + (x != y)))
        row = left
    return row[-1]


def test_alike_pairs_lose_none(spark):
    rng = np.random.default_rng(4)
    texts = {"".join(rng.choice(list("ABC"), n)) for n in range(1, 16) for _ in range(12)}
    want = {frozenset((a, b)) for a, b in itertools.combinations(texts, 2) if 5 * edit_distance(a, b) <= max(len(a), len(b))}
    got = names.alike_pairs(spark.createDataFrame([(t,) for t in texts], "name string"))
    assert {frozenset(r) for r in got.collect()} == want and want


def test_borough_spellings(spark, folder):
    fires = Counter(r["incident_borough"] for r in table(spark, nyc.clean.nyc_facts(nyc.records(spark, folder), ["incident_borough"])))
    fires.pop(None, None)
    clean = {n: re.sub("[ \t\r\n]+", " ", n.strip(" \t\r\n")).upper() for n in fires}
    forms = Counter()
    for n, c in fires.items():
        forms[clean[n]] += c
    group = {f: {f} for f in forms}
    for a, b in itertools.combinations(forms, 2):
        if 5 * edit_distance(a, b) <= max(len(a), len(b)) and group[a] is not group[b]:
            group[a] |= group[b]
            for f in group[b]:
                group[f] = group[a]
    want = [(n, c, min(group[clean[n]], key=lambda f: (-forms[f], f)), sum(forms[f] for f in group[clean[n]])) for n, c in fires.items()]
    equal(studies.borough_spellings(spark, folder), want)


def test_city_difference_interval(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rng = np.random.default_rng(5)
    both = [defaultdict(list), defaultdict(list)]
    for side, df in zip(both, (measures.incidents(spark, folder, []), measures.first_arrival(spark, folder))):
        for r in table(spark, measures.analytics.with_period(df)):
            side[r["period"]].append(r["response_time"])
    got = table(spark, studies.city_difference_interval(spark, folder))
    assert {r["period"] for r in got} == both[0].keys() & both[1].keys()
    for r in got:
        a, b = (np.array(side[r["period"]]) for side in both)
        assert (r["nyc_incidents"], r["la_incidents"]) == (len(a), len(b)) and r["diff"] == pytest.approx(a.mean() - b.mean())
        if min(len(a), len(b)) < 20:
            assert r["low"] is None and r["high"] is None
            continue
        drawn = sorted(rng.choice(a, len(a)).mean() - rng.choice(b, len(b)).mean() for _ in range(4000))
        assert drawn[40] < r["low"] < drawn[160] and drawn[3840] < r["high"] < drawn[3960]


def test_fires_history_in_batches(spark, data_root, scratch):
    recs = nyc.records(spark, f"{data_root}/sf0.001")
    columns = ["date", "time", "response_time", "incident_borough"]
    facts = sorted(table(spark, nyc.clean.nyc_facts(recs, ["starfire_incident_id", "incident_borough", "fetched_at"])), key=lambda r: r["seq"])
    versions = defaultdict(list)
    for r in facts:
        known = versions[r["starfire_incident_id"]]
        if not known or [known[-1][1][c] for c in columns] != [r[c] for c in columns]:
            known.append([r["seq"], r])
    want = [
        (i, k + 1, s, known[k + 1][0] if k + 1 < len(known) else None, r["fetched_at"], *(r[c] for c in columns))
        for i, known in versions.items() for k, (s, r) in enumerate(known)
    ]
    cut = facts[len(facts) // 2]["seq"]
    for part in (F.col("seq") < cut, F.col("seq") >= cut - 50, F.lit(True)):
        folder = f"{scratch}/{abs(hash(str(part)))}"
        recs.where(part).write.parquet(f"{folder}/nyc_incidents.parquet")
        got = nyc.nyc_fires_history(spark, folder, f"{scratch}/out")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
    assert len(want) > len(versions)


def test_saved_report_audit(spark, folder):
    facts = table(spark, measures.analytics.with_period(nyc.clean.nyc_facts(nyc.records(spark, folder), ["incident_borough", "fetched_at"])))
    units = table(spark, measures.analytics.with_period(measures.clean.la_facts(measures.la.records(spark, folder), ["fetched_at"])))
    written = {r["report_id"]: r["written_at"] for r in table(spark, spark.read.parquet(f"{folder}/saved_reports.parquet"))}
    entries = [(r["report_id"], r["line_no"], "fires", r["neighborhood"], r["num_fires"]) for r in table(spark, reports.report_section_scan(spark, folder))]
    entries += [(r["report_id"], r["line_no"], r["city"].lower(), r["period"], r["avg_minutes"]) for r in table(spark, reports.report_period_scan(spark, folder))]
    want = []
    for report, line, section, label, saved in entries:
        rows, key = (units, "period") if section == "la" else (facts, "incident_borough" if section == "fires" else "period")
        values = [r["response_time"] for r in rows if r[key] == label and r["fetched_at"] <= written[report]]
        value = float(len(values)) if section == "fires" else sum(values) / len(values) if values else None
        want.append((report, line, section, label, saved, value, None if saved is None or value is None else abs(saved - value) <= 0.005001))
    equal(reports.saved_report_audit(spark, folder), want)
