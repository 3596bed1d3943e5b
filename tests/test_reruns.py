"""Loads that run again: what earlier runs stored stays, goes or continues as it should."""

import pytest
from pyspark.sql import functions as F

from emberline.functions.clock import clock_micros
from emberline.operators import reports as rep
from emberline.plans import la, landing, nyc
from emberline.sources.report_files import append_section, read_report

LA = "seq long, incident_creation_time_gmt string, on_scene_time_gmt string, unit_type string, station string"
NYC = (
    "seq long, page_no long, starfire_incident_id string, incident_classification_group string, "
    "valid_incident_rspns_time_indc string, first_activation_datetime string, incident_response_seconds_qy string, "
    "incident_borough string, zipcode string"
)


def nyc_row(seq, seconds):
    return (seq, 0, str(seq), "Structural Fires", "Y", "2024-01-01T10:00:00.000", seconds, "OLD TOWN", "00001")


def test_second_la_load_keeps_earlier_rejects(spark, scratch):
    for seq in (1, 2):
        la.load_la(spark, spark.createDataFrame([(seq, "bad", "10:00:00.0", "ENG", "FS-1")], LA), scratch)
    stored = spark.read.parquet(f"{scratch}/rejects")
    assert sorted((r.city, r.seq, r.reason) for r in stored.collect()) == [("la", 1, "bad_creation"), ("la", 2, "bad_creation")]


def test_clean_nyc_reload_leaves_no_rejects(spark, scratch):
    nyc.load_nyc(spark, spark.createDataFrame([nyc_row(1, "abc"), nyc_row(2, "60")], NYC), scratch)
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1
    nyc.load_nyc(spark, spark.createDataFrame([nyc_row(2, "60")], NYC), scratch)
    assert spark.read.parquet(f"{scratch}/rejects").count() == 0


def test_numbering_after_an_empty_landing_and_over_two(spark, scratch):
    pages = "file_id long, city string, fetch_no long, http_status int, body string"

    def land(name, body, city):
        spark.createDataFrame([(1, city, 1, 200, body)], pages).write.parquet(f"{scratch}/{name}/feed_pages.parquet")
        return f"{scratch}/{name}"

    record = '{"on_scene_time_gmt": "10:00:00.0"}'
    empty, two = land("a", "[]", "la"), land("b", f"[{record}, {record}]", "la")
    out = f"{scratch}/out"
    landing.landing_append_records(spark, empty, out)
    landing.landing_append_records(spark, two, out)
    assert sorted(r.seq for r in landing.landing_append_records(spark, two, out).collect()) == [0, 1, 2, 3]

    fetched = land("c", '[[{"starfire_incident_id": "x"}], [], [{"starfire_incident_id": "y"}]]', "nyc")
    for _ in range(2):
        landing.landing_append_page(spark, fetched, out)
    stored = spark.read.json(f"{out}/nyc_landing").select("page_no", "seq").collect()
    assert sorted(map(tuple, stored)) == [(0, 0), (2, 1), (3, 2), (5, 3)]


def test_missing_landing_table_is_empty(spark, scratch):
    assert landing.scan_or_empty(spark, f"{scratch}/nowhere").collect() == []


def test_clock_with_a_line_break_is_rejected(spark):
    rows = [("12:00:00.5\n",), ("24:00:00.0",), ("7:5:9.1",), ("12:60:00.0",)]
    got = spark.createDataFrame(rows, "c string").select(clock_micros(F.col("c"))).collect()
    assert [r[0] for r in got] == [None, None, ((7 * 60 + 5) * 60 + 9) * 1_000_000 + 100_000, None]


def test_sections_are_appended_in_turn(spark, scratch):
    means = spark.createDataFrame([("00:00 - 01:59", 7.2)], "period string, avg_response_time double")
    for title in (rep.NYC_TITLE, rep.LA_TITLE):
        append_section(spark, rep.period_section_rows(means), title, f"{scratch}/report")
    lines = [r.line for r in read_report(spark, f"{scratch}/report").orderBy("line_no").collect()]
    assert lines == [rep.NYC_TITLE, "00:00 - 01:59: 7.20 minutes", "", rep.LA_TITLE, "00:00 - 01:59: 7.20 minutes"]


def kept(spark, out):
    """What loads have left under `out`."""
    facts = sorted(map(tuple, la.stored_facts(spark, out).collect()))
    rejects = sorted((r.city, r.seq, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect())
    return facts, rejects, [r.line for r in read_report(spark, f"{out}/report").orderBy("line_no").collect()]


def test_a_stopped_la_load_leaves_everything_once(spark, scratch, monkeypatch):
    rows = [(1, "10:00:00.0", "10:05:00.0", "ENG", "FS-1"), (2, "bad", "10:00:00.0", "ENG", "FS-1"), (3, "12:00:00.0", "12:01:00.0", "ENG", "FS-1")]
    recs = spark.createDataFrame(rows, LA)

    def load(out, *runs):
        for run in runs:
            la.load_la(spark, recs, out, run=run)
        return kept(spark, out)

    want = load(f"{scratch}/whole", None, "monday", "tuesday")
    assert [f[0] for f in want[0]] == [1, 2, 3, 4, 5, 6] and len(want[1]) == 3 and want[2].count(rep.LA_TITLE) == 3

    class Stopped(Exception):
        pass

    def stopping(step, after, calls):
        def call(*args):
            calls.append(1)
            if len(calls) == after:
                raise Stopped
            step(*args)
            if len(calls) == after - 0.5:
                raise Stopped
        return call

    # Before and after the facts, the rejects and the report section.
    for k, (module, name, after) in enumerate([
        (la, "write_once", 1), (la, "write_once", 1.5), (la, "write_once", 2.5), (la.report_files, "append_section", 1), (la.report_files, "append_section", 1.5),
    ]):
        out = f"{scratch}/stopped{k}"
        load(out, None)
        with monkeypatch.context() as m:
            m.setattr(module, name, stopping(getattr(module, name), after, []))
            with pytest.raises(Stopped):
                load(out, "monday")
        assert load(out, "monday", "tuesday", "monday") == want
    with pytest.raises(ValueError):
        load(scratch, "../elsewhere")
