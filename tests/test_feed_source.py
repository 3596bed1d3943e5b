"""The feed data source: filters applied inside the source, responses grouped into partitions."""

import pytest
from pyspark.sql import functions as F

from emberline.operators.landing import unique_files
from emberline.plans import feed as feed_jobs
from emberline.plans import landing as landing_jobs
from emberline.sources import feed
from emberline.sources.schemas import FEED_PAGES


def formatted_plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_equality_filter_is_pushed_and_matches_landing_records(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    got = feed_jobs.feed_scan_equality(spark, data_dir, on_error="skip", out=scratch)
    plan = formatted_plan(got)
    assert "PushedFilters: [IsNotNull(incident_classification_group), EqualTo(incident_classification_group,Structural Fires)]" in plan
    assert "Filter (" not in plan
    fetch = {r.file_id: r.fetch_no for r in landing_jobs.feed_pages(spark, data_dir).collect()}
    want = {
        (fetch[r.file_id], r.page, r.pos, *r[3:])
        for r in landing_jobs.nyc_landing_ingest(spark, data_dir, scratch).collect()
        if r.incident_classification_group == "Structural Fires"
    }
    assert {tuple(r) for r in got.collect()} == want


def test_not_null_filter_is_pushed(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    got = feed_jobs.feed_scan_not_null(spark, data_dir, on_error="skip", out=scratch)
    plan = formatted_plan(got)
    assert "PushedFilters: [IsNotNull(on_scene_time_gmt)]" in plan
    assert "Filter (" not in plan
    fetch = {r.file_id: r.fetch_no for r in landing_jobs.feed_pages(spark, data_dir).collect()}
    want = {
        (fetch[r.file_id], *r[1:])
        for r in landing_jobs.la_landing_ingest(spark, data_dir, scratch).collect()
        if r.on_scene_time_gmt is not None
    }
    assert {tuple(r) for r in got.collect()} == want


def test_failed_response_fails_the_scan_by_default(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.1"
    pages = unique_files(landing_jobs.feed_pages(spark, data_dir).where(F.col("city") == "nyc"))
    assert pages.where(F.col("http_status") != 200).count() > 0
    path = f"{scratch}/responses"
    feed.land_responses(pages, path)
    assert len(feed.list_responses(path)) == pages.count()
    with pytest.raises(Exception):
        feed_jobs.scan(spark, path, "pages", ["starfire_incident_id"], "fail").collect()


def test_a_failed_response_fails_the_scan_by_default(spark, scratch):
    # One made-up response with a server error.
    row = {"file_id": 1, "city": "la", "fetch_no": 1, "http_status": 503, "body": "busy"}
    pages = spark.createDataFrame([tuple(row.get(f.name) for f in FEED_PAGES.fields)], FEED_PAGES)
    pages.write.parquet(f"{scratch}/feed_pages.parquet")
    with pytest.raises(Exception, match="503"):
        feed_jobs.feed_scan_not_null(spark, scratch, out=scratch).collect()
    assert feed_jobs.readable_arrivals(spark, scratch).count() == 0


def test_strict_json_nested_values_and_batches(spark, scratch, monkeypatch):
    # Made-up bodies: nested and odd values, then one with a bare NaN, which is not JSON.
    good = '[[{"zipcode": {"a": 1.5, "b": [true, null, "x\\"é"]}, "incident_borough": "E"}, {"zipcode": 1000, "incident_borough": "E"}], []]'
    bodies = [(1, 1, good), (2, 2, good.replace("1000", "NaN")), (3, 3, good)]
    rows = [{"file_id": i, "city": "nyc", "fetch_no": n, "http_status": 200, "body": b} for i, n, b in bodies]
    spark.createDataFrame([tuple(r.get(f.name) for f in FEED_PAGES.fields) for r in rows], FEED_PAGES).write.parquet(f"{scratch}/feed_pages.parquet")
    monkeypatch.setattr(feed, "BATCH_RECORDS", 3)
    got = feed_jobs.feed_scan_equality(spark, scratch, "incident_borough", "E", out=scratch)
    assert got.rdd.getNumPartitions() == 1
    want = landing_jobs.nyc_landing_ingest(spark, scratch, scratch).select("file_id", "page", "pos", "zipcode")
    assert sorted(map(tuple, got.select("fetch_no", "page", "pos", "zipcode").collect())) == sorted(map(tuple, want.collect())) and want.count() == 4


def test_bodies_are_not_shuffled(spark, data_root):
    pages = landing_jobs.feed_pages(spark, f"{data_root}/odd")
    files = unique_files(pages)
    assert "Exchange hashpartitioning" not in formatted_plan(files)
    assert sorted(r.file_id for r in files.collect()) == sorted({r.file_id for r in pages.collect()})
