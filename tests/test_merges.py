"""Keyed merges and get-or-create: batch splits and repeats change nothing."""

import pytest
from pyspark.sql import functions as F

from emberline.operators import analytics, clean, landing, model
from emberline.operators.merge import keep_latest, upsert
from emberline.plans import compare, la, nyc
from emberline.plans import landing as landing_jobs
from emberline.plans import streams


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_nyc_upsert_in_batches_equals_one_merge(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    facts = clean.nyc_facts(nyc.records(spark, data_dir), ["starfire_incident_id", "incident_borough"]).withColumnRenamed(
        "seq", "last_seq"
    )
    keys = ["starfire_incident_id"]
    split = f"{scratch}/split"
    for part in (facts.where(F.col("last_seq") < 5000), facts.where(F.col("last_seq") >= 5000)):
        upsert(spark, keep_latest(part, keys, "last_seq"), split, keys, "last_seq")
    whole = nyc.nyc_fires_upsert(spark, data_dir, f"{scratch}/whole")
    assert rows(spark.read.parquet(split).select(*whole.columns)) == rows(whole)


def test_la_merge_twice_changes_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    once = rows(la.la_fires_merge(spark, data_dir, scratch))
    twice = rows(la.la_fires_merge(spark, data_dir, scratch))
    assert once == twice
    keys = {(r[0], r[1]) for r in once}
    assert len(keys) == len(once)


def test_get_or_create_twice_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    recs = nyc.records(spark, data_dir)
    stored = spark.read.parquet(f"{data_dir}/borough_dim.parquet")
    first = model.dimension_new_members(stored, recs, 5).select("neighborhood_id", "neighborhood")
    top = first.agg(F.max("neighborhood_id")).first()[0]
    again = model.dimension_new_members(first, recs, top)
    assert again.where("is_new").count() == 0
    assert rows(again.select("neighborhood_id", "neighborhood")) == rows(first)


def test_streamed_landing_files_equal_batch(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    recs = landing.nyc_records(landing_jobs.feed_pages(spark, data_dir)).select("rec.*", F.lit(0).cast("long").alias("seq"))
    facts = analytics.with_period(clean.nyc_facts(recs))
    want = analytics.grouped_counts_means(facts, ["period"])
    got = streams.streaming_landing_files(spark, data_dir, scratch)
    assert [(r[0], r[1], round(r[2], 9)) for r in rows(got)] == [(r[0], r[1], round(r[2], 9)) for r in rows(want.select("period", "fires", "avg_response_time"))]


def test_local_time_comparison_keeps_every_fact(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = compare.city_comparison_local_time(spark, data_dir)
    totals = got.agg(F.sum("nyc_fires"), F.sum("la_fires")).first()
    assert totals[0] == nyc.nyc_fires(spark, data_dir).count()
    assert totals[1] == la.la_fires(spark, data_dir).count()
    nyc_means = {r.period: r.avg_response_time for r in nyc.avg_response_by_period(spark, data_dir).collect()}
    for r in got.where(F.col("nyc_avg").isNotNull()).collect():
        assert abs(r.nyc_avg - nyc_means[r.period]) < 1e-9
    assert got.where(F.col("la_avg") < 0).count() == 0


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, scratch):
    path = f"{scratch}/table"
    upsert(spark, spark.range(200).selectExpr("id as k", "0L as version"), path, ["k"], "version")
    before = set(spark.read.parquet(path).inputFiles())
    upsert(spark, spark.range(1).selectExpr("id as k", "1L as version"), path, ["k"], "version")
    after = spark.read.parquet(path)
    assert len(before - set(after.inputFiles())) == 1
    assert rows(after.select("k", "version")) == [(0, 1)] + [(k, 0) for k in range(1, 200)]


def test_a_failed_merge_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/table"
    upsert(spark, spark.range(50).selectExpr("id as k", "0L as version"), path, ["k"], "version")
    broken = spark.range(50).selectExpr("id as k", "if(id = 49, cast(raise_error('stop') as bigint), 1L) as version")
    with pytest.raises(Exception, match="stop"):
        upsert(spark, broken, path, ["k"], "version")
    assert rows(spark.read.parquet(path).select("k", "version")) == [(k, 0) for k in range(50)]
