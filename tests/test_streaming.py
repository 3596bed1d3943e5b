"""Streaming loads: each record once across batches, stops and restarts."""

from pyspark.sql import functions as F

from emberline.plans import la, nyc, streams
from tests.compare import same_rows


def split_table(spark, data_root, name, folder, parts, upto=None):
    """Write a landed table as a folder of `parts` files in seq order."""
    df = spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
    if upto is not None:
        df = df.where(F.col("seq") < upto)
    df.repartitionByRange(parts, "seq").sortWithinPartitions("seq").write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_incremental_ingest_equals_batch_over_batches_and_restarts(spark, data_root, scratch):
    data = f"{scratch}/data"
    out = f"{scratch}/out"
    split_table(spark, data_root, "nyc_incidents", data, 4, upto=8000)
    part1 = streams.incremental_ingest(spark, data, out, max_files=1)
    assert same_rows(rows(part1), rows(nyc.avg_response_by_period(spark, data)))[0]
    before = sorted(rows(part1))
    again = streams.incremental_ingest(spark, data, out, max_files=1)
    assert sorted(rows(again)) == before
    full = f"{scratch}/full"
    split_table(spark, data_root, "nyc_incidents", full, 3)
    extra = spark.read.parquet(f"{full}/nyc_incidents.parquet").where(F.col("seq") >= 8000)
    extra.write.mode("append").parquet(f"{data}/nyc_incidents.parquet")
    final = streams.incremental_ingest(spark, data, out, max_files=2)
    want = nyc.avg_response_by_period(spark, f"{data_root}/sf0.01")
    ok, msg = same_rows(rows(final), rows(want))
    assert ok, msg
    facts = spark.read.parquet(f"{out}/facts")
    assert facts.count() == facts.select("seq").distinct().count()


def test_la_stream_and_quarantine(spark, data_root, scratch):
    data = f"{scratch}/data"
    split_table(spark, data_root, "la_incidents", data, 3)
    split_table(spark, data_root, "nyc_incidents", data, 3)
    got = streams.incremental_ingest_la(spark, data, f"{scratch}/la", max_files=1)
    ok, msg = same_rows(rows(got), rows(la.avg_response_by_period(spark, data)))
    assert ok, msg
    quarantine = streams.streaming_quarantine(spark, data, f"{scratch}/q", max_files=1)
    from emberline.plans.compare import all_rejects

    assert sorted(rows(quarantine)) == sorted(rows(all_rejects(spark, data)))
    loaded = spark.read.parquet(f"{scratch}/q/nyc/facts").select("seq")
    assert loaded.join(quarantine.where(F.col("city") == "nyc"), "seq").count() == 0


def test_borough_counts_stream(spark, data_root, scratch):
    data = f"{scratch}/data"
    split_table(spark, data_root, "nyc_incidents", data, 5)
    got = streams.streaming_borough_counts(spark, data, f"{scratch}/b", max_files=2)
    assert sorted(rows(got)) == sorted(rows(nyc.fires_per_neighborhood(spark, data)))
    dim = spark.read.parquet(f"{scratch}/b/dimension")
    assert sorted(r[0] for r in dim.select("neighborhood_id").collect()) == list(range(1, dim.count() + 1))


def test_landing_files_stream_loads_each_file_once(spark, data_root, scratch):
    data = f"{scratch}/data"
    pages = spark.read.parquet(f"{data_root}/sf0.01/feed_pages.parquet")
    pages.repartitionByRange(3, "file_id").write.parquet(f"{data}/feed_pages.parquet")
    out = f"{scratch}/l"
    first = sorted(rows(streams.streaming_landing_files(spark, data, out, max_files=1)))
    pages.where(F.col("file_id") < 10).write.mode("append").parquet(f"{data}/feed_pages.parquet")
    second = sorted(rows(streams.streaming_landing_files(spark, data, out, max_files=1)))
    assert first == second
    assert sum(r[1] for r in first) > 0


def test_streams_over_odd_rows_equal_batch(spark, data_root, scratch):
    data = f"{scratch}/odd"
    for name in ("nyc_incidents", "la_incidents"):
        df = spark.read.parquet(f"{data_root}/odd/{name}.parquet")
        df.repartitionByRange(4, "seq").sortWithinPartitions("seq").write.parquet(f"{data}/{name}.parquet")
    got = streams.incremental_ingest(spark, data, f"{scratch}/nyc", max_files=1)
    ok, msg = same_rows(rows(got), rows(nyc.avg_response_by_period(spark, f"{data_root}/odd")))
    assert ok, msg
    got = streams.incremental_ingest_la(spark, data, f"{scratch}/la", max_files=3)
    ok, msg = same_rows(rows(got), rows(la.avg_response_by_period(spark, f"{data_root}/odd")))
    assert ok, msg
    counts = streams.streaming_borough_counts(spark, data, f"{scratch}/b", max_files=1)
    assert sorted(rows(counts)) == sorted(rows(nyc.fires_per_neighborhood(spark, f"{data_root}/odd")))


def test_running_totals_survive_a_gap_in_batch_ids(spark, scratch):
    from emberline.streaming.ingest import latest_totals, running_totals

    folder = f"{scratch}/totals"
    schema = "period string, fires long, hundredths long"
    running_totals(spark, folder, spark.createDataFrame([("a", 2, 300)], schema), 0)
    running_totals(spark, folder, spark.createDataFrame([("a", 1, 100), ("b", 1, 50)], schema), 3)
    running_totals(spark, folder, spark.createDataFrame([("b", 1, 50)], schema), 4)
    assert sorted(tuple(r) for r in latest_totals(spark, folder).collect()) == [("a", 3, 400), ("b", 2, 100)]
