"""Jobs that follow the feeds: the result after all batches equals that of one pass, stops and repeats included."""

import pytest
from pyspark.sql import functions as F

from emberline.operators import analytics, clean, landing, model
from emberline.operators import reports as rep
from emberline.plans import live, measures, nyc
from emberline.plans.la import la_section
from emberline.sources import report_files
from emberline.streaming import ingest
from tests.compare import same_rows


def arrive(df, path, key, parts, mode="overwrite"):
    df.repartitionByRange(parts, key).write.mode(mode).parquet(path)


def equal(got, want):
    ok, message = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert ok, message


def compared_in_one_pass(spark, folder):
    one = analytics.with_period(measures.incidents(spark, folder, [])).groupBy("period")
    two = analytics.with_period(measures.first_arrival(spark, folder)).groupBy("period")
    mean = F.avg("response_time")
    both = one.agg(F.count("*").alias("n"), mean.alias("a")).join(two.agg(F.count("*").alias("m"), mean.alias("b")), "period", "full")
    return both.select("period", F.coalesce("n", F.lit(0)), F.coalesce("m", F.lit(0)), "a", "b", F.col("a") - F.col("b"))


def stop_in(monkeypatch, module, name, call):
    """Let the function fail once, at its `call`-th call."""
    whole, calls = getattr(module, name), []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise RuntimeError("stopped for the test")
        return whole(*args, **kwargs)

    monkeypatch.setattr(module, name, failing)


@pytest.mark.parametrize("stopped", ["upsert", "running_totals"])
def test_city_comparison_with_late_and_repeated_rows(spark, data_root, scratch, monkeypatch, stopped):
    source = f"{data_root}/sf0.001"
    for name, order in (("nyc_incidents", F.xxhash64("seq")), ("la_incidents", -F.col("seq"))):
        arrive(spark.read.parquet(f"{source}/{name}.parquet"), f"{scratch}/in/{name}.parquet", order, 3)
    stop_in(monkeypatch, live.merge if stopped == "upsert" else live, stopped, 2)
    with pytest.raises(Exception, match="stopped for the test"):
        live.live_city_comparison(spark, f"{scratch}/in", f"{scratch}/out", max_files=1, buckets=3)
    got = live.live_city_comparison(spark, f"{scratch}/in", f"{scratch}/out", max_files=2, buckets=3)
    equal(got, compared_in_one_pass(spark, source))
    again = spark.read.parquet(f"{source}/nyc_incidents.parquet").where("seq < 300")
    arrive(again, f"{scratch}/in/nyc_incidents.parquet", "seq", 1, "append")
    equal(live.live_city_comparison(spark, f"{scratch}/in", f"{scratch}/out", buckets=3), compared_in_one_pass(spark, source))
    equal(spark.read.parquet(f"{scratch}/out/comparison"), compared_in_one_pass(spark, source))


def test_feed_report(spark, data_root, scratch, monkeypatch):
    pages = spark.read.parquet(f"{data_root}/sf0.001/feed_pages.parquet")
    arrive(pages, f"{scratch}/in/feed_pages.parquet", F.xxhash64("fetched_at"), 3)
    stop_in(monkeypatch, live, "running_totals", 2)
    with pytest.raises(Exception, match="stopped for the test"):
        live.live_feed_report(spark, f"{scratch}/in", f"{scratch}/out", max_files=1)
    live.live_feed_report(spark, f"{scratch}/in", f"{scratch}/out", max_files=2)
    arrive(pages.where("file_id < 9"), f"{scratch}/in/feed_pages.parquet", "file_id", 1, "append")
    got = live.live_feed_report(spark, f"{scratch}/in", f"{scratch}/out")
    recs = landing.nyc_records(pages).select(F.col("file_id").alias("seq"), "rec.*")
    units = landing.la_records(pages).select(F.col("file_id").alias("seq"), "rec.*")
    counts = model.member_fire_counts(recs)
    means = [analytics.period_means(f) for f in (clean.nyc_facts(recs), clean.la_facts(units))]
    want = counts.select(F.lit(1), "neighborhood", F.col("num_fires").cast("double"))
    equal(got, want.union(means[0].select(F.lit(2), "*")).union(means[1].select(F.lit(3), "*")))
    lines = rep.number_lines(nyc.report_sections_nyc(counts, means[0]).unionByName(la_section(means[1]))).select("line_no", "line")
    equal(report_files.read_report(spark, f"{scratch}/out/report"), lines)
    for city, facts in (("nyc", clean.nyc_facts(recs)), ("la", clean.la_facts(units))):
        assert spark.read.parquet(f"{scratch}/out/{city}_facts").count() == facts.count()
    skipped = ingest.read_batches(spark, f"{scratch}/out/skipped_files", "")
    assert skipped.count() == landing.audit(pages).where("outcome != 'ok'").count()


def test_nothing_has_landed(spark, data_root, scratch):
    for name in ("feed_pages", "nyc_incidents", "la_incidents"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert live.live_feed_report(spark, scratch).collect() == []
    assert live.live_city_comparison(spark, scratch).collect() == []
