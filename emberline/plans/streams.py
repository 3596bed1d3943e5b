"""Streaming jobs: each record loaded once, measures kept current per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import analytics, clean, landing
from emberline.operators.keys import number_rows
from emberline.session import new_workspace
from emberline.streaming.ingest import (
    BATCH,
    current_period_means,
    latest_totals,
    period_partials,
    read_batches,
    run,
    running_totals,
    stream_table,
    write_batch,
)


class _Load:
    """Folders of one streaming load under `out`."""

    def __init__(self, spark: SparkSession, out: str | None, name: str):
        self.spark = spark
        self.out = out or new_workspace(spark, name)

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def add_partials(self, partials: DataFrame, batch_id: int) -> None:
        """Store one batch's partial sums, update the running totals and the current means."""
        write_batch(partials, self.path("partials"), batch_id)
        stored = self.spark.read.parquet(f"{self.path('partials')}/{BATCH}={batch_id}")
        running_totals(self.spark, self.path("totals"), stored, batch_id)
        totals = self.spark.read.parquet(f"{self.path('totals')}/{BATCH}={batch_id}")
        current_period_means(totals).write.mode("overwrite").parquet(self.path("period_means"))

    def means(self) -> DataFrame:
        return current_period_means(latest_totals(self.spark, self.path("totals")))


def _fact_load(spark, data_dir, out, name, table, facts_of, rejects_of, max_files, means: bool = True) -> _Load:
    """Stream `table` into a fact sink and a rejects sink, one folder per batch.

    With `means`, each batch also stores its period partial sums and
    refreshes the current period means.
    """
    load = _Load(spark, out, name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        facts = analytics.with_period(facts_of(batch))
        write_batch(facts, load.path("facts"), batch_id)
        write_batch(rejects_of(batch), load.path("rejects"), batch_id)
        if means:
            stored = spark.read.parquet(f"{load.path('facts')}/{BATCH}={batch_id}")
            load.add_partials(period_partials(stored), batch_id)
        batch.unpersist()

    run(stream_table(spark, data_dir, table, max_files), handle, load.path("checkpoint"))
    return load


def incremental_ingest(spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """NYC records as a stream into a fact sink keyed by seq; current period means."""
    load = _fact_load(spark, data_dir, out, "nyc-stream", "nyc_incidents", clean.nyc_facts, clean.nyc_rejects, max_files)
    return load.means().select("period", "avg_response_time")


def incremental_ingest_la(spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """LA unit records as a stream into a fact sink keyed by seq; current period means."""
    load = _fact_load(spark, data_dir, out, "la-stream", "la_incidents", clean.la_facts, clean.la_rejects, max_files)
    return load.means().select("period", "avg_response_time")


def streaming_quarantine(spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Both cities' malformed records quarantined as they stream in."""
    nyc = _fact_load(
        spark, data_dir, f"{out}/nyc" if out else None, "nyc-quarantine", "nyc_incidents",
        clean.nyc_facts, clean.nyc_rejects, max_files, means=False,
    )
    la = _fact_load(
        spark, data_dir, f"{out}/la" if out else None, "la-quarantine", "la_incidents",
        clean.la_facts, clean.la_rejects, max_files, means=False,
    )
    q = "city string, seq long, reason string"
    return (
        read_batches(spark, nyc.path("rejects"), q)
        .unionByName(read_batches(spark, la.path("rejects"), q))
        .select("city", "seq", "reason")
    )


def streaming_borough_counts(spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """NYC fire counts per borough kept current; new boroughs join the dimension as they appear."""
    load = _Load(spark, out, "borough-stream")
    dim_schema = "neighborhood_id long, neighborhood string"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        known = read_batches(spark, load.path("dimension"), dim_schema, before=batch_id)
        top = known.agg(F.max("neighborhood_id")).first()[0] or 0
        first = (
            batch.where(clean.nyc_is_candidate() & F.col("incident_borough").isNotNull())
            .groupBy(F.col("incident_borough").alias("neighborhood"))
            .agg(F.min("seq").alias("first_seq"))
            .join(known.select("neighborhood"), "neighborhood", "left_anti")
        )
        write_batch(number_rows(first, ["first_seq"], "neighborhood_id", start=top + 1).select("neighborhood_id", "neighborhood"), load.path("dimension"), batch_id)
        counts = (
            clean.nyc_facts(batch, ["incident_borough"])
            .where(F.col("incident_borough").isNotNull())
            .groupBy(F.col("incident_borough").alias("neighborhood"))
            .agg(F.count(F.lit(1)).alias("fires"))
        )
        write_batch(counts, load.path("counts"), batch_id)
        batch.unpersist()

    run(stream_table(spark, data_dir, "nyc_incidents", max_files), handle, load.path("checkpoint"))
    dim = read_batches(spark, load.path("dimension"), dim_schema)
    counts = read_batches(spark, load.path("counts"), "neighborhood string, fires long").groupBy("neighborhood").agg(
        F.sum("fires").alias("num_fires")
    )
    return dim.join(counts, "neighborhood", "left").select(
        "neighborhood", F.coalesce("num_fires", F.lit(0)).cast("long").alias("num_fires")
    )


def streaming_landing_files(spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landed NYC response files loaded as they appear, each file_id once.

    Every micro-batch keeps one row per file id, drops ids stored as loaded
    by earlier batches, and stores its own loaded ids under its batch id; a
    listing row seen twice, or again after a restart, loads nothing new, and
    a replayed batch sees the same earlier batches as its first attempt.
    """
    load = _Load(spark, out, "landing-stream")

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, load.path("loaded_files"), "file_id long", before=batch_id).select("file_id")
        files = batch.dropDuplicates(["file_id"]).join(earlier, "file_id", "left_anti").persist()
        write_batch(files.select("file_id"), load.path("loaded_files"), batch_id)
        write_batch(landing.skipped(files, "nyc"), load.path("skipped_files"), batch_id)
        recs = landing.nyc_records(files).select("rec.*", F.lit(0).cast("long").alias("seq"))
        facts = analytics.with_period(clean.nyc_facts(recs))
        load.add_partials(period_partials(facts), batch_id)
        files.unpersist()

    stream = stream_table(spark, data_dir, "feed_pages", max_files).where(F.col("city") == "nyc")
    run(stream, handle, load.path("checkpoint"))
    return load.means().select("period", "fires", "avg_response_time")
