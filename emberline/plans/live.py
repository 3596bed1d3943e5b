"""Jobs that follow the feeds: each micro-batch brings the stored tables and the results up to date.

A batch that is stopped at any point runs again with the same rows. All its
outputs lie in folders named after it, or merge to the same table when merged
twice, so that the repeated run leaves what one full run leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.numbers import mean_of_sums
from emberline.operators import analytics, clean, landing, merge
from emberline.operators import reports as rep
from emberline.plans.la import la_section
from emberline.plans.nyc import report_sections_nyc
from emberline.session import materialize, new_workspace
from emberline.sources import report_files
from emberline.sources.tables import path_exists
from emberline.streaming.ingest import BATCH, latest_totals, partial_sums, run, running_totals, stream_table, write_batch

#: File ids in one partition of the list of loaded files; new responses touch the last few.
IDS_IN_SPAN = 10_000


def _not_loaded(spark: SparkSession, files: DataFrame, loaded: str, batch_id: int) -> DataFrame:
    """The rows of a batch whose file ids no earlier batch has loaded; stores these ids under the batch.

    Only ids near those of the batch are read again, so the work of a batch
    doesn't grow with the files that were ever loaded.
    """
    span = F.floor(F.col("file_id") / IDS_IN_SPAN)
    ids = files.select("file_id", span.alias("span")).distinct()
    if path_exists(spark, loaded):
        spans = [r["span"] for r in ids.select("span").distinct().collect()]
        earlier = spark.read.parquet(loaded).where(F.col("span").isin(spans) & (F.col(BATCH) < batch_id))
        ids = ids.join(earlier.select("file_id"), "file_id", "left_anti")
    ids = materialize(ids)
    for_batch = ids.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    for_batch.partitionBy("span", BATCH).parquet(loaded)
    return files.join(ids.select("file_id"), "file_id", "left_semi")


def _wanted(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The records that the two loads ask the feeds for: structural fires, and LA units with an arrival."""
    nyc = landing.nyc_records(files).select("file_id", "page", "pos", "rec.*").where(clean.nyc_is_structural())
    la = landing.la_records(files).select("file_id", F.lit(0).alias("page"), "pos", "rec.*").where(F.col(clean.ON_SCENE).isNotNull())
    return nyc, la


def live_feed_report(spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load both cities' responses as they land and keep the text report current.

    Each file_id loads once, whenever and however often it is listed. Under
    `out` each batch adds facts and rejected records of both cities and the
    responses that gave none, and replaces the report. A later run with the
    same `out` goes on where the last one stopped. Returns the report's values:
    section_no (1 borough counts, 2 NYC means, 3 LA means), label and value.
    """
    out = out or new_workspace(spark, "live-report")
    keys = ["section_no", "label"]

    def section(facts: DataFrame, no: int, label) -> DataFrame:
        return partial_sums(facts.select(F.lit(no).alias("section_no"), label.alias("label"), "response_time"), keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = _not_loaded(spark, batch, f"{out}/loaded_files", batch_id).persist()
        skipped = [landing.skipped(files, city) for city in (clean.NYC, clean.LA)]
        write_batch(skipped[0].unionByName(skipped[1]), f"{out}/skipped_files", batch_id)
        place = ["file_id", "page", "pos"]
        nyc, la = _wanted(files)
        nyc = clean.nyc_classified(nyc).select(*place, "reason", *clean.nyc_fact_columns(), "incident_borough")
        la = clean.la_parsed(la).select(*place, clean.la_reject_reason().alias("reason"), *clean.la_fact_columns())
        sections = []
        for city, rows in ((clean.NYC, nyc), (clean.LA, la)):
            write_batch(rows, f"{out}/{city}_candidates", batch_id)
            stored = spark.read.parquet(f"{out}/{city}_candidates/{BATCH}={batch_id}")
            write_batch(stored.where(F.col("reason").isNull()).drop("reason"), f"{out}/{city}_facts", batch_id)
            write_batch(stored.where(F.col("reason").isNotNull()).select(*place, "reason"), f"{out}/{city}_rejects", batch_id)
            facts = analytics.with_period(stored.where(F.col("reason").isNull()))
            sections.append(section(facts, 2 if city == clean.NYC else 3, F.col("period")))
            if city == clean.NYC:
                # Boroughs whose records were all rejected are in the report too, with no fires.
                named = stored.where(F.col("incident_borough").isNotNull())
                counted = named.groupBy(F.lit(1).alias("section_no"), F.col("incident_borough").alias("label"))
                sections.append(counted.agg(F.count_if(F.col("reason").isNull()).alias("fires")))
        running_totals(spark, f"{out}/totals", reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sections), batch_id, keys)
        values = _report_values(spark.read.parquet(f"{out}/totals/{BATCH}={batch_id}"))
        counts, nyc_means, la_means = (values.where(F.col("section_no") == no) for no in (1, 2, 3))
        counts = counts.select(F.col("label").alias("neighborhood"), F.col("value").cast("long").alias("num_fires"))
        nyc_means, la_means = (m.select(F.col("label").alias("period"), F.col("value").alias("avg_response_time")) for m in (nyc_means, la_means))
        lines = rep.number_lines(report_sections_nyc(counts, nyc_means).unionByName(la_section(la_means)))
        report_files.start_report(lines, f"{out}/report")
        files.unpersist()

    run(stream_table(spark, data_dir, "feed_pages", max_files), handle, f"{out}/checkpoint")
    return _report_values(latest_totals(spark, f"{out}/totals", keys="section_no int, label string"))


def _report_values(totals: DataFrame) -> DataFrame:
    mean = mean_of_sums(F.col("hundredths"), F.col("beyond"), F.col("fires"))
    value = F.when(F.col("section_no") == 1, F.col("fires").cast("double")).otherwise(mean)
    return totals.select("section_no", "label", value.alias("value"))


def _both_cities(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    """Facts of both cities as one stream: city, incident, rank, time and response_time.

    The row of an incident with the smallest rank is its current version: the
    latest record in NYC, the first unit to arrive in LA.
    """
    nyc = clean.nyc_facts(stream_table(spark, data_dir, "nyc_incidents", max_files), ["starfire_incident_id"])
    la = clean.la_facts(stream_table(spark, data_dir, "la_incidents", max_files), ["incident_number"], wrap_midnight=True)
    seq, minutes = F.col("seq"), F.col("response_time")
    return nyc.select(
        F.lit(clean.NYC).alias("city"), F.col("starfire_incident_id").alias("incident"),
        F.struct(F.lit(0.0).alias("a"), (-seq).alias("b")).alias("rank"), "time", "response_time",
    ).unionByName(
        la.select(
            F.lit(clean.LA).alias("city"), F.col("incident_number").alias("incident"),
            F.struct(minutes.alias("a"), seq.alias("b")).alias("rank"), "time", "response_time",
        )
    )


def live_city_comparison(
    spark: SparkSession, data_dir: str, out: str | None = None, max_files: int | None = None, buckets: int = 16
) -> DataFrame:
    """NYC and LA response times per period, each incident counted once, kept current as records arrive.

    Under `out`, `incidents` holds the current version of every incident, and
    `comparison` the result after the last batch. A record that changes an
    incident takes back what the earlier version added, also in another period.
    A later run with the same `out` goes on where the last one stopped.
    `buckets` must stay the same for an `out`; more suit larger tables.
    """
    out = out or new_workspace(spark, "live-comparison")
    keys, state = ["city", "incident"], f"{out}/incidents"
    period = ["city", "period"]

    def changes(latest: DataFrame) -> DataFrame:
        """What the batch adds to the sums of each city and period, less what it replaces."""
        added = latest
        if path_exists(spark, state):
            rows = merge.with_bucket(latest, keys, buckets)
            before = merge.stored_with(spark, state, rows).select(*keys, F.struct("rank", "time", "response_time").alias("old"))
            added = latest.join(before, keys, "left").where(F.col("old").isNull() | (F.col("rank") < F.col("old.rank")))
            taken = added.where(F.col("old").isNotNull()).select("city", "old.time", "old.response_time")
            taken = partial_sums(analytics.with_period(taken), period)
            taken = taken.select(*period, *((-F.col(c)).alias(c) for c in taken.columns if c not in period))
            return partial_sums(analytics.with_period(added), period).unionByName(taken)
        return partial_sums(analytics.with_period(added), period)

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = materialize(merge.keep_latest(batch, keys, "rank", largest=False))
        # Changes are relative to the table before this batch. A repeated batch keeps those of its first run,
        # as that one may have merged into the table already.
        done = f"{out}/changes/{BATCH}={batch_id}"
        if not path_exists(spark, f"{done}/_SUCCESS"):
            write_batch(changes(latest), f"{out}/changes", batch_id)
        merge.upsert(spark, latest, state, keys, "rank", largest=False, buckets=buckets)
        running_totals(spark, f"{out}/totals", spark.read.parquet(done), batch_id, period)
        compared(spark.read.parquet(f"{out}/totals/{BATCH}={batch_id}")).write.mode("overwrite").parquet(f"{out}/comparison")

    def compared(totals: DataFrame) -> DataFrame:
        def of(city: str, c: str):
            return F.sum(F.when(F.col("city") == city, F.col(c)))

        numbers = {city: F.coalesce(of(city, "fires"), F.lit(0)).cast("long") for city in (clean.NYC, clean.LA)}
        means = {city: mean_of_sums(of(city, "hundredths"), of(city, "beyond"), n) for city, n in numbers.items()}
        return (
            totals.where(F.col("fires") > 0).groupBy("period")
            .agg(*(n.alias(f"{c}_incidents") for c, n in numbers.items()), *(m.alias(f"{c}_avg") for c, m in means.items()))
            .withColumn("diff", F.col("nyc_avg") - F.col("la_avg"))
        )

    run(_both_cities(spark, data_dir, max_files), handle, f"{out}/checkpoint")
    return compared(latest_totals(spark, f"{out}/totals", keys="city string, period string"))
