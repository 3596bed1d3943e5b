"""LA jobs: unit records with two clock readings into the LA fact table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.clock import clock_diff_minutes, clock_micros, format_clock, micros_diff_minutes, micros_to_hhmm
from emberline.functions.numbers import mean_of_rounded, round2
from emberline.functions.text import period_bucket
from emberline.operators import analytics, clean
from emberline.operators import reports as rep
from emberline.operators.keys import number_rows, number_small
from emberline.operators.merge import keep_latest, upsert
from emberline.plans.nyc import write_rejects
from emberline.session import materialize, new_workspace
from emberline.sources import report_files, schemas
from emberline.sources.tables import append, max_or_zero, overwrite, path_exists, read_landed, write_once


def _created():
    return F.col(clean.CREATED)


def _on_scene():
    return F.col(clean.ON_SCENE)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed LA unit records under the declared all-text schema."""
    return read_landed(spark, data_dir, "la_incidents")


def numbered_facts(
    recs: DataFrame, start: int = 1, limit: int | None = None, keep: list[str] | None = None, wrap_midnight: bool = False
) -> DataFrame:
    """Accepted LA rows with fire_id from `start` in seq order.

    With a limit only the first n records in seq order are looked at, and
    then filtered, so fewer than n may remain.
    """
    if limit is not None:
        head = recs.orderBy("seq").limit(limit)
        return number_small(clean.la_facts(head, keep, wrap_midnight), ["seq"], "fire_id", start)
    return number_rows(clean.la_facts(recs, keep, wrap_midnight), ["seq"], "fire_id", start)


def fact_columns(df: DataFrame) -> DataFrame:
    return df.select("fire_id", "time", "response_time")


# ---- scalar views ------------------------------------------------------------------

def parse_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("seq", clock_micros(_created()).alias("creation_us"))


def format_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("seq", format_clock(_created()).alias("hhmm"))


def clock_diff_minutes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir).select("seq", clock_diff_minutes(_created(), _on_scene()).alias("diff_minutes"))


def round_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    diff = clock_diff_minutes(_created(), _on_scene())
    return records(spark, data_dir).where(diff.isNotNull()).select("seq", round2(diff).alias("rounded"))


# ---- facts ----------------------------------------------------------------------------

def la_fires(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return fact_columns(numbered_facts(records(spark, data_dir), limit=limit))


def first_n_scanned(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return numbered_facts(records(spark, data_dir), limit=n).select("seq", "fire_id")


def avg_response_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.period_means(clean.la_facts(records(spark, data_dir)))


def avg_response_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Period means, which also go to the end of the report under `out` as the LA section."""
    means = materialize(avg_response_by_period(spark, data_dir))
    report_files.append_section(spark, rep.period_section_rows(means), rep.LA_TITLE, f"{out or new_workspace(spark, 'report')}/report")
    return means


def avg_response_by_period_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.period_means(clean.la_facts(records(spark, data_dir), wrap_midnight=True))


def midnight_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = analytics.with_period(clean.la_facts(records(spark, data_dir)))
    return facts.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("response_time") < 0, 1)).alias("negative"),
        F.min("response_time").alias("min_response_time"),
    )


# ---- stored table ------------------------------------------------------------------------

def la_section(means: DataFrame) -> DataFrame:
    return rep.section(rep.period_section_rows(means), rep.LA_TITLE, 3, True)


def stored_facts(spark: SparkSession, out: str) -> DataFrame:
    """All of la_fires under `out`: rows of named runs, each in its own folder, and those of runs without a name."""
    path = f"{out}/la_fires"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.LA_FIRES)
    return spark.read.schema(schemas.LA_FIRES).option("recursiveFileLookup", True).parquet(path)


def load_la(spark: SparkSession, recs: DataFrame, out: str, limit: int | None = None, run: str | None = None) -> DataFrame:
    """Append accepted LA rows to la_fires under `out`; returns the appended rows.

    The records (or, with a limit, the first n in seq order) are read once
    and classified into a staged table; fire_id continues from the largest id
    already stored (0 when empty). Rejected rows are stored with their reason
    and the LA period means of the whole stored table are appended to the
    report.

    A load with a `run` name can be repeated after it was stopped at any
    point: steps that had ended are kept, so that facts, rejects and the
    report section are there once. Loads into one folder must not overlap.
    """
    if run is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", run):
        raise ValueError(f"a run name has letters, digits, '_', '.' and '-' only, not {run!r}")
    target = f"{out}/la_fires"
    own = f"{target}/run={run}"
    stored = stored_facts(spark, out)
    if run:  # ids that a stopped attempt gave are free again
        stored = stored.where(~F.col("_metadata.file_path").contains(f"/run={run}/"))
    offset = max_or_zero(stored, "fire_id") if path_exists(spark, target) else 0
    scanned = recs.orderBy("seq").limit(limit) if limit is not None else recs
    parsed = clean.la_parsed(scanned)
    staged_path = f"{out}/la_candidates"
    overwrite(
        parsed.select("seq", clean.la_reject_reason().alias("reason"), *clean.la_fact_columns()),
        staged_path,
    )
    staged = spark.read.parquet(staged_path)
    facts = staged.where(F.col("reason").isNull()).drop("reason")
    numbered = number_small(facts, ["seq"], "fire_id", offset + 1) if limit is not None else number_rows(facts, ["seq"], "fire_id", offset + 1)
    rejected = staged.where(F.col("reason").isNotNull())
    if run:
        write_once(fact_columns(numbered), own)
        # Below the city's folder, where readers of all rejects find it without one more column.
        write_once(rejected.select("seq", "reason"), f"{out}/rejects/city={clean.LA}/run-{run}")
    else:
        append(fact_columns(numbered), target)
        write_rejects(rejected, f"{out}/rejects", clean.LA, "append")
    table = stored_facts(spark, out)
    means = rep.period_section_rows(analytics.period_means(table))
    report_files.append_section(spark, means, rep.LA_TITLE, f"{out}/report", run)
    return spark.read.schema(schemas.LA_FIRES).parquet(own) if run else table.where(F.col("fire_id") > offset)


def load_period_means(spark: SparkSession, recs: DataFrame, out: str | None = None) -> DataFrame:
    """Load LA-shaped records into an empty table and return its period means."""
    out = out or new_workspace(spark, "la-load")
    load_la(spark, recs, out)
    return analytics.period_means(stored_facts(spark, out))


def la_incident_load(spark: SparkSession, data_dir: str, out: str | None = None, run: str | None = None) -> DataFrame:
    return load_la(spark, records(spark, data_dir), out or new_workspace(spark, "la-load"), run=run)


def table_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Two consecutive loads into an empty la_fires: ids continue, rows repeat."""
    out = out or new_workspace(spark, "la-append")
    recs = records(spark, data_dir)
    load_la(spark, recs, out)
    load_la(spark, recs, out)
    return stored_facts(spark, out)


def la_repeated_runs(spark: SparkSession, data_dir: str, k: int = 3, n: int = 100, out: str | None = None) -> DataFrame:
    """k runs that each reload the first n landed records into la_fires."""
    out = out or new_workspace(spark, "la-runs")
    recs = records(spark, data_dir)
    for _ in range(k):
        load_la(spark, recs, out, limit=n)
    return stored_facts(spark, out)


def la_fires_merge(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One fact per (incident_number, dispatch_sequence), the earliest landed copy."""
    facts = clean.la_facts(records(spark, data_dir), ["incident_number", "dispatch_sequence"]).withColumnRenamed(
        "seq", "first_seq"
    )
    keys = ["incident_number", "dispatch_sequence"]
    path = f"{out or new_workspace(spark, 'la-merge')}/la_fires_by_unit"
    upsert(spark, keep_latest(facts, keys, "first_seq", largest=False), path, keys, "first_seq", largest=False)
    return spark.read.parquet(path).select(*keys, "first_seq", "time", "response_time")


def response_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispatching station: accepted units, mean wrapped response time,
    and how many clock pairs crossed midnight.

    One station can dispatch a large share of all units; the aggregate is
    combined map-side, so it shuffles one row per station per task.
    """
    parsed = clean.la_parsed(records(spark, data_dir)).where(clean.la_accepted())
    start, end = F.col(clean.CREATED_US), F.col(clean.ON_SCENE_US)
    return parsed.groupBy("station").agg(
        F.count(F.lit(1)).alias("units"),
        mean_of_rounded(round2(micros_diff_minutes(start, end, True))).alias("avg_response_time"),
        F.count(F.when(end < start, 1)).alias("midnight_crossings"),
    )


def unit_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """LA response per unit type and two-hour period.

    units counts accepted unit records, avg_response_time is the mean wrapped
    duration (rounded per row), midnight_crossings the pairs whose on-scene
    clock reads earlier than the creation clock. Engines, ambulances and
    chiefs are dispatched differently, so their means are kept apart.
    """
    parsed = clean.la_parsed(records(spark, data_dir)).where(clean.la_accepted())
    start, end = F.col(clean.CREATED_US), F.col(clean.ON_SCENE_US)
    return (
        parsed.withColumn("period", period_bucket(micros_to_hhmm(start)))
        .groupBy("unit_type", "period")
        .agg(
            F.count(F.lit(1)).alias("units"),
            mean_of_rounded(round2(micros_diff_minutes(start, end, True))).alias("avg_response_time"),
            F.count(F.when(end < start, 1)).alias("midnight_crossings"),
        )
    )
