"""Report jobs: render, store and read back the text report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.numbers import mean_of_sums
from emberline.functions.text import period_bucket
from emberline.operators import analytics, clean
from emberline.operators import reports as rep
from emberline.plans import la, nyc
from emberline.session import materialize, new_workspace
from emberline.sources import report_files
from emberline.sources.tables import read_landed
from emberline.streaming.ingest import partial_sums


def _sections(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = nyc.fires_per_neighborhood(spark, data_dir)
    return nyc.report_sections_nyc(counts, nyc.avg_response_by_period(spark, data_dir)).unionByName(
        la.la_section(la.avg_response_by_period(spark, data_dir))
    )


def fire_report_build(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The three-section report, stored as one text file replacing any earlier one."""
    lines = rep.number_lines(_sections(spark, data_dir))
    path = f"{out or new_workspace(spark, 'report')}/report"
    report_files.start_report(lines, path)
    return rep.with_section_numbers(report_files.read_report(spark, path))


def report_overwrite(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """A new report holding only the borough count section."""
    counts = nyc.fires_per_neighborhood(spark, data_dir)
    path = f"{out or new_workspace(spark, 'report')}/report"
    report_files.start_report(rep.number_lines(rep.section(rep.count_section_rows(counts), rep.COUNTS_TITLE, 1, False)), path)
    return report_files.read_report(spark, path)


def report_append(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append the NYC then the LA period section to a counts-only report.

    Returns the appended lines, numbered after the existing ones.
    """
    out = out or new_workspace(spark, "report")
    path = f"{out}/report"
    existing = report_overwrite(spark, data_dir, out).count()
    for means, title, no in (
        (nyc.avg_response_by_period(spark, data_dir), rep.NYC_TITLE, 2),
        (la.avg_response_by_period(spark, data_dir), rep.LA_TITLE, 3),
    ):
        start = report_files.line_count(spark, path) + 1
        lines = rep.number_lines(rep.section(rep.period_section_rows(means), title, no, True), start)
        report_files.append_to_report(spark, lines, path)
    return report_files.read_report(spark, path).where(F.col("line_no") > existing)


def saved_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.report_lines(read_landed(spark, data_dir, "saved_reports"))


def report_section_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.section_count_rows(saved_lines(spark, data_dir))


def report_period_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.section_period_rows(saved_lines(spark, data_dir))


def saved_report_audit(spark: SparkSession, data_dir: str, tolerance: float = 0.005001) -> DataFrame:
    """Each value of the saved reports beside the one that the records landed by then give.

    Records are first summed per value and landing time. Reports take their
    place in the same order of time, where running sums give them what had
    landed, so that records are read once for all reports.
    """
    lines = saved_lines(spark, data_dir)
    counts = rep.count_entries(lines).select("report_id", "written_at", F.inline("entries"))
    means = rep.period_entries(lines).select("report_id", "written_at", F.inline("entries"))
    entry = ["report_id", "written_at", "line_no"]
    saved = materialize(
        counts.select(*entry, F.lit("fires").alias("section"), F.col("neighborhood").alias("label"), F.col("num_fires").cast("double").alias("saved"))
        .unionByName(means.select(*entry, F.lower("city").alias("section"), F.col("period").alias("label"), F.col("avg_minutes").alias("saved")))
    )
    fires = clean.nyc_facts(nyc.records(spark, data_dir), ["incident_borough", "fetched_at"])
    units = clean.la_facts(la.records(spark, data_dir), ["fetched_at"])
    at = ["section", "label", "at"]

    def landed(facts: DataFrame, section: str, label: Column) -> DataFrame:
        return partial_sums(facts.select(F.lit(section).alias("section"), label.alias("label"), F.col("fetched_at").alias("at"), "response_time"), at)

    period = period_bucket(F.col("time"))
    events = landed(fires, "fires", F.col("incident_borough")).unionByName(landed(fires, "nyc", period)).unionByName(landed(units, "la", period))
    asked = saved.select("section", "label", F.col("written_at").alias("at")).distinct()
    sums = ["fires", "hundredths", "beyond"]
    timeline = events.unionByName(asked, allowMissingColumns=True).groupBy(*at).agg(*(F.sum(c).alias(c) for c in sums))
    month = F.year("at") * 12 + F.month("at")
    known = analytics.running_sums(timeline, ["section", "label"], "at", month, {f"all_{c}": F.col(c) for c in sums})
    mean = mean_of_sums(F.col("all_hundredths"), F.col("all_beyond"), F.when(F.col("all_fires") > 0, F.col("all_fires")))
    value = F.when(F.col("section") == "fires", F.col("all_fires").cast("double")).otherwise(mean)
    known = known.select("section", "label", F.col("at").alias("written_at"), value.alias("recomputed"))
    return saved.join(known, ["section", "label", "written_at"], "left").select(
        "report_id", "line_no", "section", "label", "saved", "recomputed", (F.abs(F.col("saved") - F.col("recomputed")) <= tolerance).alias("agrees")
    )


def report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved report: sections present, readable and unreadable lines."""
    body, none = F.col("body"), F.lit(0)
    counted = rep.count_entries(saved_lines(spark, data_dir)).withColumnRenamed("entries", "counts")
    return rep.period_entries(counted).select(
        "report_id",
        body.contains(rep.COUNTS_MARK).alias("has_counts"),
        body.contains(rep.NYC_MARK).alias("has_nyc"),
        body.contains(rep.LA_MARK).alias("has_la"),
        F.when(F.col("counts").isNull(), none).otherwise(F.size("counts")).cast("long").alias("count_lines"),
        F.when(F.col("counts").isNull(), none)
        .otherwise(F.size(F.filter("counts", lambda e: e["num_fires"].isNull())))
        .cast("long")
        .alias("bad_count_lines"),
        F.when(F.col("entries").isNull(), none).otherwise(F.size("entries")).cast("long").alias("period_lines"),
        body.endswith("\n").alias("ends_with_newline"),
    )
