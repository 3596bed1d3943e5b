"""Jobs over both cities: validation, rejects and time-of-day comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.clock import MICROS_PER_DAY, micros_to_hhmm
from emberline.functions.text import period_bucket
from emberline.operators import analytics, clean
from emberline.plans import la, nyc
from emberline.plans.nyc import write_rejects
from emberline.session import new_workspace


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying every field their load needs; only nullness counts here."""
    n = nyc.records(spark, data_dir).where(
        clean.nyc_is_candidate()
        & F.col("first_activation_datetime").isNotNull()
        & F.col("incident_response_seconds_qy").isNotNull()
    )
    l = la.records(spark, data_dir).dropna(subset=[clean.CREATED, clean.ON_SCENE])
    return n.select(F.lit(clean.NYC).alias("city"), "seq").unionByName(l.select(F.lit(clean.LA).alias("city"), "seq"))


def all_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.nyc_rejects(nyc.records(spark, data_dir)).unionByName(clean.la_rejects(la.records(spark, data_dir)))


def reject_malformed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows the loads cannot use, each with its first failing check, stored."""
    path = f"{out or new_workspace(spark, 'rejects')}/rejects"
    write_rejects(clean.nyc_rejects(nyc.records(spark, data_dir)), path, clean.NYC)
    write_rejects(clean.la_rejects(la.records(spark, data_dir)), path, clean.LA)
    return spark.read.parquet(path).select("city", "seq", "reason")


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_rejects(spark, data_dir).groupBy("city", "reason").agg(F.count(F.lit(1)).alias("rows"))


def fires_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    n = clean.nyc_facts(nyc.records(spark, data_dir)).select(F.lit(clean.NYC).alias("city"), "time")
    l = clean.la_facts(la.records(spark, data_dir)).select(F.lit(clean.LA).alias("city"), "time")
    return (
        n.unionByName(l)
        .groupBy("city", period_bucket(F.col("time")).alias("period"))
        .agg(F.count(F.lit(1)).alias("fires"))
    )


def _compare(nyc_means: DataFrame, la_means: DataFrame) -> DataFrame:
    """Full outer join of two (period, avg) results: both means and their difference."""
    return (
        nyc_means.withColumnRenamed("avg_response_time", "nyc_avg")
        .join(la_means.withColumnRenamed("avg_response_time", "la_avg"), "period", "full_outer")
        .select("period", "nyc_avg", "la_avg", (F.col("nyc_avg") - F.col("la_avg")).alias("diff"))
    )


def city_period_comparison(spark: SparkSession, data_dir: str, offset_minutes: int = 0) -> DataFrame:
    """NYC and LA mean response times in the same two-hour periods.

    LA durations are read as crossing midnight when negative. offset_minutes
    shifts the LA creation clock (modulo one day) before its period is taken,
    for clocks recorded in another zone; durations are unchanged.
    """
    nyc_means = analytics.period_means(clean.nyc_facts(nyc.records(spark, data_dir)))
    la_recs = la.records(spark, data_dir)
    la_facts = clean.la_facts(la_recs, [clean.CREATED_US], wrap_midnight=True)
    if offset_minutes:
        shifted = F.pmod(F.col(clean.CREATED_US) + F.lit(offset_minutes * 60_000_000), F.lit(MICROS_PER_DAY))
        la_facts = la_facts.withColumn("time", micros_to_hhmm(shifted))
    return _compare(nyc_means, analytics.period_means(la_facts))


def city_comparison_local_time(spark: SparkSession, data_dir: str, la_zone: str = "America/Los_Angeles") -> DataFrame:
    """NYC and LA response times at the same local hour of the day.

    NYC activation times are local clock readings. LA readings are GMT clocks
    without a date; each is moved to local time with the zone offset in
    force on the day its record landed, which resolves daylight saving up to
    the day of a change. Means are over wrapped, rounded durations, with
    fact counts, per two-hour local period.
    """
    nyc_facts = clean.nyc_facts(nyc.records(spark, data_dir))
    la_facts = clean.la_facts(la.records(spark, data_dir), [clean.CREATED_US, "fetched_at"], wrap_midnight=True)
    midnight = F.col("fetched_at").cast("date").cast("timestamp_ntz")
    gmt = F.timestamp_add("MICROSECOND", F.col(clean.CREATED_US), midnight)
    local = F.convert_timezone(F.lit("UTC"), F.lit(la_zone), gmt)
    la_local = la_facts.withColumn("time", F.date_format(local, "HH:mm"))

    def per_period(facts: DataFrame, prefix: str) -> DataFrame:
        return analytics.grouped_counts_means(analytics.with_period(facts), ["period"]).select(
            "period", F.col("fires").alias(f"{prefix}_fires"), F.col("avg_response_time").alias(f"{prefix}_avg")
        )

    return (
        per_period(nyc_facts, "nyc")
        .join(per_period(la_local, "la"), "period", "full_outer")
        .select("period", "nyc_fires", "nyc_avg", "la_fires", "la_avg", (F.col("nyc_avg") - F.col("la_avg")).alias("diff"))
    )
