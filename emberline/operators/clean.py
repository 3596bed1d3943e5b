"""Fact rules of the two loads: which raw records become facts, and why not.

NYC records carry a precomputed duration; a record is a candidate when it is
a structural fire with a valid-response flag of exactly 'Y'. LA unit records
carry two clock readings and every record is a candidate. A candidate either
becomes a fact or is set aside with exactly one reason, so bad rows never stop
a run and never reach a fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.clock import clock_micros, micros_diff_minutes, micros_to_hhmm
from emberline.functions.numbers import decimal_value, round2
from emberline.functions.text import iso_date_part, iso_time_part

STRUCTURAL_FIRES = "Structural Fires"
VALID_FLAG = "Y"

NYC = "nyc"
LA = "la"


# ---- NYC -------------------------------------------------------------------

def nyc_is_structural(group: Column | None = None) -> Column:
    return (group if group is not None else F.col("incident_classification_group")).eqNullSafe(STRUCTURAL_FIRES)


def nyc_has_valid_flag(flag: Column | None = None) -> Column:
    """Exactly 'Y': case and blanks count, null and absent never match."""
    return (flag if flag is not None else F.col("valid_incident_rspns_time_indc")).eqNullSafe(VALID_FLAG)


def nyc_is_candidate() -> Column:
    return nyc_is_structural() & nyc_has_valid_flag()


SECONDS = "_seconds"


def nyc_parsed(records: DataFrame) -> DataFrame:
    """NYC candidates with the response seconds parsed once into `_seconds`."""
    return records.where(nyc_is_candidate()).withColumn(
        SECONDS, decimal_value(F.col("incident_response_seconds_qy"))
    )


def nyc_reject_reason() -> Column:
    """First failing check of a parsed NYC candidate, null when it is a fact."""
    dt = F.col("first_activation_datetime")
    return (
        F.when(dt.isNull(), "missing_datetime")
        .when(F.instr(dt, "T") == 0, "bad_datetime")
        .when(F.col("incident_response_seconds_qy").isNull(), "missing_seconds")
        .when(F.col(SECONDS).isNull(), "bad_seconds")
    )


def nyc_fact_columns() -> list[Column]:
    """date, time and response_time of an accepted, parsed NYC record."""
    dt = F.col("first_activation_datetime")
    return [
        iso_date_part(dt).alias("date"),
        iso_time_part(dt).alias("time"),
        round2(F.col(SECONDS) / 60).alias("response_time"),
    ]


def nyc_classified(records: DataFrame) -> DataFrame:
    """NYC candidates with their reject reason (null for facts)."""
    return nyc_parsed(records).withColumn("reason", nyc_reject_reason())


def nyc_facts(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted NYC records as (seq, date, time, response_time, *keep)."""
    keep = keep or []
    return nyc_parsed(records).where(nyc_reject_reason().isNull()).select("seq", *nyc_fact_columns(), *keep)


def nyc_rejects(records: DataFrame) -> DataFrame:
    return (
        nyc_classified(records)
        .where(F.col("reason").isNotNull())
        .select(F.lit(NYC).alias("city"), "seq", "reason")
    )


# ---- LA --------------------------------------------------------------------

CREATED = "incident_creation_time_gmt"
ON_SCENE = "on_scene_time_gmt"


CREATED_US = "_created_us"
ON_SCENE_US = "_on_scene_us"


def la_parsed(records: DataFrame) -> DataFrame:
    """LA records with both clocks parsed once into microseconds after midnight."""
    return records.withColumn(CREATED_US, clock_micros(F.col(CREATED))).withColumn(
        ON_SCENE_US, clock_micros(F.col(ON_SCENE))
    )


def la_reject_reason() -> Column:
    """First failing check of a parsed LA unit record, null when it is accepted."""
    return (
        F.when(F.col(CREATED).isNull(), "missing_creation")
        .when(F.col(ON_SCENE).isNull(), "missing_on_scene")
        .when(F.col(CREATED_US).isNull(), "bad_creation")
        .when(F.col(ON_SCENE_US).isNull(), "bad_on_scene")
    )


def la_fact_columns(wrap_midnight: bool = False) -> list[Column]:
    """time and response_time of an accepted, parsed LA record.

    Without wrap_midnight a clock pair across midnight gives a negative
    duration (the feed has no dates); with it the pair crosses into the next
    day.
    """
    return [
        micros_to_hhmm(F.col(CREATED_US)).alias("time"),
        round2(micros_diff_minutes(F.col(CREATED_US), F.col(ON_SCENE_US), wrap_midnight)).alias("response_time"),
    ]


def la_accepted() -> Column:
    return F.col(CREATED_US).isNotNull() & F.col(ON_SCENE_US).isNotNull()


def la_facts(records: DataFrame, keep: list[str] | None = None, wrap_midnight: bool = False) -> DataFrame:
    """Accepted LA records as (seq, time, response_time, *keep)."""
    keep = keep or []
    return la_parsed(records).where(la_accepted()).select("seq", *la_fact_columns(wrap_midnight), *keep)


def la_rejects(records: DataFrame) -> DataFrame:
    return (
        la_parsed(records)
        .where(~la_accepted())
        .select(F.lit(LA).alias("city"), "seq", la_reject_reason().alias("reason"))
    )
