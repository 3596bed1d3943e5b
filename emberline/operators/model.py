"""Borough dimension, fact-to-borough bridge and the joins over them.

Borough names are compared as exact text: case, blanks and Unicode form all
count, so 'NORTHGATE' and 'northgate ' are two members. Null names never
become members and never join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.clean import (
    nyc_has_valid_flag,
    nyc_is_candidate,
    nyc_is_structural,
    nyc_parsed,
    nyc_reject_reason,
)
from emberline.operators.keys import number_rows

BOROUGH = "incident_borough"


def borough_first_seen(records: DataFrame) -> DataFrame:
    """(neighborhood, first_seq, first_page) of every candidate borough name."""
    return (
        records.where(nyc_is_candidate() & F.col(BOROUGH).isNotNull())
        .groupBy(F.col(BOROUGH).alias("neighborhood"))
        .agg(F.min("seq").alias("first_seq"), F.min_by("page_no", "seq").alias("first_page"))
    )


def dimension_from_candidates(candidates: DataFrame) -> DataFrame:
    """The dimension from already selected candidate rows (seq, incident_borough)."""
    first = (
        candidates.where(F.col(BOROUGH).isNotNull())
        .groupBy(F.col(BOROUGH).alias("neighborhood"))
        .agg(F.min("seq").alias("first_seq"))
    )
    return number_rows(first, ["first_seq"], "neighborhood_id").select("neighborhood_id", "neighborhood")


def dimension_first_seen(records: DataFrame) -> DataFrame:
    """Distinct candidate borough names numbered 1..K by first appearance."""
    first = borough_first_seen(records)
    return number_rows(first, ["first_seq"], "neighborhood_id").select("neighborhood_id", "neighborhood")


def dimension_new_members(stored: DataFrame, records: DataFrame, max_stored_id: int) -> DataFrame:
    """Get-or-create: stored members keep their id; new names follow the highest id.

    Returns (neighborhood_id, neighborhood, is_new, added_page) for every
    member, stored and new; added_page is the landed page of a new name's
    first appearance. Applying it again to its own output adds nothing.
    """
    first = borough_first_seen(records)
    new = first.join(stored.select("neighborhood"), "neighborhood", "left_anti")
    new = number_rows(new, ["first_seq"], "neighborhood_id", start=max_stored_id + 1)
    return stored.select(
        "neighborhood_id", "neighborhood", F.lit(False).alias("is_new"), F.lit(None).cast("long").alias("added_page")
    ).unionByName(
        new.select("neighborhood_id", "neighborhood", F.lit(True).alias("is_new"), F.col("first_page").cast("long").alias("added_page"))
    )


def bridge_lookup(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """(fire_id, neighborhood_id) for each fact with a borough, from the same record.

    The dimension is one row per distinct name; the adaptive planner
    broadcasts it when its measured size allows and otherwise joins with a
    shuffle, splitting a hot borough across tasks.
    """
    return (
        facts.where(F.col(BOROUGH).isNotNull())
        .join(dim.withColumnRenamed("neighborhood", BOROUGH), BOROUGH, "inner")
        .select("fire_id", "neighborhood_id")
    )


def bridge_positional(records: DataFrame, dim: DataFrame, limit: int | None = None) -> DataFrame:
    """The bridge numbered by position among scanned structural-fire records.

    Valid-flag rows with no borough are dropped first; every other
    structural-fire record takes a number, whatever its validity, and only
    valid-flag rows emit a bridge row. Ids therefore need not match fact ids.
    """
    scanned = records.where(
        nyc_is_structural() & ~(nyc_has_valid_flag() & F.col(BOROUGH).isNull())
    ).select("seq", "valid_incident_rspns_time_indc", BOROUGH)
    if limit is not None:
        scanned = scanned.orderBy("seq").limit(limit)
    numbered = number_rows(scanned, ["seq"], "fire_id")
    return (
        numbered.where(nyc_has_valid_flag())
        .join(dim.withColumnRenamed("neighborhood", BOROUGH), BOROUGH, "inner")
        .select("fire_id", "neighborhood_id")
    )


def left_join_chain(dim: DataFrame, bridge: DataFrame, facts: DataFrame) -> DataFrame:
    """dimension LEFT JOIN bridge LEFT JOIN facts.

    Written as the inner part (bridge rows with their member, then their fact
    if any) plus the members without any bridge row. This keeps the large
    bridge on the streamed side of every join, so a hot borough never lands
    in one task, and finds the members without a bridge row from the small
    set of distinct bridge ids.
    """
    fact_ids = facts.select(F.col("fire_id").alias("fact_fire_id"))
    linked = (
        bridge.join(dim, "neighborhood_id", "inner")
        .join(fact_ids, F.col("fire_id") == F.col("fact_fire_id"), "left")
        .select("neighborhood_id", "neighborhood", "fire_id", "fact_fire_id")
    )
    used = bridge.select("neighborhood_id").distinct()
    lonely = dim.join(used, "neighborhood_id", "left_anti").select(
        "neighborhood_id",
        "neighborhood",
        F.lit(None).cast("long").alias("fire_id"),
        F.lit(None).cast("long").alias("fact_fire_id"),
    )
    return linked.unionByName(lonely)


def count_per_member(dim: DataFrame, chain: DataFrame) -> DataFrame:
    """(neighborhood, num_fires): chain rows with a fact, 0 for none."""
    per = chain.where(F.col("fact_fire_id").isNotNull()).groupBy("neighborhood_id").agg(
        F.count("fact_fire_id").alias("num_fires")
    )
    return dim.join(per, "neighborhood_id", "left").select(
        "neighborhood", F.coalesce("num_fires", F.lit(0)).cast("long").alias("num_fires")
    )


def fires_per_member(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """(neighborhood, num_fires) straight from the facts' borough names.

    Equal to counting over the left join chain with the lookup bridge, but
    the facts are pre-aggregated per name before anything is joined, so the
    join sees one row per name.
    """
    per = (
        facts.where(F.col(BOROUGH).isNotNull())
        .groupBy(F.col(BOROUGH).alias("neighborhood"))
        .agg(F.count(F.lit(1)).alias("num_fires"))
    )
    return dim.join(per, "neighborhood", "left").select(
        "neighborhood", F.coalesce("num_fires", F.lit(0)).cast("long").alias("num_fires")
    )


def member_fire_counts(records: DataFrame) -> DataFrame:
    """(neighborhood, num_fires) for every dimension member in one aggregation.

    Members are the distinct non-null borough names of candidate records and
    facts are a subset of candidates, so one pass over the candidates yields
    both the member list and each member's fact count (0 when none).
    """
    return (
        nyc_parsed(records)
        .where(F.col(BOROUGH).isNotNull())
        .groupBy(F.col(BOROUGH).alias("neighborhood"))
        .agg(F.count(F.when(nyc_reject_reason().isNull(), 1)).alias("num_fires"))
    )
