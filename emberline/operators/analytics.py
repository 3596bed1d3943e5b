"""Grouped measures over fact tables: counts and means per period and area."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.numbers import mean_of_rounded
from emberline.functions.text import period_bucket


def with_period(facts: DataFrame, time_col: str = "time") -> DataFrame:
    return facts.withColumn("period", period_bucket(F.col(time_col)))


def period_means(facts: DataFrame) -> DataFrame:
    """(period, avg_response_time): mean rounded minutes per two-hour period."""
    return (
        with_period(facts)
        .groupBy("period")
        .agg(mean_of_rounded(F.col("response_time")).alias("avg_response_time"))
    )


def grouped_counts_means(facts: DataFrame, keys: list[Column | str]) -> DataFrame:
    """fires and avg_response_time per group of `keys`."""
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fires"),
        mean_of_rounded(F.col("response_time")).alias("avg_response_time"),
    )


def nearest_rank_quantiles(facts: DataFrame, group: str, value: str, qs: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank quantiles per group.

    For q = num/den the value is the k-th smallest with k the smallest
    integer >= q*n. Rows are first reduced to (group, value, count), so the
    per-group sort runs over distinct values, not rows, and a group holding a
    third of all rows costs no more than its distinct values.
    """
    freq = facts.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(group)
    ranked = freq.withColumn("_cum", F.sum("_c").over(upto)).withColumn("_n", F.sum("_c").over(everything))
    aggs = [F.first("_n").alias("fires")]
    for name, (num, den) in qs.items():
        k = F.floor((F.col("_n") * num + (den - 1)) / den)  # ceil(n * num / den), exact in integers
        aggs.append(F.min(F.when(F.col("_cum") >= k, F.col(value))).alias(name))
    return ranked.groupBy(group).agg(*aggs)


def running_sums(df: DataFrame, group: Sequence[str], at: str, part: Column, sums: dict[str, Column]) -> DataFrame:
    """Add, for each name in `sums`, the sum of its column over the group's rows up to this one in the order of `at`.

    `at` differs between the rows of a group. `part` must not fall as `at`
    rises; each part of a group is summed in a task of its own, and one row for
    each part carries the sum on to the next, so that a group may hold most rows.
    """
    keys = [*group, "_part"]
    cut = df.withColumn("_part", part).withColumns({f"_{k}": c for k, c in sums.items()})
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*keys).agg(*(F.sum(f"_{k}").alias(f"_{k}") for k in sums))
    starts = starts.select(*keys, *(F.coalesce(F.sum(f"_{k}").over(before), F.lit(0)).alias(f"_start_{k}") for k in sums))
    inside = Window.partitionBy(*keys).orderBy(at).rowsBetween(Window.unboundedPreceding, 0)
    added = {k: F.col(f"_start_{k}") + F.coalesce(F.sum(f"_{k}").over(inside), F.lit(0)) for k in sums}
    return cut.join(starts, keys).withColumns(added).drop("_part", *(f"_{k}" for k in sums), *(f"_start_{k}" for k in sums))
