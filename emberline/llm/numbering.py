"""Gap-free numbering inside groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: str, order: Sequence[str], out: str, cells: int = 256) -> DataFrame:
    """Add `out`: 0, 1, 2, ... over the rows of each value of `group`, without gaps.

    A group is spread over `cells` parts by a hash of `order`, each numbered
    by its own task, so that one group may hold most of the rows. Only one
    count for each part is summed in sequence.
    """
    parted = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy(group, "_cell")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_cell").orderBy(*order)
    return (
        parted.join(starts, [group, "_cell"])
        .withColumn(out, (F.col("_start") + F.row_number().over(inside) - 1).cast("long"))
        .drop("_cell", "_start")
    )
