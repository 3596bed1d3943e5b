"""Gap-free surrogate keys and running offsets in a fixed order.

A global row_number() would move every row into one partition. Instead rows
are cut into ranges of the ordering key (buckets), each bucket is numbered on
its own, and a small table of per-bucket totals supplies each bucket's
starting offset. Bucket totals are one row per bucket, so that table stays
small; Spark's adaptive execution broadcasts it when its measured size is
under the broadcast threshold and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def seq_bucket(order_col: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Bucket of an integral ordering column: ranges of `width` values."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def running_offset(
    df: DataFrame,
    order_cols: Sequence[str],
    weight: Column,
    out_col: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Add `out_col`: the sum of `weight` over all rows ordered before this one.

    `bucket` must be non-decreasing in the order of `order_cols`; it bounds
    how many rows one window task sorts. By default it is a range of the
    first ordering column.
    """
    if bucket is None:
        bucket = seq_bucket(order_cols[0])
    keyed = df.withColumn("_bucket", bucket).withColumn("_weight", weight.cast("long"))
    totals = keyed.groupBy("_bucket").agg(F.sum("_weight").alias("_total"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")
    )
    inside = (
        Window.partitionBy("_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(starts, "_bucket")
        .withColumn(
            out_col,
            F.col("_start") + F.coalesce(F.sum("_weight").over(inside), F.lit(0)),
        )
        .drop("_bucket", "_weight", "_start")
    )


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    id_col: str,
    start: int | Column = 1,
    bucket: Column | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... without gaps in the order of `order_cols`.

    The numbering depends only on the ordering columns, never on how the
    input is partitioned. `order_cols` must identify a row uniquely.
    """
    out = running_offset(df, order_cols, F.lit(1), id_col, bucket)
    return out.withColumn(id_col, (F.col(id_col) + start).cast("long"))


def number_small(df: DataFrame, order_cols: Sequence[str], id_col: str, start: int | Column = 1) -> DataFrame:
    """Number a result already cut to a few rows (after a limit)."""
    w = Window.orderBy(*order_cols)
    return df.withColumn(id_col, (F.row_number().over(w) - 1 + start).cast("long"))
