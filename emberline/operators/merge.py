"""Keyed merges into stored tables: one row per key, latest or earliest wins."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.sources.tables import path_exists


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str, largest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (or smallest) `order_col`.

    An aggregate with a partial, map-side step: each task first keeps one row
    per key, so a key repeated many times costs one row per task in the
    shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    pick = F.max_by if largest else F.min_by
    packed = F.struct(*[F.col(c) for c in others])
    return df.groupBy(*keys).agg(pick(packed, F.col(order_col)).alias("_row")).select(*keys, "_row.*")


def rewrite_buckets(
    spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame], buckets: int
) -> None:
    """Replace the parts of the table at `path` that share keys with `updates` by `merge` of old and new rows.

    The table is partitioned by `bucket`, a hash of the keys. Only buckets that
    hold a key of `updates` are rewritten, and they are replaced once their new
    files are complete, so that a merge that fails before leaves the table as it was.
    `buckets` must stay the same for a table.
    """
    rows = with_bucket(updates, keys, buckets)
    if path_exists(spark, path):
        rows = stored_with(spark, path, rows).unionByName(rows)
    merged = merge(rows).hint("rebalance", F.col("bucket"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def with_bucket(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def stored_with(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """The stored rows in the buckets of `rows`."""
    touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]  # as many rows as buckets, at most
    return spark.read.parquet(path).where(F.col("bucket").isin(touched))


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    order_col: str,
    largest: bool = True,
    buckets: int = 64,
) -> None:
    """Merge `updates` into the table at `path` by `keys`.

    With largest=True a row with a larger `order_col` replaces the stored
    one (latest version wins); with largest=False the stored earliest copy is
    kept. Merging the same rows again changes nothing. See `rewrite_buckets`
    for how the table is stored.
    """
    rewrite_buckets(spark, updates, path, keys, lambda rows: keep_latest(rows, keys, order_col, largest), buckets)


def extend_history(
    spark: SparkSession, updates: DataFrame, path: str, key: str, order_col: str, values: Sequence[str], buckets: int = 64
) -> None:
    """Add `updates` to the table of versions at `path`: a row opens a version of its key if any of `values` changed.

    Stored versions have version (1, 2, ... within the key) and until, the
    `order_col` at which the next one opened. Updates that come in order give
    the same history in any split, and the same ones again change nothing.
    """

    def versions(rows: DataFrame) -> DataFrame:
        inside = Window.partitionBy(key).orderBy(order_col)
        state = F.struct(*values)
        opened = (
            rows.dropDuplicates([key, order_col])
            .withColumn("_first", F.lag(order_col).over(inside).isNull())
            .withColumn("_before", F.lag(state).over(inside))
            .where(F.col("_first") | ~state.eqNullSafe(F.col("_before")))
        )
        return opened.drop("_first", "_before").withColumns(
            {"version": F.row_number().over(inside).cast("long"), "until": F.lead(order_col).over(inside)}
        )

    blank = updates.withColumns({"version": F.lit(None).cast("long"), "until": F.lit(None).cast("long")})
    rewrite_buckets(spark, blank, path, [key], versions, buckets)
