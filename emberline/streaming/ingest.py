"""Incremental loads: landed rows arrive as a stream and are loaded once each.

Every stream keeps a checkpoint, so a stopped run resumes after the last
committed micro-batch. Each micro-batch writes its outputs into folders named
after its batch id with overwrite semantics: a batch replayed after a failure
replaces its own earlier partial output instead of adding to it. Running
measures are kept as small per-batch partial aggregates (exact integer sums
and counts), so the current value is one cheap sum over them and never a
rescan of all loaded facts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.numbers import beyond, hundredths, mean_of_sums
from emberline.sources.schemas import TABLE_SCHEMAS
from emberline.sources.tables import is_directory, path_exists, table_path

BATCH = "batch_id"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files, under its declared schema.

    A table stored as a folder streams the files arriving in that folder; a
    table stored as a single file is picked out of its data folder by name.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(data_dir)


def stream_folder(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder, read as a stream under `name`'s schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Store one micro-batch's output; a replay of the batch replaces it."""
    df.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All stored micro-batch outputs of a folder (optionally only earlier batches)."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, {BATCH} long")
    df = spark.read.parquet(folder)
    return df if before is None else df.where(F.col(BATCH) < before)


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, once: bool = True) -> None:
    """Process everything available now through `handler`, then stop.

    A later run with the same checkpoint picks up only what arrived since.
    """
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if once else query
    query.start().awaitTermination()


def partial_sums(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """fires, hundredths and beyond of one batch of facts per value of `keys`: sums that add up to a mean."""
    minutes = F.col("response_time")
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fires"), F.sum(hundredths(minutes)).alias("hundredths"), F.sum(beyond(minutes)).alias("beyond")
    )


def period_partials(facts: DataFrame) -> DataFrame:
    """The partial sums of one batch of facts with a period."""
    return partial_sums(facts, ["period"])


def running_totals(spark: SparkSession, folder: str, partials: DataFrame, batch_id: int, keys: Sequence[str] = ("period",)) -> None:
    """Store the totals after `batch_id`: the previous batch's totals plus this batch's partials.

    Micro-batch ids are consecutive and a replayed batch keeps its id, so the
    totals after batch N are always built from those after N-1, and each
    refresh costs one batch's worth of work however long the stream has run.
    """
    both = partials.drop(BATCH)
    prior = f"{folder}/{BATCH}={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, prior):
        both = spark.read.parquet(prior).unionByName(both)
    elif batch_id > 0 and path_exists(spark, folder):
        # No totals right before this batch: take the latest earlier ones.
        both = latest_totals(spark, folder, before=batch_id).unionByName(both, allowMissingColumns=True)
    sums = [F.sum(c).alias(c) for c in both.columns if c not in keys]
    write_batch(both.groupBy(*keys).agg(*sums), folder, batch_id)


def latest_totals(spark: SparkSession, folder: str, before: int | None = None, keys: str = "period string") -> DataFrame:
    """The totals stored by the most recent batch (before `before`, if given); none, with columns `keys`, before the first."""
    schema = f"{keys}, fires long, hundredths long, beyond double"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(folder)
    if before is not None:
        stored = stored.where(F.col(BATCH) < before)
    last = stored.agg(F.max(BATCH)).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return stored.where(F.col(BATCH) == last).drop(BATCH)


def current_period_means(totals: DataFrame) -> DataFrame:
    """(period, fires, avg_response_time) from the totals of all batches."""
    return totals.select("period", "fires", mean_of_sums(F.col("hundredths"), F.col("beyond"), F.col("fires")).alias("avg_response_time"))
