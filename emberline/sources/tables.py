"""Landed tables in, stored tables out, all as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table under its declared schema (no inference)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table; a table never written reads as empty."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace a stored table with `df`; a rerun leaves the same contents."""
    df.write.mode("overwrite").parquet(path)


def append(df: DataFrame, path: str) -> None:
    """Add rows to a stored table, keeping what it holds."""
    df.write.mode("append").parquet(path)


def write_once(df: DataFrame, path: str) -> None:
    """Store `df` at `path` unless an earlier attempt has; what one left half-written is replaced."""
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        overwrite(df, path)


def next_number(df: DataFrame, col: str) -> int:
    """The number after the largest of an integral column, 0 for an empty table."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) + 1 if v is not None else 0


def max_or_zero(df: DataFrame, col: str) -> int:
    """Largest value of an integral column, 0 for an empty table."""
    v = df.agg(F.max(col)).first()[0]
    return int(v) if v is not None else 0
