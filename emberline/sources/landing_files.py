"""Landing folders of JSON Lines records, read without ever being rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from emberline.sources.tables import path_exists

LANDING_KEYS = [("page_no", T.LongType()), ("pos", T.IntegerType()), ("seq", T.LongType())]


def landing_schema(record: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in LANDING_KEYS] + list(record.fields))


def read_landing_or_empty(spark: SparkSession, path: str, record: T.StructType) -> DataFrame:
    """Records of a landing folder; a missing folder holds no records.

    Malformed lines are dropped rather than failing the read, and the folder
    is never modified.
    """
    schema = landing_schema(record)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)
