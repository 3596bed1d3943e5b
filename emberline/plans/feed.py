"""Feed scans: recorded responses read back through the feed data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.landing import LA_FIELDS_OUT, NYC_FIELDS_OUT, unique_files
from emberline.session import new_workspace
from emberline.sources import feed
from emberline.sources.tables import read_landed


def _land(spark: SparkSession, data_dir: str, city: str, out: str | None) -> str:
    path = f"{out or new_workspace(spark, 'feed')}/responses/{city}"
    pages = unique_files(read_landed(spark, data_dir, "feed_pages").where(F.col("city") == city))
    feed.land_responses(pages, path)
    return path


def scan(spark: SparkSession, path: str, layout: str, fields: list[str], on_error: str) -> DataFrame:
    feed.register(spark)
    return (
        spark.read.format(feed.FORMAT)
        .option("path", path)
        .option("layout", layout)
        .option("fields", ",".join(fields))
        .option("on_error", on_error)
        .load()
    )


def feed_scan_equality(
    spark: SparkSession,
    data_dir: str,
    field: str = "incident_classification_group",
    value: str = "Structural Fires",
    on_error: str = "fail",
    out: str | None = None,
) -> DataFrame:
    """NYC responses filtered at the source by field = value.

    The listed responses (one copy per file id) are recorded as one file
    each and read back through the feed source, one partition per response,
    with the equality filter applied inside the reader. A response with a
    status other than 200 yields no rows with on_error='skip' and fails the
    scan with on_error='fail'; a body that is not JSON in the pages layout
    yields no rows.
    """
    path = _land(spark, data_dir, "nyc", out)
    fields = list(dict.fromkeys(NYC_FIELDS_OUT + [field]))
    df = scan(spark, path, "pages", fields, on_error).where(F.col(field) == value)
    return df.select("fetch_no", "page", "pos", *NYC_FIELDS_OUT)


def feed_scan_not_null(
    spark: SparkSession,
    data_dir: str,
    field: str = "on_scene_time_gmt",
    on_error: str = "fail",
    out: str | None = None,
) -> DataFrame:
    """LA responses filtered at the source by field IS NOT NULL.

    As feed_scan_equality, for flat arrays of records: a record passes when
    the field is present and not JSON null (an empty string passes).
    """
    path = _land(spark, data_dir, "la", out)
    fields = list(dict.fromkeys(LA_FIELDS_OUT + [field]))
    df = scan(spark, path, "records", fields, on_error).where(F.col(field).isNotNull())
    return df.select("fetch_no", "pos", *LA_FIELDS_OUT)


def readable_structural_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed_scan_equality over the responses that succeeded."""
    return feed_scan_equality(spark, data_dir, on_error="skip")


def readable_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """feed_scan_not_null over the responses that succeeded."""
    return feed_scan_not_null(spark, data_dir, on_error="skip")
