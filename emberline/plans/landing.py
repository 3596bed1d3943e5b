"""Landing jobs: landed response files into ordered raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators import landing
from emberline.session import new_workspace
from emberline.sources.landing_files import read_landing_or_empty
from emberline.sources.schemas import FEED_PAGES, LA_BODY_RECORD, NYC_BODY_RECORD
from emberline.sources.tables import next_number, path_exists, read_landed, read_stored, table_path

PAGE_INDEX = "page_no long, fetch_no long, records long"


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "feed_pages")


def pages_or_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed responses; none where nothing has landed yet."""
    return read_stored(spark, table_path(data_dir, "feed_pages"), FEED_PAGES)


def list_skipped(pages: DataFrame, city: str, out: str) -> None:
    """Store which files of a city give no records, and why."""
    landing.skipped(pages, city).drop("city").write.mode("overwrite").parquet(f"{out}/skipped_files/city={city}")


def nyc_landing_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ordered raw NYC records of every readable response; skipped files listed."""
    pages = feed_pages(spark, data_dir)
    list_skipped(pages, "nyc", out or new_workspace(spark, "landing"))
    recs = landing.nyc_records(pages, NYC_BODY_RECORD)
    return recs.select("file_id", "page", "pos", *[F.col(f"rec.{c}").alias(c) for c in landing.NYC_FIELDS_OUT])


def la_landing_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ordered raw LA records of every readable response; skipped files listed."""
    pages = feed_pages(spark, data_dir)
    list_skipped(pages, "la", out or new_workspace(spark, "landing"))
    recs = landing.la_records(pages, LA_BODY_RECORD)
    return recs.select("file_id", "pos", *[F.col(f"rec.{c}").alias(c) for c in landing.LA_FIELDS_OUT])


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.audit(feed_pages(spark, data_dir))


def scan_json_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC records as maps: an absent key is missing, a JSON null is a null value."""
    recs = landing.nyc_records(feed_pages(spark, data_dir), landing.TEXT_MAP)
    return recs.select("file_id", "page", "pos", F.col("rec").alias("record"))


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = landing.la_records(feed_pages(spark, data_dir), landing.TEXT_MAP)
    return recs.select("file_id", "pos", F.col("rec").alias("record"))


def scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per file, 0 for a file that is missing, empty or corrupt."""
    if not path_exists(spark, table_path(data_dir, "feed_pages")):
        return spark.createDataFrame([], "file_id long, records long")
    return landing.audit(feed_pages(spark, data_dir)).select("file_id", "records")


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = landing.flattened_pages(feed_pages(spark, data_dir))
    return flat.select("page_no", "pos", "seq", F.col("rec.starfire_incident_id").alias("starfire_incident_id"))


def landing_append_page(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append every NYC response page to the landing folder, page_no continuing.

    Records are stored as JSON Lines with page_no and pos as columns, in page
    order within each file; files are only ever added, never rewritten. A
    page index beside them (`_pages`, one row per page with its record
    count) remembers empty pages too, so numbering continues after the last
    landed page even when that page held no records.
    """
    path = f"{out or new_workspace(spark, 'landing')}/nyc_landing"
    index = f"{path}/_pages"
    first = first_seq = 0
    if path_exists(spark, index):
        landed = spark.read.schema(PAGE_INDEX).json(index)
        first, first_seq = next_number(landed, "page_no"), landed.agg(F.sum("records")).first()[0] or 0
    files = landing.nyc_files_with_offsets(feed_pages(spark, data_dir))
    pages = files.select("fetch_no", "first_page", F.posexplode("parsed").alias("page", "_recs")).select(
        (F.col("first_page") + F.col("page") + first).alias("page_no"), "fetch_no", F.size("_recs").alias("records")
    )
    flat = landing.flattened_files(files)
    new = flat.select((F.col("page_no") + first).alias("page_no"), "pos", (F.col("seq") + first_seq).alias("seq"), "rec.*")
    # The index goes first: a run that stops in between leaves a gap, never a number used twice.
    pages.write.mode("append").json(index)
    new.sortWithinPartitions("page_no", "pos").write.mode("append").json(path)
    back = read_landing_or_empty(spark, path, NYC_BODY_RECORD)
    return back.select("page_no", "pos", "starfire_incident_id")


def landing_append_records(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append the records of non-empty LA responses, seq continuing, no de-duplication."""
    path = f"{out or new_workspace(spark, 'landing')}/la_landing"
    start = 0
    if path_exists(spark, path):
        start = next_number(read_landing_or_empty(spark, path, LA_BODY_RECORD), "seq")
    numbered = landing.la_sequenced_records(feed_pages(spark, data_dir), start, LA_BODY_RECORD)
    numbered.select("seq", "rec.*").sortWithinPartitions("seq").write.mode("append").json(path)
    back = read_landing_or_empty(spark, path, LA_BODY_RECORD)
    return back.select("seq", "incident_creation_time_gmt", "on_scene_time_gmt")
