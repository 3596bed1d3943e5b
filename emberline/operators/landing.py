"""Landed response files: validate each body and unnest its records.

An NYC response body is a JSON array of pages, each an array of record
objects; an LA body is one flat array of record objects. A body counts only
when its HTTP status is 200 and it parses completely in its city's layout:
empty, truncated, error-page and wrongly shaped bodies yield no records and
are reported with an outcome instead. Parsing runs inside Spark's JSON
reader, one body per row, so files spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators.keys import running_offset
from emberline.session import materialize
from emberline.sources.schemas import LA_BODY_RECORD, NYC_BODY_RECORD

NYC_FIELDS_OUT = [
    "starfire_incident_id",
    "incident_classification_group",
    "valid_incident_rspns_time_indc",
    "first_activation_datetime",
    "incident_response_seconds_qy",
    "incident_borough",
    "zipcode",
]
LA_FIELDS_OUT = ["incident_creation_time_gmt", "on_scene_time_gmt", "unit_type"]

TEXT_MAP = T.MapType(T.StringType(), T.StringType(), True)


def layout(city: str, record: T.DataType) -> T.DataType:
    """The body layout of a city with `record` as the record type."""
    return T.ArrayType(T.ArrayType(record)) if city == "nyc" else T.ArrayType(record)


#: Files listed more than once whose ids are sent to every task; beyond it, bodies are shuffled to drop copies.
MOST_REPEATED = 1_000_000


def unique_files(pages: DataFrame) -> DataFrame:
    """One row per file_id; listing rows equal in file_id are copies.

    The few files listed more than once are found from their ids alone, so
    that bodies stay where they are read.
    """
    rows = pages.withColumn("_row", F.monotonically_increasing_id())
    repeated = rows.groupBy("file_id").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeated = materialize(repeated.select("file_id", "_first"))
    if repeated.count() > MOST_REPEATED:
        return pages.dropDuplicates(["file_id"])
    first = F.col("_first").isNull() | (F.col("_first") == F.col("_row"))
    return rows.join(F.broadcast(repeated), "file_id", "left").where(first).select(*pages.columns)


def _whole_array(body: Column) -> Column:
    # The body itself must be an array, not an object Spark would wrap.
    trimmed = F.regexp_replace(body, r"^\s+|\s+$", "")
    return trimmed.startswith("[") & trimmed.endswith("]")


def _no_nulls(parsed: Column, city: str) -> Column:
    if city == "nyc":
        return ~F.exists(parsed, lambda p: p.isNull() | F.exists(p, lambda r: r.isNull()))
    return ~F.exists(parsed, lambda r: r.isNull())


def parsed(pages: DataFrame, city: str, record: T.DataType | None = None, dedupe: bool = True) -> DataFrame:
    """Files of one city with `parsed` (null unless ok) and `outcome`.

    outcome is 'http_error' for a status other than 200, 'empty' for a blank
    body, 'corrupt' when the body is not complete JSON in the city's layout,
    else 'ok'. With dedupe=False repeated listing rows stay, for callers that
    de-duplicate a narrower result instead of shuffling whole bodies.
    """
    record = record or (NYC_BODY_RECORD if city == "nyc" else LA_BODY_RECORD)
    body = F.col("body")
    # Parsed as the first field of an object, so that text after the array (which
    # Spark's JSON reader would otherwise ignore) makes the body corrupt. The second
    # field must be the only other one: a body can't close the object early or add to it.
    wrapped = T.StructType([T.StructField("v", layout(city, record))])
    whole = F.concat(F.lit('{"v":'), body, F.lit(',"'), F.md5(body), F.lit('":0}'))
    alone = F.json_object_keys(whole) == F.array(F.lit("v"), F.md5(body))
    p = F.when(alone, F.from_json(whole, wrapped, {"allowSingleQuotes": "false"}).getField("v"))
    files = pages.where(F.col("city") == city)
    files = (unique_files(files) if dedupe else files).withColumn("_p", p)
    ok_json = F.col("_p").isNotNull() & _whole_array(body) & _no_nulls(F.col("_p"), city)
    outcome = (
        F.when(F.col("http_status") != 200, "http_error")
        .when(body.isNull() | body.rlike(r"^\s*$"), "empty")
        .when(~ok_json, "corrupt")
        .otherwise("ok")
    )
    return files.withColumn("outcome", outcome).withColumn(
        "parsed", F.when(F.col("outcome") == "ok", F.col("_p"))
    ).drop("_p")


def audit(pages: DataFrame, with_fetch_no: bool = False, cities: Sequence[str] = ("nyc", "la")) -> DataFrame:
    """(file_id, city, http_status, outcome, pages, records) for every file of `cities`.

    Bodies are parsed where they are read; only the one-row-per-file results
    are shuffled to drop repeated listing rows.
    """
    out = []
    extra = ["fetch_no"] if with_fetch_no else []
    for city in cities:
        f = parsed(pages, city, dedupe=False)
        if city == "nyc":
            n_pages = F.when(F.col("outcome") == "ok", F.size("parsed")).otherwise(0)
            n_records = F.when(
                F.col("outcome") == "ok", F.aggregate("parsed", F.lit(0).cast("long"), lambda acc, pg: acc + F.size(pg))
            ).otherwise(0)
        else:
            n_pages = F.when(F.col("outcome") == "ok", 1).otherwise(0)
            n_records = F.when(F.col("outcome") == "ok", F.size("parsed")).otherwise(0)
        out.append(
            f.select(
                "file_id",
                "city",
                "http_status",
                "outcome",
                n_pages.cast("int").alias("pages"),
                n_records.cast("long").alias("records"),
                *extra,
            ).dropDuplicates(["file_id"])
        )
    return reduce(DataFrame.unionByName, out)


def skipped(pages: DataFrame, city: str) -> DataFrame:
    """(file_id, city, fetch_no, reason) of a city's files that contribute no records."""
    return (
        audit(pages, with_fetch_no=True, cities=[city])
        .where(F.col("outcome") != "ok")
        .select("file_id", "city", "fetch_no", F.col("outcome").alias("reason"))
    )


def nyc_records(pages: DataFrame, record: T.DataType | None = None) -> DataFrame:
    """(file_id, fetch_no, page, pos, rec) for every record of an ok NYC file."""
    # `parsed` is null unless ok. Filtering after the explode keeps Spark from parsing once more for the filter.
    return (
        parsed(pages, "nyc", record)
        .select("file_id", "fetch_no", F.posexplode_outer("parsed").alias("page", "_recs")).where(F.col("page").isNotNull())
        .select("file_id", "fetch_no", "page", F.posexplode("_recs").alias("pos", "rec"))
        .select("file_id", "fetch_no", F.col("page").cast("int"), F.col("pos").cast("int"), "rec")
    )


def la_records(pages: DataFrame, record: T.DataType | None = None) -> DataFrame:
    """(file_id, fetch_no, pos, rec) for every record of an ok LA file."""
    f = parsed(pages, "la", record).select("file_id", "fetch_no", F.posexplode_outer("parsed").alias("pos", "rec"))
    return f.where(F.col("pos").isNotNull()).select("file_id", "fetch_no", F.col("pos").cast("int"), "rec")


def nyc_files_with_offsets(pages: DataFrame) -> DataFrame:
    """Ok NYC files with the page and record counts landed before each.

    Adds first_page (page_no of the file's first page over the whole landing
    data, empty pages counted) and first_seq (records before the file), both
    in fetch_no order, plus page_starts, the records before each page within
    the file.
    """
    # Stored once parsed, since both the counts and the records are read from it.
    f = materialize(parsed(pages, "nyc").select("file_id", "fetch_no", "parsed")).where(F.col("parsed").isNotNull())
    f = f.withColumn("_npages", F.size("parsed")).withColumn(
        "_nrecs", F.aggregate("parsed", F.lit(0).cast("long"), lambda acc, pg: acc + F.size(pg))
    ).withColumn(
        "page_starts",
        F.transform(
            "parsed",
            lambda pg, i: F.aggregate(F.slice("parsed", 1, i), F.lit(0).cast("long"), lambda acc, x: acc + F.size(x)),
        ),
    )
    # Only each file's counts are numbered; bodies never enter a window.
    counts = f.select("file_id", "fetch_no", "_npages", "_nrecs")
    counts = running_offset(counts, ["fetch_no", "file_id"], F.col("_npages"), "first_page")
    counts = running_offset(counts, ["fetch_no", "file_id"], F.col("_nrecs"), "first_seq")
    return f.drop("_npages", "_nrecs").join(counts.select("file_id", "first_page", "first_seq"), "file_id")


def la_sequenced_records(pages: DataFrame, start: int = 0, record: T.DataType | None = None) -> DataFrame:
    """(seq, rec) of every LA record in landing order, seq from `start` without gaps.

    Records before each file are summed over one row per file, so numbering
    needs no window over the records themselves.
    """
    f = materialize(parsed(pages, "la", record).select("file_id", "fetch_no", "parsed")).where(F.col("parsed").isNotNull())
    counts = f.select("file_id", "fetch_no", F.size("parsed").alias("_n"))
    counts = running_offset(counts, ["fetch_no", "file_id"], F.col("_n"), "first_seq")
    return f.join(counts.select("file_id", "first_seq"), "file_id").select("first_seq", F.posexplode("parsed").alias("pos", "rec")).select(
        (F.col("first_seq") + F.col("pos") + start).cast("long").alias("seq"), "rec"
    )


def flattened_pages(pages: DataFrame) -> DataFrame:
    """(page_no, pos, seq, rec) of every NYC record in landing order."""
    return flattened_files(nyc_files_with_offsets(pages))


def flattened_files(files: DataFrame) -> DataFrame:
    """flattened_pages over the files that nyc_files_with_offsets gives."""
    return (
        files.select("first_page", "first_seq", "page_starts", F.posexplode("parsed").alias("page", "_recs"))
        .select(
            (F.col("first_page") + F.col("page")).alias("page_no"),
            (F.col("first_seq") + F.get(F.col("page_starts"), F.col("page"))).alias("_s0"),
            F.posexplode("_recs").alias("pos", "rec"),
        )
        .select(
            F.col("page_no").cast("long"),
            F.col("pos").cast("int"),
            (F.col("_s0") + F.col("pos")).cast("long").alias("seq"),
            "rec",
        )
    )
