"""Whole runs in one batch job each: landed response files into stored facts and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import landing
from emberline.plans.la import load_la
from emberline.plans.landing import list_skipped, pages_or_none
from emberline.plans.nyc import load_nyc
from emberline.session import new_workspace
from emberline.sources import schemas
from emberline.sources.tables import read_stored


def nyc_landing_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Load every landed NYC response and return the stored facts.

    Records count in the order of fetch_no, file_id, page and position. The
    facts, borough dimension, bridge, rejects and report under `out` are
    replaced, so that a rerun leaves the same tables. Missing landing data
    count as no records; files that give none are listed with the reason.
    """
    out = out or new_workspace(spark, "nyc-landing-load")
    pages = pages_or_none(spark, data_dir)
    list_skipped(pages, "nyc", out)
    paths = load_nyc(spark, landing.flattened_pages(pages).select("page_no", "seq", "rec.*"), out)
    return read_stored(spark, paths["nyc_fires"], schemas.NYC_FIRES)


def la_landing_load(spark: SparkSession, data_dir: str, out: str | None = None, run: str | None = None) -> DataFrame:
    """Load every landed LA response and return the facts that this run appends.

    Records count in the order of fetch_no, file_id and position. Facts,
    rejects and the report under `out` keep what earlier runs wrote. Missing
    landing data count as no records; files that give none are listed with
    the reason. A load that has a `run` name can be repeated after it was
    stopped, and still leaves everything once.
    """
    out = out or new_workspace(spark, "la-landing-load")
    pages = pages_or_none(spark, data_dir)
    list_skipped(pages, "la", out)
    return load_la(spark, landing.la_sequenced_records(pages).select("seq", "rec.*"), out, run=run)
