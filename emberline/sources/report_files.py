"""The report on disk: a folder of write batches, each one text file.

Starting a report replaces the folder with batch 1. Appending a section adds
the next batch and never rewrites earlier ones. Reading the report back puts
the batches in order, so the lines read as one text with a newline after
every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.operators.reports import number_lines, section
from emberline.sources.tables import path_exists

BATCH = "write_no"


def _write(lines: DataFrame, path: str, write_no: int, mode: str) -> None:
    (
        lines.select("line_no", "line", F.lit(write_no).alias(BATCH))
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("line", BATCH)
        .write.mode(mode)
        .partitionBy(BATCH)
        .text(path)
    )


def start_report(lines: DataFrame, path: str) -> None:
    """Replace any earlier report at `path` with `lines` (line_no, line)."""
    _write(lines, path, 1, "overwrite")


def append_to_report(spark: SparkSession, lines: DataFrame, path: str, run: str | None = None) -> None:
    """Add `lines` (line_no, line) after the report's existing lines, in a folder named for the run if it has a name."""
    last = 0
    if path_exists(spark, path):
        last = spark.read.text(path).agg(F.max(BATCH)).first()[0] or 0
    if run:
        ordered = lines.repartition(1).sortWithinPartitions("line_no").select("line")
        ordered.write.text(f"{path}/{BATCH}={int(last) + 1}/run-{run}")
    else:
        _write(lines, path, int(last) + 1, "append")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of the whole report, in order."""
    files = spark.read.text(path, wholetext=True)
    lines = files.select(
        BATCH, F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)).alias("_pos", "line")
    )
    w = Window.orderBy(BATCH, "_pos")
    return lines.select(F.row_number().over(w).cast("int").alias("line_no"), "line")


def line_count(spark: SparkSession, path: str) -> int:
    if not path_exists(spark, path):
        return 0
    return read_report(spark, path).count()


def append_section(spark: SparkSession, rows: DataFrame, title: str, path: str, run: str | None = None) -> None:
    """Add a titled section at the end of a report, after an empty line unless it is the first.

    A named run adds its section once: the report stays as it is if it holds one of that run.
    """
    if run and path_exists(spark, path):
        own = F.col("_metadata.file_path").contains(f"/run-{run}/")
        if not spark.read.text(path).where(own).isEmpty():
            return
    before = line_count(spark, path)
    append_to_report(spark, number_lines(section(rows, title, 1, before > 0), before + 1), path, run)
