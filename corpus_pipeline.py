"""From raw documents to packed training sequences, in five steps.

Each stage takes (spark, docs, data_dir), works on all documents that the one
before it kept, and returns a table. All stages but the last return documents
with their columns as they came; the last returns where each piece of them
lies in the training sequences. `data_dir` holds the tables that stages learn
from or compare with: `documents`, `labels` and `benchmark`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.llm.decontaminate import find_benchmark_items
from emberline.llm.exact_dedup import mark_copies
from emberline.llm.near_dedup import near_groups
from emberline.llm.packing import pack_documents
from emberline.llm.toxicity import with_toxicity
from emberline.session import new_workspace
from emberline.sources.tables import table_path


#: The column that tells rows apart while a stage works: several may have the same doc_id, or none.
ROW = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """`docs` with a key of its own for every row, in the order of doc_id and with rows without one last.

    Rows of one id differ by their place in the table, which therefore has to be a stored one.
    """
    doc_id = F.col("doc_id")
    if isinstance(docs.schema["doc_id"].dataType, T.StringType):
        ordered = F.concat(F.hex(doc_id), F.lit("00"))
    else:  # a whole number; with its sign bit turned, its bytes sort as it does
        ordered = F.lpad(F.hex(doc_id.cast("long").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    place = F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")
    return docs.withColumn(ROW, F.unhex(F.concat(F.coalesce(F.concat(F.lit("00"), ordered), F.lit("01")), place)))


def without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The keyed `rows` whose key isn't in `found`, as they were before they got one."""
    gone = found.select(F.col(ROW).alias("_gone")).distinct()
    return rows.join(gone, rows[ROW] == gone["_gone"], "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    # The labelled texts are those of the whole corpus, whatever `docs` is.
    corpus, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return with_toxicity(docs, labels, "_toxicity", learn_from=corpus).where(F.col("_toxicity.score") < 0.5).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts."""
    rows = keyed(docs)
    return without(rows, mark_copies(rows, ROW).where(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    rows = keyed(docs)
    return without(rows, near_groups(rows, ROW, percent=80).where(~F.col("kept")))


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = keyed(docs)
    return without(rows, find_benchmark_items(rows, spark.read.parquet(table_path(data_dir, "benchmark")), ROW))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing what each returns."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
