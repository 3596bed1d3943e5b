"""Removal of lines that many documents share, such as menus and notices.

Lines are normalised, exploded and hashed; each hash counts its distinct
documents; documents lose the lines whose hash is shared too widely and are
put together again from the positions that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.session import materialize
from emberline.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(WHITE)), UPPER, LOWER)


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 5, min_chars: int = 40
) -> DataFrame:
    """Each document's text without the lines that `min_docs` documents or more hold.

    Lines whose key has fewer than `min_chars` characters always stay, and the
    document with the largest id keeps its copies of a shared line. Returns one
    row per input row: the id, n_lines, n_dropped and kept_text.

    A null or empty text is one empty line. Rows with one id count as one
    document; a null id is an id of its own, smaller than all others. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A row is known by its id and text, so that rows repeating an id keep their own lines.
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("_doc"), F.xxhash64(text).alias("_sum"), text.alias("_text"))
    lines = rows.select("_doc", "_sum", F.posexplode(F.split("_text", "\n", -1)).alias("_pos", "_line"))
    keyed = (
        lines.select("_doc", "_sum", "_pos", line_key(F.col("_line")).alias("_key"))
        .where(F.length("_key") >= min_chars)
        .select("_doc", "_sum", "_pos", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit("line"), "_key").alias("_h2"))
    )
    shared = (
        keyed.groupBy("_h1", "_h2")
        .agg(F.count_distinct("_doc").alias("_docs"), F.max("_doc").alias("_owner"))
        .where(F.col("_docs") >= min_docs)
    )
    shared = materialize(shared)  # a stored side lets the join split a line that is everywhere
    dropped = (
        keyed.join(shared, ["_h1", "_h2"])
        .where(F.col("_doc") != F.col("_owner"))
        .groupBy("_doc", "_sum")
        .agg(F.collect_set("_pos").alias("_gone"))
    )
    split = rows.select("_doc", "_sum", F.split("_text", "\n", -1).alias("_lines"))
    gone = F.coalesce(F.col("_gone"), F.array().cast("array<int>"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    return split.join(dropped, ["_doc", "_sum"], "left").select(
        F.col("_doc.id").alias(id_col),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(gone).cast("long").alias("n_dropped"),
        F.array_join(F.transform(left, lambda i: F.col("_lines")[i]), "\n").alias("kept_text"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses to shared lines, and a digest of what is left."""
    kept = drop_shared_lines(spark.read.parquet(table_path(data_dir, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


#: States line_dedup over the same table.
LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE owner <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE owner IS NULL OR owner = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
