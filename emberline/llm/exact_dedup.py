"""Exact duplicates found by radix tries over whole texts.

Texts are dealt out by length and content hash. Each task inserts the full
bytes of its texts into a compressed radix (Patricia) trie whose terminal
nodes keep the smallest id seen and the number of rows. Texts are merged in a
trie before the shuffle too, so a text that fills a third of the table crosses
the network once for each reading task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.llm.words import texts_as_bytes
from emberline.session import small_batches
from emberline.sources.tables import table_path

#: A trie hands on its finished subtrees when it takes about this many bytes.
TRIE_BYTES = 64 << 20
#: What a node takes besides its label.
NODE_BYTES = 400
WHITE = b" \t\n\x0b\x0c\r"


def one_space(text: bytes) -> bytes:
    """The text with each run of ASCII white space as one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in WHITE) + b" ".join(words) + b" " * (text[-1] in WHITE)


def smaller(a, b):
    """The smaller of two ids; an id is smaller than none."""
    return a if b is None or (a is not None and a <= b) else b


class RadixTrie:
    """Byte strings in a compressed trie, each with its smallest id and its row count."""

    def __init__(self) -> None:
        # A node is [label, children by first byte, smallest id, rows]; rows is 0 inside the trie.
        self.root: list = [b"", {}, None, 0]
        self.held = 0

    def add(self, text: bytes, owner, rows: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, owner, rows]
                self.held += len(text) - at + NODE_BYTES
                return
            label = child[0]
            if not text.startswith(label, at):
                same = len(os.path.commonprefix((label, text[at : at + len(label)])))
                upper = [label[:same], {label[same]: child}, None, 0]
                child[0] = label[same:]
                node[1][text[at]] = child = upper
                self.held += NODE_BYTES
            node, at = child, at + len(child[0])
        node[2] = smaller(owner, node[2]) if node[3] else owner
        node[3] += rows

    def take(self) -> Iterator[tuple[bytes, object, int]]:
        """Give out every string with its id and rows, subtree by subtree, and forget it."""
        stack = [(b"", self.root)]
        self.root, self.held = [b"", {}, None, 0], 0
        while stack:
            above, (label, children, owner, rows) = stack.pop()
            text = above + label
            if rows:
                yield text, owner, rows
            while children:
                stack.append((text, children.popitem()[1]))


def _digest(texts: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(one_space(t)).hexdigest() for t in texts_as_bytes(texts)], pa.string())


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows whose first value is bytes, of about `size` bytes each."""
    held, cells = 0, []
    for row in rows:
        cells.append(row)
        held += len(row[0]) + 64
        if held >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*cells, strict=True), schema, strict=True)], schema=schema)
            held, cells = 0, []
    if cells:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*cells, strict=True), schema, strict=True)], schema=schema)


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct normalised text: text_sha256, keep_id and group_size."""
    id_type = docs.schema[id_col].dataType
    arrow_id = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    merged_schema = pa.schema([("text", pa.binary()), ("owner", arrow_id), ("rows", pa.int64())])
    owner_schema = pa.schema([("sha", pa.binary()), ("owner", arrow_id), ("rows", pa.int64())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            trie = RadixTrie()
            for b in batches:
                for owner, text in zip(b.column(0).to_pylist(), texts_as_bytes(b.column(1)), strict=True):
                    trie.add(one_space(text), owner)
                    if trie.held > TRIE_BYTES:
                        yield from trie.take()
            yield from trie.take()

        yield from _batches(rows(), merged_schema)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            # Rows come sorted by length and hash, so all subtrees before a new pair are finished.
            trie, last = RadixTrie(), None
            for b in batches:
                size_of, mark_of, owner_of, rows_of = (b.column(i).to_pylist() for i in (0, 1, 3, 4))
                for size, mark, text, owner, n in zip(size_of, mark_of, texts_as_bytes(b.column(2)), owner_of, rows_of, strict=True):
                    if trie.held > TRIE_BYTES and (size, mark) != last:
                        for done, keep, count in trie.take():
                            yield hashlib.sha256(done).digest(), keep, count
                    last = (size, mark)
                    trie.add(text, owner, n)
            for done, keep, count in trie.take():
                yield hashlib.sha256(done).digest(), keep, count

        yield from _batches(rows(), owner_schema)

    merged = docs.select(id_col, text_col).mapInArrow(
        merge, T.StructType([T.StructField("text", T.BinaryType()), T.StructField("owner", id_type), T.StructField("rows", T.LongType())])
    )
    dealt = (
        merged.select(F.length("text").alias("size"), F.xxhash64("text").alias("mark"), "text", "owner", "rows")
        .repartition("size", "mark")
        .sortWithinPartitions("size", "mark")
    )
    owners = dealt.mapInArrow(
        own, T.StructType([T.StructField("sha", T.BinaryType()), T.StructField("owner", id_type), T.StructField("rows", T.LongType())])
    )
    return owners.select(F.lower(F.hex("sha")).alias("text_sha256"), F.col("owner").alias("keep_id"), F.col("rows").alias("group_size"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which row stays of each group of equal texts, for every input row.

    Texts are equal when they are identical after each run of ASCII white
    space becomes one space; null counts as empty. Returns the id, keep_id (the
    group's smallest id), group_size, kept and text_sha256 (of the normalised
    text). Rows without an id never stay while another row of their group has
    one; rows that repeat the kept id all count as kept. Other columns are
    ignored; an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    digest = F.arrow_udf(_digest, T.StringType())
    rows = docs.select(F.col(id_col), digest(F.col(text_col)).alias("text_sha256"))
    return rows.join(text_owners(docs, id_col, text_col), "text_sha256").select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return mark_copies(spark.read.parquet(table_path(data_dir, "documents")))


#: States exact_dedup over the same table.
EXACT_DEDUP_SQL = r"""
WITH normal AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS line FROM documents
)
SELECT doc_id, min(doc_id) OVER (PARTITION BY line) AS keep_id, count(*) OVER (PARTITION BY line) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY line) AS kept, sha256(line) AS text_sha256
FROM normal
"""
