"""Passages that repeat across a corpus, found by relative Lempel-Ziv parsing.

Every document is parsed into factors: stretches of words that can be copied
from text that comes earlier in the corpus. Factors of a full window of words
or more are duplicate spans and are cut out; shorter ones stay as they are.

1. The corpus is indexed in reference blocks. A window of words belongs to the
   block that the smallest hash among its five-word anchors names, so equal
   windows meet in one block wherever they stand, and neighbouring windows
   mostly travel together. Blocks have a set size, so their number grows with
   the corpus and not the memory of a task.
2. Every document is parsed against every block that holds one of its windows.
   A factor starts at a window with an earlier source and is extended greedily
   while the source continues in step. Where a factor ends, the windows across
   its end are looked up like all others, so that no repeated window is lost
   between two factors.
3. Factors that continue each other in different blocks are joined, and the
   words they cover are cut.

A passage that fills a large part of the corpus is reduced to its earliest
place by each reading task before anything is sent to a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.words import groups, mix, span_hashes, texts_as_bytes, word_spans
from emberline.sources.tables import table_path

#: Words whose hash decides the block of a window.
ANCHOR = 5
#: Bytes of text that a reference block indexes, on average.
BLOCK_BYTES = 8 << 20
#: Bytes of text that a task reads at once.
READ_BYTES = 4 << 20
#: The place in the order of documents for rows without an id: after all others.
NO_ID = 2**63 - 1

_STEP = np.uint64(0xC4CEB9FE1A85EC53)
#: Neighbouring windows of one document that share their smallest anchor.
_RUN = np.dtype([("anchor", "<u8"), ("doc", "<u4"), ("start", "<u4"), ("count", "<u4")])
#: `count` windows in a row, from word `start`, whose words also stand at an earlier place.
_FACTOR = np.dtype([("start", "<i8"), ("count", "<i8"), ("from_id", "<i8"), ("from_start", "<i8")])


def chained(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, a hash of the `width` values that start there."""
    if len(values) < width:
        return values[:0]
    out, done, block, size = values[:0], 0, values, 1
    while True:
        if width & size:
            n = len(values) - done - size + 1
            out = mix(out[:n] * _STEP + block[done : done + n]) if done else block
            done += size
        if 2 * size > width:
            return out
        n = len(values) - 2 * size + 1
        block = mix(block[:n] * _STEP + block[size : size + n])
        size *= 2


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, the smallest of the `width` values that start there."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Positions where a row differs from the one before in any column, the first row included."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def earliest(keys: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each row, the row of the same key with the smallest place."""
    order = np.lexsort((place, keys))
    first = changes(keys[order])
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(order[first], np.diff(np.append(first, len(keys))))
    return out


def factors_of(doc: np.ndarray, start: np.ndarray, from_id: np.ndarray, from_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join windows that follow each other, and whose sources do, into factors; also each one's document."""
    at = np.arange(len(doc))
    cut = changes(doc, start - at, from_id, from_start - at)
    out = np.empty(len(cut), _FACTOR)
    out["start"], out["from_id"], out["from_start"] = start[cut], from_id[cut], from_start[cut]
    out["count"] = np.diff(np.append(cut, len(doc)))
    return doc[cut], out


def _ranks(ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Places of documents in the corpus order; rows that repeat id and text share one."""
    order = np.lexsort((marks, ids))
    rank = np.zeros(len(ids), np.int64)
    new = np.zeros(len(ids), np.int64)
    new[changes(ids[order], marks[order])] = 1
    rank[order] = np.cumsum(new) - 1
    return rank


def _by_document(ids: np.ndarray, marks: np.ndarray, doc: np.ndarray, factors: np.ndarray) -> pa.RecordBatch:
    """One row per document with its factors, packed."""
    order = np.argsort(doc, kind="stable")
    doc, packed = doc[order], factors[order].tobytes()
    cut = changes(doc)
    ends = (np.append(cut[1:], len(doc)) * _FACTOR.itemsize).tolist()
    parts = [packed[a:b] for a, b in zip((cut * _FACTOR.itemsize).tolist(), ends, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(ids[doc[cut]]), pa.array(marks[doc[cut]]), pa.array(parts, pa.binary())], names=["id", "mark", "factors"])


def _index(ids: np.ndarray, marks: np.ndarray, texts: list[bytes], width: int, blocks: int) -> pa.RecordBatch | None:
    """The windows of some texts, dealt out to their reference blocks.

    Windows with an earlier source among these texts are factors already.
    """
    data, starts, ends, first = word_spans(texts)
    if len(starts) < width:
        return None
    words = span_hashes(data, starts, ends)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    at = np.flatnonzero(doc[width - 1 :] == doc[: len(doc) - width + 1])
    if not len(at):
        return None
    anchor = min(ANCHOR, width)
    window, name = chained(words, width)[at], lowest(chained(words, anchor), width - anchor + 1)[at]
    doc = doc[at]
    start = at - first[doc]
    place = (_ranks(ids, marks)[doc] << 32) + start
    source = earliest(window, place)
    known = place[source] < place
    rows = {"block": [], "docs": [], "runs": [], "windows": [], "factors": []}

    def add(block: int, docs: np.ndarray, runs: bytes, windows: bytes, factors: bytes) -> None:
        pairs = np.stack([ids[docs], marks[docs]], axis=1).tobytes()
        for c, v in zip(rows.values(), (block, pairs, runs, windows, factors), strict=True):
            c.append(v)

    if known.any():
        src = source[known]
        owner, found = factors_of(doc[known], start[known], ids[doc[src]], start[src])
        docs, own = np.unique(owner, return_inverse=True)
        add(int(name[0] % np.uint64(blocks)), docs, own.astype("<u4").tobytes(), b"", found.tobytes())
    new = ~known
    doc, start, name, window = doc[new], start[new], name[new], window[new]
    cut = changes(doc, name, start - np.arange(len(doc)))
    runs = np.empty(len(cut), _RUN)
    runs["anchor"], runs["doc"], runs["start"] = name[cut], doc[cut], start[cut]
    runs["count"] = np.diff(np.append(cut, len(doc)))
    block = runs["anchor"] % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    runs, block = runs[order], block[order]
    # Six bytes of each window's hash are enough beside the eight of its anchor's.
    window = window[_expand(cut[order], runs["count"])].view(np.uint8).reshape(-1, 8)[:, :6]
    edges = changes(block)
    upto = np.concatenate([[0], np.cumsum(runs["count"], dtype=np.int64)])
    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(runs)], strict=True):
        part = runs[a:b].copy()
        docs, own = np.unique(part["doc"], return_inverse=True)
        part["doc"] = own
        add(int(block[a]), docs, part.tobytes(), window[upto[a] : upto[b]].tobytes(), b"")
    return pa.RecordBatch.from_arrays([pa.array(rows["block"], pa.int64()), *(pa.array(rows[c], pa.binary()) for c in list(rows)[1:])], names=list(rows))


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for counts[0] values, then the same for each further row."""
    counts = counts.astype(np.int64)
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def _parse(table: pa.Table) -> pa.Table:
    """Parse all documents with windows in one reference block against that block."""
    cells = {c: table.column(c).to_pylist() for c in ("docs", "runs", "windows", "factors")}
    pairs = np.frombuffer(b"".join(cells["docs"]), np.int64).reshape(-1, 2)
    ids, marks = pairs[:, 0].copy(), pairs[:, 1].copy()
    runs, owners, known, before = [], [], [], 0
    for docs, run, factors in zip(cells["docs"], cells["runs"], cells["factors"], strict=True):
        if factors:
            owners.append(np.frombuffer(run, "<u4").astype(np.int64) + before)
            known.append(np.frombuffer(factors, _FACTOR))
        else:
            part = np.frombuffer(run, _RUN).copy()
            part["doc"] += before
            runs.append(part)
        before += len(docs) // 16
    if runs:
        run = np.concatenate(runs)
        count = run["count"].astype(np.int64)
        raw = np.frombuffer(b"".join(cells["windows"]), np.uint8).reshape(-1, 6)
        window = np.zeros((len(raw), 8), np.uint8)
        window[:, :6] = raw
        doc, start = np.repeat(run["doc"].astype(np.int64), count), _expand(run["start"].astype(np.int64), count)
        place = (_ranks(ids, marks)[doc] << 32) + start
        source = earliest(mix(np.repeat(run["anchor"], count) * _STEP + window.view(np.uint64)[:, 0]), place)
        found = np.flatnonzero(place[source] < place)
        if len(found):
            src = source[found]
            owner, factors = factors_of(doc[found], start[found], ids[doc[src]], start[src])
            owners.append(owner)
            known.append(factors)
    if not known:
        return pa.table({"id": pa.array([], pa.int64()), "mark": pa.array([], pa.int64()), "factors": pa.array([], pa.binary())})
    return pa.Table.from_batches([_by_document(ids, marks, np.concatenate(owners), np.concatenate(known))])


def _cut(texts: list[bytes], found: list[list[bytes] | None], width: int) -> list[pa.Array]:
    """Word counts, cut words, what is left, and the factors of some texts."""
    packed = [b"".join(f or []) for f in found]
    factors = np.frombuffer(b"".join(packed), _FACTOR)
    doc = np.repeat(np.arange(len(texts)), [len(p) // _FACTOR.itemsize for p in packed])
    order = np.lexsort((factors["start"], doc))
    factors, doc = factors[order], doc[order]
    # Neighbours whose sources continue each other are one factor that several blocks found.
    done = np.cumsum(factors["count"]) - factors["count"]
    first = changes(doc, factors["start"] - done, factors["from_id"], factors["from_start"] - done)
    count = np.add.reduceat(factors["count"], first) if len(first) else factors["count"]
    factors, doc = factors[first], doc[first]
    upto = np.searchsorted(doc, np.arange(len(texts) + 1))
    sizes, lost, kept = [], [], []
    for i, text in enumerate(texts):
        words = text.split()
        sizes.append(len(words))
        if upto[i] < upto[i + 1]:
            mine = slice(upto[i], upto[i + 1])
            depth = np.zeros(len(words) + 1, np.int64)
            np.add.at(depth, factors["start"][mine], 1)
            np.add.at(depth, factors["start"][mine] + count[mine] + width - 1, -1)
            words = list(compress(words, (np.cumsum(depth[:-1]) == 0).tolist()))
        lost.append(sizes[-1] - len(words))
        kept.append(b" ".join(words))
    origin = pa.array(factors["from_id"], pa.int64(), mask=factors["from_id"] == NO_ID)
    parts = [pa.array(factors["start"]), pa.array(count + width - 1, pa.int64()), origin, pa.array(factors["from_start"])]
    spans = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.StructArray.from_arrays(parts, ["start", "words", "from_id", "from_start"]))
    return [pa.array(sizes, pa.int64()), pa.array(lost, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), spans]


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """Cut every passage of `width` words or more that also stands earlier in the corpus.

    Words are what ASCII white space separates. Documents are in order of
    their whole-number ids; a word is cut if a window of `width` words around
    it also starts earlier, in a document before or further up in its own.
    Returns one row per input row: the id, n_words, n_removed, kept_text (the
    remaining words joined by single spaces) and `factors`, the spans cut:
    (start, words, from_id, from_start), counted in words from 0, with an
    earlier place that holds the same words. Spans may overlap.

    A null text has no words. Rows without an id come after all others. Of
    rows that repeat an id, those with other texts are documents of their own,
    and those with the same text get the same answer. Other columns are ignored.
    """
    keyed = docs.select(
        F.col(id_col).alias("own"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"),
    )
    held = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + held // BLOCK_BYTES

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, marks, texts = b.column(0).to_numpy(), b.column(1).to_numpy(), texts_as_bytes(b.column(2))
            for i, j in groups(texts, READ_BYTES):
                if (rows := _index(ids[i:j], marks[i:j], texts[i:j], width, blocks)) is not None:
                    yield rows

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = texts_as_bytes(b.column(1))
            for i, j in groups(texts, READ_BYTES):
                done = _cut(texts[i:j], b.column(2).slice(i, j - i).to_pylist(), width)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(i, j - i), *done], names=["own", "n_words", "n_removed", "kept_text", "factors"])

    indexed = keyed.select("id", "mark", "text").mapInArrow(index, "block long, docs binary, runs binary, windows binary, factors binary")
    # As many tasks as the blocks need, so that none grows with the corpus.
    found = indexed.repartition(1 + blocks // 2, "block").groupBy("block").applyInArrow(_parse, "id long, mark long, factors binary")
    found = found.groupBy("id", "mark").agg(F.collect_list("factors").alias("factors"))
    out = (
        f"own {docs.schema[id_col].dataType.simpleString()}, n_words long, n_removed long, kept_text string, "
        "factors array<struct<start:long,words:long,from_id:long,from_start:long>>"
    )
    return keyed.join(found, ["id", "mark"], "left").select("own", "text", "factors").mapInArrow(cut, out).withColumnRenamed("own", id_col)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    cut = cut_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), F.size("factors").alias("n_factors"))
