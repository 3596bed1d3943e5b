"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths reaches the driver. Patterns of a few
lengths that fill a sequence are enumerated, and non-negative least squares
finds how often to repeat each so that together they use up the histogram.
Repeats are rounded down; what is left, short pieces above all, goes by best
fit into the room that is left. The plan says which pieces, by their rank among
the pieces of one length, go where, and Spark applies it to every piece.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.llm.numbering import rank_within
from emberline.session import materialize, small_batches
from emberline.sources.tables import table_path

#: Bytes of text that are tokenised at once, and words whose ids a task remembers.
GROUP_BYTES, KNOWN_WORDS = 1 << 20, 1_000_000

#: Letters that reach the model as they are, in lower case.
SMALL = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: A word of such letters in either case, and punctuation at its end, which the tokenizer splits from them.
#: Special tokens end in ">", which is left out.
PLAIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]*)(?P<ending>[!-/:-=?@\[-`{-~]*)$"


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer of a file, read once by each Python worker: it takes long, and not all memory comes back."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordTokenizer:
    """Ids of whole texts by a tokenizer that treats words between white space separately.

    Each distinct word is tokenised once and remembered, without regard to
    capitals and apart from the punctuation at its end.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.tokenize = self.tokenizer.model.tokenize
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.symbols = str.maketrans({c: "".join(part for part, _ in split(c)) for c in SMALL})
        self.small = frozenset(SMALL)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _learn(self, word: str) -> int:
        if self.small.issuperset(word):  # one piece for the model
            self.ids.extend([t.id for t in self.tokenize(word if word.isascii() else word.translate(self.symbols))])
        else:
            self.ids.extend(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.ends.append(len(self.ids))
        self.number[word] = n = len(self.ends) - 2
        return n

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """For each word, the number of its letters and that of its ending; other words are whole, with an empty ending."""
        plain = pc.extract_regex(words, PLAIN_WORD)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(plain, "letters")), words)
        parts = pa.concat_arrays([letters, pc.fill_null(pc.struct_field(plain, "ending"), "")]).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False)
        known = map(self.number.get, distinct)
        own = np.array([self._learn(w) if n is None else n for w, n in zip(distinct, known, strict=True)], np.int64)
        return own[parts.indices.to_numpy()].reshape(2, -1).T

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids start, with the end of the last."""
        if len(self.number) > KNOWN_WORDS:
            self._forget()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        flat = pc.dictionary_encode(words.flatten())
        at = self._numbers(flat.dictionary)[flat.indices.to_numpy()].ravel()
        ids, ends = np.array(self.ids, np.uint32), np.array(self.ends, np.int64)
        sizes = ends[at + 1] - ends[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        offsets = words.offsets.to_numpy()
        return ids[np.repeat(ends[at] - before[:-1], sizes) + np.arange(before[-1])], before[2 * (offsets - offsets[0])]


def ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Cut texts into ranges of about GROUP_BYTES, one text at least."""
    held = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(held):
        before = held[start - 1] if start else 0
        stop = min(int(np.searchsorted(held, before + GROUP_BYTES)) + 1, len(held))
        yield start, stop
        start = stop


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's ids and `end_id`, cut into pieces of at most `capacity`: (id, piece, start, length, ids_crc32)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(tokenizer)
        for b in batches:
            for start, stop in ranges(b.column(1)):
                ids, first = encode(b.column(1).slice(start, stop - start))
                rows = []
                for i in range(stop - start):
                    own = np.append(ids[first[i] : first[i + 1]], np.uint32(end_id)).astype("<u4")
                    for k in range(0, len(own), capacity):
                        piece = own[k : k + capacity]
                        rows.append((start + i, k // capacity, k, len(piece), zlib.crc32(piece.tobytes())))
                at, *rest = (np.array(c, np.int64) for c in zip(*rows, strict=True))
                rest[0] = rest[0].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at)), *map(pa.array, rest)], names=["id", "piece", "start", "length", "ids_crc32"]
                )

    longs = [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32")]
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()), *longs])
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that brings a @ x closest to b, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, float(np.abs(b).max(initial=0))):
            break
        used[best] = True
        while True:
            s = np.zeros_like(x)
            s[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (s <= 0)
            if not low.any():
                break
            step = (x[low] / np.maximum(x[low] - s[low], 1e-300)).min()
            x = x + step * (s - x)
            used &= x > 1e-12
            x[~used] = 0
        x = s
    return x


def patterns(total: int, parts: int, least: int) -> Iterator[tuple[int, ...]]:
    """Falling sequences of up to `parts` numbers, each `least` or more, that sum to `total`."""

    def extend(left: int, most: int, room: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif room:
            for x in range(min(left, most), least - 1, -1):
                for rest in extend(left - x, x, room - 1):
                    yield (x, *rest)

    return extend(total, total, parts)


def plan_sequences(counts: np.ndarray, classes: int = 64, parts: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of sequences that hold `counts[n]` pieces of each length n.

    The capacity is the last index of `counts`. Patterns are fitted to lengths
    rounded up to one of `classes` classes and then filled with real lengths.
    The shortest class is kept back to fill gaps.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    width = -(-capacity // classes)
    of = -(-np.arange(capacity + 1) // width)
    shapes = list(patterns(capacity // width, parts, 2))
    a = np.zeros((classes + 1, len(shapes)))
    for k, shape in enumerate(shapes):
        np.add.at(a[:, k], list(shape), 1)
    wanted = np.bincount(of, left, classes + 1)
    wanted[:2] = 0
    repeats = np.floor(non_negative_fit(a, wanted) + 1e-9).astype(np.int64)

    rooms: list[int] = []  # of sequences that are open, in order
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], n: int) -> None:
        room = capacity - sum(lengths)
        if n and room not in open_:
            open_[room] = []
            insort(rooms, room)
        if n:
            open_[room].append((lengths, n))

    for k in np.flatnonzero(repeats):
        n = int(repeats[k])
        while n:
            # The longest piece left of each class, and last the one that fills the sequence best.
            held, lengths = left.copy(), []
            for i, c in enumerate(shapes[k], 1):
                top = capacity - sum(lengths) if i == len(shapes[k]) else c * width
                at = np.flatnonzero(held[(c - 1) * width + 1 : top + 1])
                if not len(at):
                    break
                lengths.append((c - 1) * width + 1 + int(at[-1]))
                held[lengths[-1]] -= 1
            if len(lengths) < len(shapes[k]):
                break
            often = min(n, *(int(left[x]) // lengths.count(x) for x in set(lengths)))
            for x in lengths:
                left[x] -= often
            put(tuple(lengths), often)
            n -= often

    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, n)
                put((length,) * each, n // each)
                n %= each
                continue
            room = rooms[at]
            lengths, m = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = min(room // length, n)
            often = min(m, n // each)
            put(lengths, m - often)
            put(lengths + (length,) * each, often)
            n -= often * each
    return [x for kinds in open_.values() for x in kinds]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A place in a sequence of `capacity` tokens for every piece of every document.

    `tokenizer` is the path of a word-level tokenizer file that every task can
    read. A document is its ids and then `end_id`; only longer ones are cut. A
    null or empty text is `end_id` alone. Returns the id, piece, start (ids of
    its document before it), length, ids_crc32, sequence_id and offset. Rows
    repeating an id are packed as rows of their own. Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    pieces = materialize(tokenized_pieces(docs, tokenizer, capacity, end_id, id_col, text_col))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # a row per length at most
        counts[length] = n

    used, first = np.zeros(capacity + 1, np.int64), 0
    slots: list[tuple[int, int, int, int]] = []
    for lengths, n in plan_sequences(counts):
        offset = 0
        for x in lengths:
            slots.append((x, int(used[x]), first, offset))
            used[x] += n
            offset += x
        first += n
    # Slots by length and first rank; a piece belongs to the last one at or before its own rank.
    length, rank, sequence, offset = np.array(sorted(slots) or [(0, 0, 0, 0)], np.int64).T
    keys = (length << 48) + rank

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        own = ranks.to_numpy()
        at = np.searchsorted(keys, (lengths.to_numpy() << 48) + own, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(sequence[at] + own - rank[at]), pa.array(offset[at])], names=["sequence_id", "offset"]
        )

    placed = F.arrow_udf(place, "struct<sequence_id:long,offset:long>")
    ranked = rank_within(pieces, "length", ["id", "piece", "ids_crc32"], "rank")
    return ranked.withColumn("at", placed("length", "rank")).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"
    )


def best_fit_packing(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens; `tokenizers` is a folder, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), os.path.join(folder, "word_bpe_49k.json"))
