"""A sample of a corpus that resembles a target collection.

1. Texts become bags of hashed word runs. Counts over the whole corpus and over
   the target texts give each hash bucket a gain: how much likelier it is in
   the target. A document's weight is the mean gain of its features.
2. A Gumbel variable, made from a hash of the document's id, is added to the
   weight. Taking the highest sums draws without replacement, each document in
   proportion to the exponential of its weight, and repeats exactly.
3. The cutoff is found by weighted median of medians: each partition names the
   median of its keys that are still in question, and the median of those,
   weighted by how many keys each speaks for, splits the rest. At least a
   quarter is ruled out each time, and one row per partition reaches the
   driver. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.llm.tallies import summed
from emberline.llm.words import texts_as_bytes
from emberline.session import materialize
from emberline.sources.tables import table_path

#: Everything in ASCII but letters and digits separates words; A-Z are lower-cased.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def buckets_of(text: bytes, longest: int, buckets: int) -> np.ndarray:
    """The hash bucket of every run of 1 to `longest` words of a text."""
    words = text.translate(_FOLD).split()
    runs = list(map(crc32, words))
    for n in range(2, longest + 1):
        runs += [crc32(b" ".join(words[i : i + n])) for i in range(len(words) - n + 1)]
    return np.array(runs, np.int64) % buckets


def feature_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def tally(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(buckets, np.int64)
        for b in batches:
            for text in texts_as_bytes(b.column(0)):
                counts += np.bincount(buckets_of(text, longest, buckets), minlength=buckets)
        return counts

    return summed(docs.select(text_col), buckets, tally)


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target, one feature added to each bucket."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    ratio = ((t + 1) * (all_source + size) / ((s + 1) * (all_target + size)) for s, t in zip(source.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def gumbel(seed: str, doc_id: object) -> int:
    """Thousandths of a Gumbel variable that the seed and the id fix."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def before(a: np.ndarray, b: np.ndarray, key: tuple[int, int]) -> np.ndarray:
    return (a < key[0]) | ((a == key[0]) & (b < key[1]))


def cutoff(keys: DataFrame, n: int) -> tuple[int, int]:
    """The n-th smallest pair of two long columns `a` and `b`, for n from 1 to the number of rows."""
    sides = "same long, n1 long, a1 long, b1 long, n2 long, a2 long, b2 long"
    left, split = keys.select("a", "b"), None

    def middles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of a partition's keys: how many equal split, then number and median of those under it and of those over it."""
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        a, b = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        under = before(a, b, split) if split else np.ones(len(a), bool)
        same = (a == split[0]) & (b == split[1]) if split else ~under
        row = [int(same.sum())]
        for side in (under, ~under & ~same):
            x, y = a[side], b[side]
            order = np.lexsort((y, x))
            mid = order[(len(order) - 1) // 2] if len(order) else None
            row += [len(order), None if mid is None else int(x[mid]), None if mid is None else int(y[mid])]
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.int64()) for v in row], names=[f.split()[0] for f in sides.split(", ")])

    while True:
        rows = left.mapInArrow(middles, sides).collect()
        under, same = sum(r.n1 for r in rows), sum(r.same for r in rows)
        if under < n <= under + same:
            return split
        if n <= under:
            medians = sorted(((r.a1, r.b1), r.n1) for r in rows if r.n1)
        else:
            n -= under + same
            medians = sorted(((r.a2, r.b2), r.n2) for r in rows if r.n2)
        if split:
            key, bound = F.struct("a", "b"), F.struct(*(F.lit(v).cast("long").alias(c) for v, c in zip(split, "ab", strict=True)))
            left = left.where(key < bound if medians[0][0] < split else key > bound)
        half, passed = sum(w for _, w in medians) / 2, 0
        for split, weight in medians:
            passed += weight
            if passed >= half:
                break


def ranked(df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Sort by `order` over the whole table and number the rows 1, 2, 3, ... in `out`."""
    # The generated id counts from 0 in each partition, whose number stands above bit 33.
    inside = materialize(df.orderBy(*order)).withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    before_it = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = inside.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before_it), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return inside.join(starts, "_part").withColumn(out, place).drop("_at", "_part", "_start")


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_col: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: str = "2024",
) -> DataFrame:
    """Draw `percent` of the documents so that their words resemble the target's.

    Documents of fewer than `least_words` words are scored but never drawn.
    Returns one row per input row: the id, n_features, weight, score, and rank
    (1 for the highest score; ties go to the smaller id; null if not drawn).

    A null text has no features and weight 0, as has one without letters and
    digits. Ids are whole numbers; rows without one come last among equal
    scores. Rows that repeat an id have the same chance variable and take
    places of their own. An empty target leaves the draw to the corpus counts.
    Other columns are ignored.
    """
    gain = gains(feature_counts(docs, text_col, longest, buckets), feature_counts(target, target_col, longest, buckets))
    id_type = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), texts_as_bytes(b.column(1)), strict=True):
                found = buckets_of(text, longest, buckets)
                words = len(found) if longest == 1 else len(text.translate(_FOLD).split())
                weight = int(gain[found].sum()) // len(found) if len(found) else 0
                rows.append((len(found), weight, weight + gumbel(seed, doc_id), words >= least_words))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, columns, types)], names=["id", "n_features", "weight", "score", "able"])

    scored = docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, n_features long, weight long, score long, able boolean")
    scored = materialize(scored.withColumn("a", -F.col("score")).withColumn("b", F.coalesce(F.col("id").cast("long"), F.lit(2**63 - 1))))
    able = scored.where("able")
    drawn = able.count() * percent // 100
    if drawn:
        a, b = cutoff(able, drawn)
        inside = F.col("able") & ((F.col("a") < a) | ((F.col("a") == a) & (F.col("b") <= b)))
    else:
        inside = F.lit(False)
    winners = ranked(scored.where(inside), ["a", "b"], "rank")
    # Rows that repeat the cutoff's id and score can't be told apart; the last places hold as many as were asked for.
    winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~inside).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def target_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts and its place in the draw."""
    docs, target = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return draw_like(docs, target)
