"""Text quality learned from labelled documents.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and a word's own vector sums those of its neighbours over the whole
corpus. A document is the mean and the spread of its words' vectors. A
two-layer network scores it, and a temperature fitted on rows that the network
hasn't seen makes the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.llm.tallies import summed
from emberline.llm.words import groups, span_hashes, texts_as_bytes, word_spans
from emberline.session import materialize
from emberline.sources.tables import table_path

#: Words share this many vectors by hash, each of so many numbers.
BUCKETS, WIDTH = 1 << 15, 32


def held_out(id_col: str) -> Column:
    """Whether a row is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each word and punctuation run of some texts, and each text's first word."""
    data, starts, ends, first = word_spans(texts, marks=True)
    return (span_hashes(data, starts, ends) >> np.uint64(40)).astype(np.int64) % BUCKETS, first


def count_neighbours(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Sum of the neighbours' random vectors for every bucket, flattened."""
    random = np.random.default_rng(7)
    place, sign = random.integers(0, WIDTH, (2, BUCKETS)), random.choice([-1, 1], (2, BUCKETS)).astype(np.int32)
    sums = np.zeros(BUCKETS * WIDTH, np.int32)
    for b in batches:
        texts = texts_as_bytes(b.column(0))
        for start, stop in groups(texts):
            words, first = word_buckets(texts[start:stop])
            beside = np.ones(max(len(words) - 1, 0), bool)
            beside[first[(first > 0) & (first < len(words))] - 1] = False  # not across texts
            left, right = words[:-1][beside], words[1:][beside]
            for own, other in ((left, right), (right, left)):
                for k in (0, 1):
                    np.add.at(sums, own * WIDTH + place[k][other], sign[k][other])
    return sums


def word_vectors(sums: np.ndarray) -> np.ndarray:
    """Vectors of unit length, without the direction that all words share."""
    raw = sums.reshape(BUCKETS, WIDTH).astype(np.float64)
    size = np.linalg.norm(raw, axis=1, keepdims=True)
    unit = np.divide(raw, size, out=np.zeros_like(raw), where=size > 0)
    unit[size[:, 0] > 0] -= unit[size[:, 0] > 0].mean(axis=0) if (size > 0).any() else 0
    return unit.astype(np.float32)


def pooled(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of each text's word vectors; zeros without words."""
    out = np.zeros((len(texts), 2 * WIDTH), np.float32)
    for start, stop in groups(texts):
        words, first = word_buckets(texts[start:stop])
        n = np.diff(first)
        some = np.flatnonzero(n)
        if len(some):
            own = vectors[words]
            mean = np.add.reduceat(own, first[some], axis=0) / n[some, None]
            square = np.add.reduceat(own * own, first[some], axis=0) / n[some, None]
            out[start + some] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
    return out


class Network:
    """Two layers that turn features into the probability of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, seed: int = 3) -> None:
        self.known = len(np.unique(y)) == 2 and len(y) >= 10
        self.share = float(y.mean()) if len(y) else 0.5
        if not self.known:
            return
        random = np.random.default_rng(seed)
        order = random.permutation(len(y))
        test, fit = order[: max(2, len(y) // 5)], order[max(2, len(y) // 5) :]
        self.mean, self.scale = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-6
        z = (x - self.mean) / self.scale
        p = [random.normal(0, 1 / np.sqrt(z.shape[1]), (z.shape[1], hidden)), np.zeros(hidden), random.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
        first, second = [np.zeros_like(w) for w in p], [np.zeros_like(w) for w in p]
        for step in range(1, steps + 1):
            rows = random.choice(fit, 256)
            h = np.tanh(z[rows] @ p[0] + p[1])
            off = (1 / (1 + np.exp(-(h @ p[2] + p[3]))) - y[rows]) / len(rows)
            back = np.outer(off, p[2]) * (1 - h * h)
            slopes = [z[rows].T @ back + 1e-4 * p[0], back.sum(axis=0), h.T @ off + 1e-4 * p[2], off.sum(keepdims=True)]
            for w, g, m, v in zip(p, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.p = p
        margin = self._margin(x[test])
        heats = np.geomspace(0.25, 8, 60)
        self.heat = float(min(heats, key=lambda t: np.logaddexp(0, np.where(y[test] > 0, -margin, margin) / t).mean()))

    def _margin(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.p[0] + self.p[1]) @ self.p[2] + self.p[3]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if not self.known:
            return np.full(len(x), self.share)
        return 1 / (1 + np.exp(-np.clip(self._margin(x) / self.heat, -50, 50)))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    train_rows: int = 20_000,
) -> DataFrame:
    """The probability that each text is of good quality: (id, held_out, score).

    Word vectors come from all texts. The network learns from at most
    `train_rows` labelled documents, chosen by a hash of their ids, and never
    from held-out ones. Labels of null rows are ignored; of several labels of
    an id the largest counts. A null or empty text is scored as one without
    words. Where labels of both kinds are lacking, every score is the share of
    label 1 (0.5 without labels). Other columns are ignored.
    """
    vectors = word_vectors(summed(docs.select(text_col), BUCKETS * WIDTH, count_neighbours))
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(pooled(texts_as_bytes(texts), shared.value)), pa.list_(pa.float32()))

    pool = F.arrow_udf(features, T.ArrayType(T.FloatType()))
    rows = materialize(docs.select(F.col(id_col).alias("_id"), pool(F.col(text_col)).alias("_x")))
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_y"))
    sample = (
        rows.where(~held_out("_id")).join(known, "_id").orderBy(F.xxhash64("_id"), "_id").limit(train_rows).select("_x", "_y").toArrow()
    )
    x = np.array(sample["_x"].to_pylist(), np.float64).reshape(-1, 2 * WIDTH)
    network = Network(x, np.array(sample["_y"].to_pylist(), np.float64))

    def judge(x: pa.Array) -> pa.Array:
        return pa.array(network(x.flatten().to_numpy().reshape(-1, 2 * WIDTH).astype(np.float64)), pa.float64())

    return rows.select(F.col("_id").alias(id_col), held_out("_id").alias("held_out"), F.arrow_udf(judge, T.DoubleType())("_x").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one that scores 0.3 or more passes as good."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return score_quality(docs, labels).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
