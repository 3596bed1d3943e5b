"""Toxic passages found by a conditional random field over words.

Only whole documents are labelled, so words are labelled first: a word (or its
beginning) that many toxic documents hold and hardly any clean one counts as
toxic where it stands in a toxic document. A linear-chain conditional random
field with the states clean and toxic learns from these words. Its
forward-backward marginals give every word of every text a probability, from
which follow a document's score and the offsets of what offends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.quality import held_out
from emberline.llm.tallies import summed
from emberline.llm.words import groups, span_hashes, texts_as_bytes, word_spans
from emberline.session import small_batches
from emberline.sources.tables import table_path

#: A word's features are itself and its first so many bytes, each hashed into its own table.
PREFIXES = (4, 6)
BUCKETS = 1 << 17
SIZE = BUCKETS * (1 + len(PREFIXES))
#: Training passages: words in each, and the most that one document gives.
PASSAGE, PASSAGES = 32, 6


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Features of all words (a row for each kind), starts, ends, each text's first word, and the joined text."""
    data, starts, ends, first = word_spans(texts, marks=True)
    lower = data.lower()
    rows = [span_hashes(lower, starts, ends)]
    rows += [span_hashes(lower, starts, np.minimum(ends, starts + n)) for n in PREFIXES]
    at = np.stack([(h >> np.uint64(40)).astype(np.int64) % BUCKETS + k * BUCKETS for k, h in enumerate(rows)])
    return at, starts, ends, first, data


def count_holders(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """For each feature the clean documents that have it, then the toxic ones."""
    out = np.zeros(2 * SIZE, np.int64)
    for b in batches:
        texts, toxic = texts_as_bytes(b.column(0)), b.column(1).to_pylist()
        for start, stop in groups(texts):
            at, _, _, first, _ = word_features(texts[start:stop])
            for i in range(stop - start):
                out[np.unique(at[:, first[i] : first[i + 1]]) + SIZE * bool(toxic[start + i])] += 1
    return out


def toxic_features(holders: np.ndarray, clean: int, toxic: int) -> np.ndarray:
    """Which features tell: in five toxic documents or more, and at least twenty times as often there as in clean ones."""
    few, many = holders[:SIZE], holders[SIZE:]
    return (many >= 5) & ((many / max(toxic, 1)) >= 20 * (few + 0.5) / max(clean, 1))


def _relax(odds: np.ndarray, cut: np.ndarray, opening: np.ndarray, link: tuple[float, float, float, float], before: bool) -> np.ndarray:
    """Messages along all chains at once; `cut` marks each chain's first word in the direction of travel.

    The words are cut into blocks that are solved side by side, again and
    again, until what each block hands to the next no longer changes. The
    influence of a message fades, so this takes a few rounds whatever a chain's length.
    """
    clean, enter, leave, stay = link
    steps = 64
    rows = -(-len(odds) // steps)
    grid = lambda v, fill: np.append(v, np.full(rows * steps - len(v), fill, v.dtype)).reshape(rows, steps).T.copy()
    odds, cut, opening = grid(odds, 1.0), grid(cut, True), grid(opening, 1.0)
    out, given = np.empty_like(odds), np.ones(rows)
    while True:
        m = given
        for t in range(steps):
            if before:  # the message into a word, then weighed with what the word itself says
                m = np.where(cut[t], opening[t], (enter + m * stay) / (clean + m * leave)) * odds[t]
            else:  # `odds` are those of the word that was passed last
                m = np.where(cut[t], 1.0, (leave + stay * odds[t] * m) / (clean + enter * odds[t] * m))
            out[t] = m
        passed = np.append(1.0, m[:-1])
        if np.allclose(passed, given, rtol=1e-9, atol=0):
            return out.T.reshape(-1)
        given = passed


class ToxicField:
    """Weights of the field: one for each feature, and four for the steps between states."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(SIZE), -4.0
        self.link = np.array([0.0, -2.0, 0.0, 0.0])  # clean to clean, clean to toxic, toxic to clean, toxic to toxic
        self.score = np.array([-4.0, 0.0, 0.0])

    def fit(self, at: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 60, seed: int = 5) -> None:
        """Gradient ascent on the likelihood of labelled passages: `at` is (kinds, passages, words), `y` (passages, words).

        `weight` says how much each passage counts.
        """
        random = np.random.default_rng(seed)
        slopes, total = np.zeros(SIZE + 5), y.size
        pairs = np.array([weight @ ((y[:, :-1] == i) & (y[:, 1:] == j)).sum(axis=1) for i in (0, 1) for j in (0, 1)])
        for _ in range(rounds):
            # Whole words are left out half of the time, so that their beginnings learn too.
            seen = np.ones(at.shape)
            seen[0] = 2 * (random.random(y.shape) < 0.5)
            e = np.clip((self.weights[at] * seen).sum(axis=0) + self.bias, -30, 30)
            p, both = self._pairs(np.exp(e), weight)
            off = (y - p) * weight[:, None]
            g = np.zeros(SIZE + 5)
            for k in range(len(at)):
                g[:SIZE] += np.bincount(at[k].ravel(), (off * seen[k]).ravel(), SIZE)
            g[:SIZE] -= 0.02 * self.weights
            g[SIZE] = off.sum()
            g[SIZE + 1 :] = pairs - both - 0.01 * total * 1e-3 * self.link
            slopes += g * g
            step = 0.7 * g / np.sqrt(slopes + 1e-8)
            self.weights += step[:SIZE]
            self.bias += step[SIZE]
            self.link += 0.3 * step[SIZE + 1 :]

    def _pairs(self, odds: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of passages of one length, and the expected weight of each step between states."""
        link = np.exp(self.link).reshape(2, 2)
        n = odds.shape[1]
        own = np.stack([np.ones_like(odds), odds], axis=2)
        ahead, back = own.copy(), np.ones_like(own)
        ahead[:, 0] /= ahead[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, n):
            ahead[:, t] *= ahead[:, t - 1] @ link
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(n - 2, -1, -1):
            back[:, t] = (own[:, t + 1] * back[:, t + 1]) @ link.T
            back[:, t] /= back[:, t].sum(axis=1, keepdims=True)
        p = ahead * back
        step = ahead[:, :-1, :, None] * link * (own * back)[:, 1:, None, :]
        step /= step.sum(axis=(2, 3), keepdims=True)
        return p[:, :, 1] / p.sum(axis=2), weight @ step.sum(axis=1).reshape(len(step), 4)

    def marginals(self, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability that each word is toxic, with each text as one chain."""
        n = at.shape[1]
        if not n:
            return np.zeros(0)
        odds = np.exp(np.clip(self.weights[at].sum(axis=0) + self.bias, -30, 30))
        opens, closes = np.zeros(n, bool), np.zeros(n, bool)
        some = np.diff(first) > 0
        opens[first[:-1][some]], closes[first[1:][some] - 1] = True, True
        link = tuple(np.exp(self.link))
        ahead = _relax(odds, opens, np.ones(n), link, True)[:n]
        passed = np.append(odds[1:], 1.0)[::-1]
        back = _relax(passed, closes[::-1], np.ones(n), link, False)[:n][::-1]
        return ahead * back / (1 + ahead * back)

    def evidence(self, p: np.ndarray, first: np.ndarray) -> np.ndarray:
        """What a text's marginals say of it: the highest one's log-odds and the expected toxic words."""
        out = np.tile([-10.0, 0.0], (len(first) - 1, 1))
        some = np.flatnonzero(np.diff(first))
        if len(some):
            top = np.clip(np.maximum.reduceat(p, first[some]), 1e-5, 1 - 1e-5)
            out[some, 0] = np.log(top / (1 - top))
            out[some, 1] = np.log1p(np.add.reduceat(np.where(p > 0.05, p, 0), first[some]))
        return out

    def fit_score(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> None:
        """Logistic regression from a text's evidence to its label, where each text counts by its weight."""
        x = np.column_stack([np.ones(len(x)), x])
        w = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(3), x.T @ (weight * (y - p)) - 0.5 * w)
        self.score = w

    def judge(self, texts: Sequence[bytes]) -> tuple[np.ndarray, list[list[dict]]]:
        """Each text's score, and the spans of its toxic words in code points."""
        scores, spans = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for start, stop in groups(texts):
            at, begins, ends, first, data = word_features(texts[start:stop])
            p = self.marginals(at, first)
            x = self.evidence(p, first)
            scores[start:stop] = 1 / (1 + np.exp(-np.clip(self.score[0] + x @ self.score[1:], -30, 30)))
            hits = np.flatnonzero(p >= 0.5)
            if len(hits):
                chars = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
                base = np.append(0, np.cumsum([len(t) + 1 for t in texts[start:stop]]))
                for i, row in zip(hits.tolist(), (np.searchsorted(first, hits, "right") - 1).tolist(), strict=True):
                    zero = chars[base[row]]
                    spans[start + row].append({"start": int(chars[begins[i]] - zero), "end": int(chars[ends[i]] - zero)})
        return scores, spans


def train_toxic_field(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, train_docs: int
) -> ToxicField | None:
    """A field learned from at most `train_docs` labelled documents of each kind; None without both kinds or without any word.

    Each kind weighs as much as it does among all labels, however many of it are left out.
    """
    known = (
        labels.where(F.col(label_col).isNotNull() & ~held_out(id_col))
        .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_y"))
    )
    chosen = [known.where(F.col("_y") == k).orderBy(F.xxhash64("_id"), "_id").limit(train_docs) for k in (0, 1)]
    # At most 2 * train_docs rows, whatever the size of the tables.
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen[0].union(chosen[1])), "_id")
    sample = sample.select("_text", "_y")
    sizes = {int(y): n for y, n in sample.groupBy("_y").count().collect()}
    if len(sizes) < 2:
        return None
    labelled = {int(y): n for y, n in known.where(F.col("_y").isin(0, 1)).groupBy("_y").count().collect()}
    # How many documents each one of the sample stands for, scaled so that the weights of the sample add up to its size.
    stands = np.array([labelled[k] / min(labelled[k], train_docs) for k in (0, 1)])
    stands *= (sizes[0] + sizes[1]) / (sizes[0] * stands[0] + sizes[1] * stands[1])
    telling = toxic_features(summed(sample, 2 * SIZE, count_holders), sizes[0], sizes[1])

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(11)
        for b in batches:
            texts, toxic, rows, marks = texts_as_bytes(b.column(0)), b.column(1).to_pylist(), [], []
            kinds = []
            for start, stop in groups(texts):
                at, _, _, first, _ = word_features(texts[start:stop])
                for i in range(stop - start):
                    own = at[:, first[i] : first[i + 1]]
                    if own.shape[1] < PASSAGE:
                        own = np.pad(own, ((0, 0), (0, PASSAGE - own.shape[1])), "wrap") if own.shape[1] else own
                    if not own.shape[1]:
                        continue
                    y = telling[own].any(axis=0) & bool(toxic[start + i])
                    hits = np.flatnonzero(y)
                    centres = random.choice(hits, min(len(hits), PASSAGES // 2), replace=False) if len(hits) else hits
                    centres = np.append(centres, random.integers(0, own.shape[1], PASSAGES // 2))
                    for c in centres.tolist():
                        k = min(max(c - int(random.integers(PASSAGE)), 0), own.shape[1] - PASSAGE)
                        rows.append(own[:, k : k + PASSAGE].astype(np.int32).tobytes())
                        marks.append(y[k : k + PASSAGE].astype(np.int8).tobytes())
                        kinds.append(int(toxic[start + i]))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(marks, pa.binary()), pa.array(kinds, pa.int32())], names=["at", "y", "kind"])

    drawn = sample.mapInArrow(passages, "at binary, y binary, kind int").toArrow()
    if not drawn.num_rows:
        return None
    at = np.stack([np.frombuffer(x, np.int32).reshape(-1, PASSAGE) for x in drawn["at"].to_pylist()], axis=1)
    field = ToxicField()
    y = np.stack([np.frombuffer(x, np.int8) for x in drawn["y"].to_pylist()]).astype(np.float64)
    field.fit(at, y, stands[drawn["kind"].to_numpy()])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = texts_as_bytes(b.column(0))
            for start, stop in groups(texts):
                at, _, _, first, _ = word_features(texts[start:stop])
                x = field.evidence(field.marginals(at, first), first)
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1]), b.column(1).slice(start, stop - start).cast(pa.float64())], names=["a", "b", "y"])

    weighed = sample.mapInArrow(weigh, "a double, b double, y double").toArrow()
    y = weighed["y"].to_numpy()
    field.fit_score(np.column_stack([weighed["a"], weighed["b"]]), y, stands[y.astype(int)])
    return field


def with_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    out_col: str = "toxicity",
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    train_docs: int = 4_000,
    learn_from: DataFrame | None = None,
) -> DataFrame:
    """`docs` with a struct column of each text's toxicity: score (0 to 1) and spans (start, end).

    Spans are the toxic words, in code points with the end exclusive. The model
    learns from at most `train_docs` toxic and as many clean documents, chosen
    by a hash of their ids, and never from held-out ones. They are looked up in
    `learn_from`, a table with the same id and text columns, or else in `docs`. A null or empty text
    has no spans and the score of one without toxic words. Where labels of both
    kinds are lacking, or no labelled text has a word, every score is 0. Null labels are ignored; of several
    labels of an id the largest counts.
    """
    small_batches(docs.sparkSession)
    field = train_toxic_field(docs if learn_from is None else learn_from, labels, id_col, text_col, label_col, train_docs)
    # Pickled with its code, which workers may not have.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(field))
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def judge(texts: pa.Array) -> pa.Array:
        model = cloudpickle.loads(shared.value)
        scores, found = model.judge(texts_as_bytes(texts)) if model else (np.zeros(len(texts)), [[]] * len(texts))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, spans)], names=["score", "spans"])

    judged = F.arrow_udf(judge, "struct<score:double,spans:array<struct<start:int,end:int>>>")
    return docs.withColumn(out_col, judged(F.col(text_col)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its offending words; 0.5 or more counts as toxic."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return with_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        "toxicity.spans",
    )
