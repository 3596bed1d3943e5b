"""Drawing like a target, against plain Python on made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from emberline.llm import target_sampling

DOCS = "doc_id long, text string, score string, able int"


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [crc32(" ".join(words[i : i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plain(docs, target, longest, percent):
    corpus = Counter(f for _, t in docs for f in features(t, longest)[0])
    wanted = Counter(f for t in target for f in features(t, longest)[0])
    s_all, t_all, rows = sum(corpus.values()), sum(wanted.values()), []
    for i, text in docs:
        found, words = features(text, longest)
        gain = [math.floor(1000 * math.log((wanted[f] + 1) * (s_all + 500) / ((corpus[f] + 1) * (t_all + 500)))) for f in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), words >= 20))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return {(*r[:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 55), (1, 0), (1, 100)])
def test_equals_plain_python(spark, longest, percent):
    rng = random.Random(percent)
    words = ["Alpha", "beta", "été", "x1", "ÄÖ", "gamma", "Δ", "under_score", "a-b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(400)] + [(400, None), (401, ""), (402, "... !")]
    target = ["alpha beta alpha", None, "x1 gamma"]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS).repartition(6)
    got = target_sampling.draw_like(table, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest=longest, buckets=500)
    assert {tuple(r) for r in got.collect()} == plain(docs, target, longest, percent)


def test_cutoff_is_exact_with_ties(spark):
    rng = random.Random(3)
    keys = [(rng.randrange(-4, 4), rng.randrange(9)) for _ in range(700)]
    table = spark.createDataFrame(keys, "a long, b long").repartition(7)
    assert [target_sampling.cutoff(table, n) for n in (1, 70, 350, 700)] == [sorted(keys)[n - 1] for n in (1, 70, 350, 700)]


def test_repeated_rows_and_empty_tables(spark):
    target = spark.createDataFrame([], "text string")
    same = spark.createDataFrame([(1, "w " * 30, "x", 1)] * 20 + [(None, "w " * 30, "x", 1)], DOCS)
    ranks = sorted(r["rank"] for r in target_sampling.draw_like(same, target, 50).collect() if r["rank"])
    assert ranks == list(range(1, 11))
    assert target_sampling.draw_like(same.limit(0), target).collect() == []
