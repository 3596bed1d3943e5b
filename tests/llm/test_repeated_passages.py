"""Cut passages against a brute-force search over all windows, on made-up texts."""

import random

import pytest

from emberline.llm import repeated_passages

DOCS = "doc_id long, text string, factors string, id int"


def brute_force(rows, width):
    """{(id, text): (words, cut words, rest)} by looking at every pair of equal windows."""
    docs = sorted({(2**63 if i is None else i, t or "") for i, t in rows})
    first = {}
    for at, (_, text) in enumerate(docs):
        words = text.split()
        for s in range(len(words) - width + 1):
            first.setdefault(tuple(words[s : s + width]), (at, s))
    out = {}
    for at, (i, text) in enumerate(docs):
        words, cut = text.split(), set()
        for s in range(len(words) - width + 1):
            if first[tuple(words[s : s + width])] < (at, s):
                cut.update(range(s, s + width))
        out[i, text] = len(words), len(cut), " ".join(w for k, w in enumerate(words) if k not in cut)
    return out


def rows_with_repeats(rng, n):
    words = [f"w{k}" for k in range(40)]
    passages = [" ".join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(8)]
    rows = [(i, " ".join(rng.choice([rng.choice(passages), " ".join(rng.choices(words, k=7))]) for _ in range(rng.randrange(12)))) for i in range(n)]
    return rows + [(None, passages[0] + "  " + passages[1]), (n, None), (n + 1, ""), (n + 2, "la " * 300), (n + 2, "la " * 300), (n + 3, "é\tla\n" * 50)]


@pytest.mark.parametrize("width", [20, 6, 3])
def test_equals_brute_force(spark, monkeypatch, width):
    # Blocks and reads this small spread every document over many tasks.
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(repeated_passages, "READ_BYTES", 2000)
    rows = rows_with_repeats(random.Random(width), 120)
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS).repartition(5)
    want = brute_force(rows, width)
    got = repeated_passages.cut_repeats(table, width=width).collect()
    assert len(got) == len(rows)
    texts = {2**63 if i is None else i: (t or "").split() for i, t in rows}
    for r, (i, text) in zip(sorted(got, key=lambda r: (r.doc_id is None, r.doc_id)), sorted(rows, key=lambda r: (r[0] is None, r[0])), strict=True):
        key = 2**63 if i is None else i
        assert (r.n_words, r.n_removed, r.kept_text) == want[key, text or ""], i
        covered = set()
        for f in r.factors:
            source = texts[2**63 if f.from_id is None else f.from_id]
            assert f.words >= width and texts[key][f.start : f.start + f.words] == source[f.from_start : f.from_start + f.words]
            covered.update(range(f.start, f.start + f.words))
        assert len(covered) == r.n_removed


def test_empty_table(spark):
    assert repeated_passages.cut_repeats(spark.createDataFrame([], DOCS)).collect() == []
