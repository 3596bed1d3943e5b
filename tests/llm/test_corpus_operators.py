"""Operators on text corpora against brute force, on small made-up tables with odd rows."""

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import decontaminate, exact_dedup, line_dedup, near_dedup, packing, quality, secret_scan, sharding, toxicity, url_reputation
from emberline.llm.words import shingle_sets
from tests.compare import duckdb_result

DATA = os.environ["TEST_DATA_DIR"]
DOCS = "doc_id long, text string, lang string, source string, kept string, _text int"


def docs(spark, texts):
    """A table of documents with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", "x", 1) for i, t in texts], DOCS)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


ODD = [(None, "no id here"), (7, None), (8, ""), (9, " \t\n"), (10, "a b"), (10, "a b")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (line_dedup.line_dedup, line_dedup.LINE_DEDUP_SQL),
    (exact_dedup.exact_dedup, exact_dedup.EXACT_DEDUP_SQL),
    (url_reputation.url_reputation, url_reputation.URL_RULES_SQL),
])
def test_reference_sql(spark, job, sql, folder):
    if not os.path.isdir(f"{DATA}/{folder}"):
        pytest.skip("no such tables")
    want = duckdb_result(f"{DATA}/{folder}", sql)
    columns = [c for c in want.columns if c != "verdict"]
    got = job(spark, f"{DATA}/{folder}").toPandas()
    text = lambda df: sorted(map(repr, df[columns].astype(object).where(df[columns].notna(), None).astype(str).itertuples(index=False, name=None)))
    assert text(got) == text(want)


def test_line_dedup_odd_rows(spark):
    notice = "This notice is long enough to count as shared."
    table = docs(spark, [(i, f"own {i}\n {notice.upper()} \n") for i in range(5)] + ODD)
    got = {(r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.drop_shared_lines(table).collect()}
    assert {(i, 3, 1, f"own {i}\n") for i in range(4)} | {(4, 3, 0, f"own 4\n {notice.upper()} \n"), (7, 1, 0, ""), (None, 1, 0, "no id here")} <= got


def test_trie_keeps_smallest_owner():
    rng, want = random.Random(1), {}
    trie = exact_dedup.RadixTrie()
    for i in range(3000):
        text = bytes(rng.choices(b"ab", k=rng.randrange(9)))
        owner = rng.choice([None, rng.randrange(100)])
        trie.add(text, owner)
        low, n = want.get(text, (None, 0))
        want[text] = (exact_dedup.smaller(owner, low), n + 1)
    assert {t: (o, n) for t, o, n in trie.take()} == want and not list(trie.take())


def test_trie_counts_what_short_texts_take():
    trie = exact_dedup.RadixTrie()
    tracemalloc.start()
    for i in range(50_000):
        trie.add(b"%010d" % (i * 7919), i)
    taken = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert 0.7 * taken < trie.held < 2 * taken


def test_exact_dedup_odd_rows(spark):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_copies(docs(spark, [*ODD, (11, "a\n\tb")])).collect()}
    assert got == {(None, None, 1, True), (7, 7, 2, True), (8, 7, 2, False), (9, 9, 1, True), (10, 10, 3, True), (11, 10, 3, False)}


@pytest.mark.parametrize("block, most", [(100_000, 16), (300, 1000), (300, 1)], ids=["whole clusters", "blocks", "bands"])
def test_near_dedup_matches_brute_force(spark, monkeypatch, block, most):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCKS", most)
    rng, texts = random.Random(2), []
    for base in range(6):
        words = sentence(rng, 120).split()
        for copy in range(8):
            own = words.copy()
            for _ in range(copy // 2):
                own[rng.randrange(120)] = "changed" + str(rng.random())
            texts.append((100 * base + copy, " ".join(own)))
    got = {r.doc_id: r for r in near_dedup.near_groups(docs(spark, texts + [(7000, None), (7001, " "), (7002, "A b"), (7003, "a B")])).collect()}
    sets = dict(zip([i for i, _ in texts], shingle_sets([t.encode() for _, t in texts]), strict=True))
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(np.intersect1d(sets[a], sets[b]))
            if a < b and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {i: got[i].component_id for i in sets} == root
    assert [(got[i].n_shingles, got[i].component_id) for i in (7000, 7001, 7002, 7003)] == [(0, 7000), (0, 7001), (1, 7002), (1, 7002)]


@pytest.mark.parametrize("most", [1000, 1])
def test_blocks_of_a_large_cluster_lose_no_link(spark, monkeypatch, most):
    rng = random.Random(3)
    words = sentence(rng, 100)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(near_dedup, "CLUSTER_BLOCKS", most)
    table = docs(spark, [(i, f"{words} end{i}") for i in range(20)])
    assert {r.component_id for r in near_dedup.near_groups(table).collect()} == {0}


def test_benchmark_items_with_other_values_are_found(spark):
    # Invented exam questions.
    item = "A train leaves Rome with 40 wagons and carries 12 kg of mail for Anna while Anna reads"
    reworded = item.replace("40", "55").replace("Anna", "Olga").replace("12", "9")
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    rng = random.Random(4)
    table = docs(spark, [(1, f"{sentence(rng, 30)} {item} {sentence(rng, 9)}"), (2, f"So {reworded}."), (3, sentence(rng, 80)), *ODD])
    got = {(r.doc_id, r.item_id, r.reworded) for r in decontaminate.find_benchmark_items(table, items).collect()}
    assert got == {(1, 1, False), (2, 1, True)}


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(5)
    table = docs(spark, [(i, sentence(rng, rng.randrange(1, 40))) for i in range(400)] + [(1000 + i, "same text") for i in range(30)] + ODD)
    got = sharding.deal_documents(table, 4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 436 and len(sizes) == 4 and sizes.max() - sizes.min() < 0.02 * sizes.sum()
    assert got[got.doc_id >= 1000].shard.nunique() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))


def test_shards_of_a_set_capacity(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, rng.randrange(1, 60))) for i in range(600)] + [(1000 + i, "same text here") for i in range(60)] + [(2000 + i, "x" * 900) for i in range(9)]
    got = sharding.deal_documents(docs(spark, rows), capacity=5000).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    # The nine long copies are one group that fits no shard.
    over = got[got.doc_id >= 2000].shard.unique()
    assert len(got) == 669 and len(over) == 1 and sizes[over[0]] == 9 * 908
    assert sizes.drop(over[0]).max() <= 5000 and len(sizes) - 1 <= 1.02 * sizes.drop(over[0]).sum() / 5000 + 1
    assert got[got.doc_id.between(1000, 1999)].shard.nunique() == 1


def test_best_fit_opens_a_bin_only_when_needed():
    assert sharding.best_fit([5, 4, 3, 3, 2, 1], 9) == [0, 0, 1, 1, 1, 1]
    assert sharding.best_fit([], 9) == [] and sharding.best_fit([20], 9) == [0]


def test_packing_plan_uses_every_piece_once():
    rng = np.random.default_rng(6)
    counts = np.bincount(np.minimum(rng.lognormal(6.3, 1.2, 50_000).astype(int) + 1, 4096), minlength=4097)
    used, sequences = np.zeros(4097, np.int64), 0
    for lengths, n in packing.plan_sequences(counts):
        assert sum(lengths) <= 4096
        np.add.at(used, list(lengths), n)
        sequences += n
    least = -(-int((counts * np.arange(4097)).sum()) // 4096)
    assert (used == counts).all() and sequences <= 1.005 * least + 2


def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["It's 3 o'clock, ÉTÉ é naïve!!", "", "<|endoftext|> x y z", "word " * 5000, "日本語 テキスト\x0bend"]
    table = docs(spark, list(enumerate(texts)) + [(9, None)])
    got = packing.pack_documents(table, path).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate([*texts]):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for r in got[got.doc_id == i].itertuples():
            assert r.ids_crc32 == __import__("zlib").crc32(ids[r.start : r.start + r.length].tobytes())
        assert got[got.doc_id == i].length.sum() == len(ids)
    for _, g in got.sort_values("offset").groupby("sequence_id"):
        assert (g.offset == g.length.cumsum() - g.length).all() and g.length.sum() <= 4096


def test_words_share_their_ids_whatever_their_capitals_and_endings():
    encode = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode(pa.array(["naïve Naïve NAÏVE, naïve! (naïve) Straße straße.", "Naïve,"]))
    assert sum("naïve" in w.lower() for w in encode.number) == 2  # alone, and after a bracket
    rng = random.Random(3)
    words = ["".join(rng.choices("aZéÉßİẞſ'\u0301\u0307.,<>|!-_sStT9Σςµªº×÷中=;", k=rng.randint(1, 7))) for _ in range(20_000)]
    words += ["<|endoftext|>", "<|endoftext|>.", "a<|endoftext|", "it's'", "'s", "x's,", "É'S", "Straße!!"]
    ids, first = encode(pa.array(words))
    for word, start, end in zip(words, first, first[1:], strict=False):
        assert ids[start:end].tolist() == encode.tokenizer.encode(word, add_special_tokens=False).ids, word


def test_texts_are_tokenised_in_little_memory():
    texts = pa.array([sentence(random.Random(i % 50), 2000) for i in range(700)] + [None, ""])
    encode = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tracemalloc.start()
    ranges = list(packing.ranges(texts))
    for start, stop in ranges:
        encode(texts.slice(start, stop - start))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [i for r in ranges for i in range(*r)] == list(range(len(texts)))
    assert peak < 60 << 20


def test_secrets_and_their_reach(spark):
    # Credentials made up for the test.
    example, live = "AKIA" + "EXAMPLE0" * 2, "zq81Kd0vPw_27mXt4LhR9b"
    rows = [(i, f"é key {example} token=abc", f"o{i}") for i in range(3)] + [(5, f"use {live} now", "o1"), (6, None, None), (7, "secret: token:abcdefgh", None)]
    table = spark.createDataFrame([(i, t, o, "r") for i, t, o in rows], "doc_id long, text string, owner string, repo string")
    got = {r.doc_id: [(s.start, s.kind, s.end, s.live, s.example) for s in r.spans] for r in secret_scan.find_secrets(table).collect()}
    assert got == {**{i: [(6, 1, 26, False, True)] for i in range(3)}, 5: [(4, 3, 4 + len(live), True, False)], 6: [], 7: []}


def test_classifiers_separate_held_out_rows(spark):
    rng, rows, labels = random.Random(8), [], []
    for i in range(600):
        words = sentence(rng, 40).split()
        bad, rude = i % 4 == 0, i % 5 == 0
        if rude:
            words[rng.randrange(40)] = rng.choice(["blorgface", "grubnose"])  # made-up insults
        rows.append((i, " ".join(w + "!!" * bad for w in words)))
        labels.append((i, int(not bad), int(rude)))
    table, known = docs(spark, rows + [(900, None), (901, "")]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good = {r.doc_id: r for r in quality.score_quality(table, known).collect()}
    held = [i for i in range(600) if good[i].held_out]
    assert sum((good[i].score >= 0.5) == (i % 4 > 0) for i in held) >= 0.95 * len(held)
    found = {r.doc_id: r.t for r in toxicity.with_toxicity(table, known, "t").collect()}
    assert sum((found[i].score >= 0.5) == (i % 5 == 0) for i in held) >= 0.95 * len(held)
    i = next(i for i in held if i % 5 == 0)
    assert re.search("blorgface|grubnose", rows[i][1]).span() in [(s.start, s.end) for s in found[i].spans]
    assert found[900].spans == [] and found[901].score < 0.5
    none = known.where("false")
    assert {r.t.score for r in toxicity.with_toxicity(table, none, "t").collect()} == {0.0}
    assert {r.score for r in quality.score_quality(table, none).collect()} == {0.5}


def test_rules_come_before_reputation(spark):
    rows = [(1, "http://A.example.NET/en/1?x", 1), (2, "ftp://x.net", 0), (3, None, None), (4, "no address", None), (5, "http://b.org/fr/", 0)]
    got = url_reputation.judge_pages(spark.createDataFrame(rows, "page_id long, url string, good int")).collect()
    assert sorted((r.page_id, r.host, r.path, r.rule) for r in got) == [
        (1, "a.example.net", "/en/1", "example.net/en/"), (2, "x.net", "", None), (3, "", "", None), (4, "", "", None), (5, "b.org", "/fr/", "org/fr/"),
    ]


def test_every_operator_takes_an_empty_table(spark):
    table, items = docs(spark, []), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (
        line_dedup.drop_shared_lines(table), exact_dedup.mark_copies(table), near_dedup.near_groups(table),
        decontaminate.find_benchmark_items(table, items), sharding.deal_documents(table, 3), packing.pack_documents(table, path),
        secret_scan.find_secrets(table, owner_col="source", repo_col="lang"), quality.score_quality(table, labels),
        toxicity.with_toxicity(table, labels),
    ):
        assert result.collect() == []
    assert hashlib.sha256(exact_dedup.one_space(b"\t a  b\n")).digest() == hashlib.sha256(b" a b ").digest()
