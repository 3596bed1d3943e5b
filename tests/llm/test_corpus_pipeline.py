"""Stages of the corpus pipeline on rows that share an id or have none."""

import random

import pytest

import corpus_pipeline

RNG = random.Random(12)
PLAIN = [" ".join("".join(RNG.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(6)]
# An invented exam question.
ITEM = "How many wagons does the longest train of the northern line pull in winter"


def kept(spark, folder, stage, rows):
    """What a stage keeps of rows that are stored in several files."""
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{folder}/stored")
    left = stage(spark, spark.read.parquet(f"{folder}/stored"), str(folder))
    assert left.columns == ["doc_id", "text"]
    return sorted(map(tuple, left.collect()), key=repr)


@pytest.mark.parametrize("stage, change", [(corpus_pipeline.drop_copies, ""), (corpus_pipeline.drop_near_copies, " end")])
def test_copies_go_row_by_row(spark, tmp_path, stage, change):
    a, b, c, d, e, f = PLAIN
    stay = [(-3, a), (None, b), (None, c), (7, d), (7, e), (9, f)]
    go = [(None, a + change), (7, a + change), (9, f), (9, f + change), (None, c), (12, d + change)]
    assert kept(spark, tmp_path, stage, stay + [(i, t) for i, t in go if t != c]) == sorted(stay, key=repr)


def test_benchmark_items_go_row_by_row(spark, tmp_path):
    stay = [(None, PLAIN[0]), (7, PLAIN[1]), (8, PLAIN[2])]
    assert kept(spark, tmp_path, corpus_pipeline.drop_benchmark, [*stay, (None, f"So. {ITEM}?"), (7, f"{ITEM}!")]) == sorted(stay, key=repr)


def test_toxic_documents_without_labels_go(spark, tmp_path):
    # The insult is made up.
    texts = [f"{PLAIN[i % 6]} {'blorgface' if i % 5 == 0 else 'friend'}" for i in range(300)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    new = spark.createDataFrame([(1000, texts[0]), (1001, texts[1])], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_toxic(spark, new, str(tmp_path)).collect()] == [1001]
