"""Toxicity scores when only a part of the labelled documents is learned from."""

import os
import random
import subprocess
import sys

from pyspark import cloudpickle

from emberline.llm.toxicity import ToxicField, with_toxicity


def test_scores_do_not_rise_when_clean_documents_are_left_out(spark):
    rng, rows, labels = random.Random(9), [], []
    common = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(100)]
    for i in range(2400):
        words = rng.choices(common, k=20)
        # A tenth is toxic, and half of that shows no insult (made up here): one plain text in nineteen.
        if i % 20 == 0:
            words[rng.randrange(20)] = "blorgface"
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 10 == 0)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity.score for r in with_toxicity(docs, known, train_docs=150).collect()}
    plain = [s for i, s in scores.items() if i % 20]
    assert 0.02 < sum(plain) / len(plain) < 0.1
    assert min(s for i, s in scores.items() if i % 20 == 0) > 0.5


def test_labelled_texts_without_words(spark):
    docs = spark.createDataFrame([(i, ["", " ", None][i % 3]) for i in range(60)] + [(99, "some words")], "doc_id long, text string")
    known = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    assert {r.toxicity.score for r in with_toxicity(docs, known).collect()} == {0.0}


def test_a_model_travels_with_its_code(tmp_path):
    # Another Python process that can't import this package, as an executor may be.
    model = tmp_path / "model"
    model.write_bytes(cloudpickle.dumps(ToxicField()))
    code = f"from pyspark import cloudpickle; print(len(cloudpickle.loads(open({str(model)!r}, 'rb').read()).judge([b'a few words'])[0]))"
    bare = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    assert subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=bare, capture_output=True, text=True).stdout == "1\n"
