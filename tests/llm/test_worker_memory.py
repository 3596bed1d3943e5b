"""Text operators hold little of a batch at once."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from emberline.llm import exact_dedup
from emberline.llm.words import GROUP_BYTES, groups, texts_as_bytes
from emberline.session import BATCH_BYTES, BATCH_CONF, small_batches


def test_a_batch_of_texts_is_not_copied_whole():
    column = pa.array(["é" * 2000] * 8000 + [None, ""])
    tracemalloc.start()
    texts = texts_as_bytes(column)
    size = sum(len(t) for t in texts)
    ranges = list(groups(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 8000 * 4000 and len(texts) == 8002
    assert peak < 8 * GROUP_BYTES
    assert ranges == list(groups(list(texts)))
    assert texts[7999:] == ["é".encode() * 2000, b"", b""] and texts[8000] == b""


def rows_of_batches(df):
    return [r.n for r in df.mapInArrow(lambda bs: (pa.RecordBatch.from_arrays([pa.array([b.num_rows])], names=["n"]) for b in bs), "n long").collect()]


def test_workers_get_texts_in_small_batches(spark):
    session = spark.newSession()
    docs = session.range(0, 4000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 4000).alias("text"))
    assert exact_dedup.mark_copies(docs).where("kept").count() == 1
    sizes = rows_of_batches(docs)
    assert sum(sizes) == 4000 and max(sizes) <= BATCH_BYTES // 4000 + 1


def test_a_batch_size_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(BATCH_CONF, "1000000")
    small_batches(session)
    assert session.conf.get(BATCH_CONF) == "1000000"
