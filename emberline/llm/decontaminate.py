"""Documents that hold questions of a benchmark, also with other numbers and names.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hashed and joined with those of the benchmark, and
so are windows of the lower-cased words themselves, which find plain copies in
other letters or with hardly a word besides numbers.
What stood in the placeholders is compared too: a re-parameterised question
puts one new value for each old one throughout, a chance resemblance doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.llm.words import groups, mix, span_hashes, texts_as_bytes, word_spans
from emberline.session import materialize, small_batches
from emberline.sources.tables import table_path

#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km in ft mi miles mile feet inches mg g kg lb lbs oz ml l liters litres gallons s sec seconds minutes min "
    "hours hour h days day weeks months years percent dollars euros cents usd eur mph kmh hz khz mhz w kw v c f"
).split()
#: Words in a window, and the fewest of them that must be no placeholders in a template.
WINDOW, LITERALS = 8, 4
#: Bits of the filter that keeps most windows of documents out of the join.
FILTER_BITS = 1 << 24

NUMBER, NAME, UNIT = (np.uint64(k) for k in (11, 12, 13))
_DIGIT, _BIG, _SMALL, _STOP = (np.zeros(256, bool) for _ in range(4))
_DIGIT[48:58], _BIG[65:91], _SMALL[97:123] = True, True, True
_SMALL[128:] = True
_STOP[list(b".!?:;")] = True
_MARK = ~(_DIGIT | _BIG | _SMALL)


def template(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all words of some texts: template hash, hash of the word itself, whether it
    opens a sentence as far as the text tells, and each text's first word.

    A name is a capitalised word, not in capitals throughout, that opens no sentence.
    """
    data, starts, ends, first = word_spans(texts, marks=True)
    lower = data.lower()
    own = span_hashes(lower, starts, ends)
    raw = np.frombuffer(data + b"  ", np.uint8)
    lead, second = raw[starts], raw[starts + 1]
    mark = _MARK[lead]
    at_start = np.zeros(len(starts) + 1, bool)
    at_start[first[:-1]] = True
    at_start[1:] |= np.append(mark & _STOP[raw[np.maximum(ends - 1, 0)]], False)[: len(starts)]
    word = ~mark
    kept = np.flatnonzero(word)
    opens = at_start[:-1][kept]
    own, lead, second = own[kept], lead[kept], second[kept]
    shape = own.copy()
    shape[_BIG[lead] & _SMALL[second] & ~opens] = NAME
    digits = _DIGIT[lead]
    shape[digits] = NUMBER
    after = np.concatenate([[False], digits[:-1]]) if len(digits) else digits
    shape[after & np.isin(own, _UNIT_HASHES)] = UNIT
    return shape, own, opens, np.searchsorted(kept, first)


_joined = " ".join(UNITS).encode()
_, _starts, _ends, _ = word_spans([_joined])
_UNIT_HASHES = span_hashes(_joined, _starts, _ends)


def rolled(shape: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and number of literal words of the window that starts at each word with `width` words from there."""
    n = max(len(shape) - width + 1, 0)
    h, literal = np.full(n, width, np.uint64), np.zeros(n, np.int64)
    for k in range(width):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + shape[k : k + n])
        literal += shape[k : k + n] > UNIT
    return h, literal


_WINDOWS = T.StructType([
    T.StructField("hash", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("slots", T.ArrayType(T.LongType())),
])


def _rows(ids: pa.Array, found: list[tuple[int, int, int, list[int]]], names: list[str]) -> pa.RecordBatch:
    at, h, pos, slots = zip(*found, strict=True) if found else ((), (), (), ())
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(at, pa.int64())), pa.array(np.array(h, np.uint64).view(np.int64)), pa.array(pos, pa.int32()), pa.array(slots, pa.list_(pa.int64()))],
        names=names,
    )


def _slots(shape: np.ndarray, own: np.ndarray, at: int, width: int) -> list[int]:
    return own[at : at + width][shape[at : at + width] <= UNIT].view(np.int64).tolist()


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Windows of benchmark items: (item, hash, pos, slots, width, words, plain, strong).

    `words` is the item's length. A window with placeholders comes as a template
    and as its `plain` words; it is `strong` when it has the LITERALS words that
    a template needs, and comes only as plain words otherwise. An item shorter
    than a window is one window of its own length. Whether an item's first word is a name can't be
    told from the item, so that the first window comes both ways.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, more = [], []
            for row, text in enumerate(texts_as_bytes(b.column(1))):
                shape, own, _, _ = template([text])
                width = min(WINDOW, len(shape))
                if not width:
                    continue
                other = shape.copy()
                if len(text.lstrip()) > 1 and _BIG[text.lstrip()[0]] and _SMALL[text.lstrip()[1]]:
                    other[0] = NAME
                for form in (shape, other) if (shape != other).any() else (shape,):
                    h, literal = rolled(form, width)
                    for at in np.flatnonzero(literal >= LITERALS).tolist():
                        if form is shape or at == 0:
                            found.append((row, int(h[at]), at, _slots(form, own, at, width)))
                            more.append((width, len(shape), False, True))
                h, (_, literal) = rolled(own, width)[0], rolled(shape, width)
                for at in np.flatnonzero(literal < max(width, LITERALS)).tolist():
                    found.append((row, int(h[at]), at, _slots(shape, own, at, width)))
                    more.append((width, len(shape), True, bool(literal[at] >= LITERALS)))
            out = _rows(b.column(0), found, ["item", "hash", "pos", "slots"])
            for k, (name, kind) in enumerate((("width", pa.int32()), ("words", pa.int32()), ("plain", pa.bool_()), ("strong", pa.bool_()))):
                out = out.append_column(name, pa.array([m[k] for m in more], kind))
            yield out

    item = T.StructField("item", items.schema[id_col].dataType)
    more = [T.StructField(n, T.IntegerType()) for n in ("width", "words")] + [T.StructField(n, T.BooleanType()) for n in ("plain", "strong")]
    return items.select(id_col, text_col).mapInArrow(cut, T.StructType([item, *_WINDOWS, *more]))


def places() -> Column:
    """The places in a document that a matching window speaks for, as an array.

    All windows of an occurrence lie as far from their place in the item, but
    for words put in or left out. So a window counts for its exact distance,
    for two stretches of distances that differ by less than a window, for two
    that differ by less than the item's length, and for the document as a
    whole, over which an item may be scattered. Stretches overlap by half, and
    none holds two occurrences that follow each other.
    """
    distance = F.col("doc_pos") - F.col("pos")

    def place(step: Column, at: Column) -> Column:
        return F.struct(F.col("copy").alias("copy"), step.cast("long").alias("step"), at.cast("long").alias("at"))

    steps = F.lit(WINDOW // 2), F.greatest(F.lit(1), F.floor(F.col("words") / 2))
    near = [place(step, F.floor(distance / step) + k) for step in steps for k in (0, 1)]
    whole = F.struct(F.lit(None).cast("long").alias("copy"), F.lit(None).cast("long").alias("step"), F.lit(None).cast("long").alias("at"))
    return F.array_distinct(F.array(place(F.lit(0), distance), *near, whole))


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    least_share: float = 0.5,
) -> DataFrame:
    """Which documents hold which benchmark items: one row for each such pair.

    A document holds an item when at least `least_share` of the item's windows,
    or of those that make a template, occur in it and what fills their placeholders is consistent: the
    item's own values, one new value for each of them, or both. Each occurrence
    is judged by itself, and one that passes is enough. Returns the id, item_id,
    and of the fullest occurrence the share and reworded (its values differ from
    the item's). Items of fewer than LITERALS words count only word for word. Null
    and empty texts match nothing; upper and lower case differ in ASCII letters only. Rows with the same id give one row for
    each item. Other columns are ignored.
    """
    small_batches(docs.sparkSession)
    wanted = materialize(item_windows(items, item_col, "text"))
    # A bitmap of fixed size, however large the benchmark: more windows only pass more candidates to the join.
    bit = F.pmod("hash", F.lit(FILTER_BITS)) + 1
    maps = wanted.groupBy(F.bitmap_bucket_number(bit).alias("k")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for k, part in maps.collect():
        bits[(k - 1) * len(part) : k * len(part)] = np.frombuffer(part, np.uint8)
    widths = sorted(r["width"] for r in wanted.select("width").distinct().collect())  # WINDOW of them at most
    shared_bits = docs.sparkSession.sparkContext.broadcast(bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have = shared_bits.value
        for b in batches:
            texts, found = texts_as_bytes(b.column(1)), []
            for start, stop in groups(texts):
                shape, own, _, first = template(texts[start:stop])
                for width in widths:
                    h, literal = rolled(shape, width)
                    # Without placeholders, a template is the plain words.
                    for form, able in ((h, literal >= LITERALS), (rolled(own, width)[0], literal < max(width, LITERALS))):
                        low = form & np.uint64(FILTER_BITS - 1)
                        hit = (have[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        at = np.flatnonzero(hit & able)
                        row = np.searchsorted(first, at, "right") - 1
                        inside = at + width <= first[row + 1]
                        for i, r in zip(at[inside].tolist(), row[inside].tolist(), strict=True):
                            found.append((start + r, int(form[i]), i - int(first[r]), _slots(shape, own, i, width) if form is h else []))
            out = _rows(b.column(0), found, ["doc", "hash", "doc_pos", "doc_slots"])
            yield out.append_column("copy", b.column(2).take(pa.array([f[0] for f in found], pa.int64())))

    doc = T.StructField("doc", docs.schema[id_col].dataType)
    windows = (T.StructField(n, f.dataType) for n, f in zip(("hash", "doc_pos", "doc_slots"), _WINDOWS, strict=True))
    # Rows may share an id; `copy` keeps the places in their texts apart.
    seen = docs.select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(search, T.StructType([doc, *windows, T.StructField("copy", T.LongType())]))
    strong = F.when(F.col("strong"), F.col("pos"))
    totals = wanted.groupBy("item").agg(F.count_distinct("pos").alias("total"), F.count_distinct(strong).alias("strong_total"))
    changed = F.col("slot.slots") != F.col("slot.doc_slots")
    pairs = (
        seen.join(wanted, "hash")
        .withColumn("doc_slots", F.when(F.col("plain"), F.col("slots")).otherwise(F.col("doc_slots")))
        .where(F.size("slots") == F.size("doc_slots"))
        .select("doc", "item", "pos", "strong", F.explode(places()).alias("place"), F.arrays_zip("slots", "doc_slots").alias("slot"))
        .withColumn("slot", F.explode_outer("slot"))
        .groupBy("doc", "item", "place")
        .agg(
            F.count_distinct("pos").alias("windows"),
            F.count_distinct(strong).alias("strong_windows"),
            F.count_distinct(F.when(changed, F.col("slot.slots"))).alias("old"),
            F.count_distinct(F.when(changed, F.col("slot"))).alias("pairs"),
            F.coalesce(F.bool_or(changed), F.lit(False)).alias("reworded"),
        )
    )
    share = F.greatest(F.col("windows") / F.col("total"), F.try_divide("strong_windows", "strong_total"))
    # One new value for each old one. A place may also hold the item as it is, so unchanged values don't count.
    return (
        pairs.join(totals, "item")
        .where((share >= least_share) & (F.col("pairs") == F.col("old")))
        .groupBy("doc", "item")
        .agg(F.max(F.struct(share.alias("share"), (~F.col("reworded")).alias("own"))).alias("best"))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.share", (~F.col("best.own")).alias("reworded"))
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    docs, items = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return find_benchmark_items(docs, items)
