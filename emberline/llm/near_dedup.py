"""Near duplicates: min-hash bands propose, Bayesian comparison prunes, full sets decide.

1. Texts become sets of word shingles. Documents with equal sets are one class
   from here on, so copies cost nothing more.
2. Each class gets a min-hash signature, cut into bands. Classes that share a
   band are hung on the smallest class of that band, and the connected
   components of these links are the candidate clusters: whatever is linked in
   the end lies in one cluster.
3. A cluster's sets are compared in one task, or block by block in several if they
   are many. A cluster too large for that, as chains of half-similar pages form, is
   taken apart into its bands: each band's classes are compared by themselves. No
   cluster is capped either way, and only classes that share a band are compared.
   The comparison reads signatures batch by batch; a pair is given up once the
   posterior probability that it is similar enough falls under the allowed miss
   probability. Pairs that survive are verified on the full sets, unless their
   classes are already connected.
4. The verified links' connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.llm.components import connected_components
from emberline.llm.words import mix, shingle_sets, texts_as_bytes
from emberline.session import materialize, small_batches
from emberline.sources.tables import table_path

#: 45 bands of 7 values: a pair shares no band with a probability of 2.5 in 100,000 at a
#: similarity of 0.8, and of 3 in 100 million at 0.85.
BANDS, ROWS = 45, 7
#: Signature values that each step of the sequential comparison adds.
BATCH = 32
#: Shingles of all sets in a block; a task compares two blocks at most.
BLOCK_SHINGLES = 100_000
#: Clusters of more blocks are taken apart into their bands. Each text is read once for
#: each block of its cluster, or once for each of its bands that others share.
CLUSTER_BLOCKS = 16

_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32)
_TIMES = _RANDOM.integers(0, 2**31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Min-hash values of a set that isn't empty."""
    h = shingles.astype(np.uint32)
    least = np.full(len(_FLIP), 2**32 - 1, np.uint32)
    for k in range(0, len(h), 1024):
        np.minimum(least, ((h[k : k + 1024] ^ _FLIP) * _TIMES).min(axis=1), out=least)
    return least


def band_keys(signed: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; keys of different bands never agree but by chance."""
    rows = signed.reshape(BANDS, ROWS).astype(np.uint64)
    h = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return h


def matches_needed(similarity: float, miss: float, steps: int) -> list[int]:
    """For 1, 2, ... batches, the fewest equal values with which a pair stays.

    With a flat prior and m of n values equal, the similarity has a
    Beta(m + 1, n - m + 1) posterior. The pair stays while the posterior
    probability of `similarity` or more is at least `miss`.
    """

    def at_least(m: int, n: int) -> float:
        # The upper tail of that beta distribution is a lower tail of a binomial one.
        terms = (lgamma(n + 2) - lgamma(i + 1) - lgamma(n + 2 - i) + i * log(similarity) + (n + 1 - i) * log(1 - similarity) for i in range(m + 1))
        return sum(map(exp, terms))

    return [next(m for m in range(n + 1) if at_least(m, n) >= miss) for n in range(BATCH, BATCH * steps + 1, BATCH)]


def similar_links(sets: list[np.ndarray], part: np.ndarray, percent: int, needed: list[int]) -> list[tuple[int, int]]:
    """Links that connect all sets which a chain of pairs similar by `percent` connects.

    Only pairs that share a band count. `needed` are the equal signature values
    after each batch that keep a pair. If there are two parts, only sets of
    different `part` are compared.
    """
    sizes = np.array([len(s) for s in sets])
    crossing = len(np.unique(part)) > 1
    signed = [signature(s) for s in sets]
    keys = np.stack([band_keys(s) for s in signed])
    # One byte of each value is enough here: a chance agreement only keeps a pair longer.
    signs = np.stack([s.astype(np.uint8) for s in signed])
    group, links = np.arange(len(sets)), []
    for band in range(BANDS):
        order = np.argsort(keys[:, band], kind="stable")
        found = keys[order, band]
        edges = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1], [True]]))
        for e in np.flatnonzero(np.diff(edges) > 1):
            members = order[edges[e] : edges[e + 1]]
            if (group[members] == group[members[0]]).all():
                continue
            for at, i in enumerate(members.tolist()):
                others = members[at + 1 :]
                small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                stay = (group[others] != group[i]) & (100 * small >= percent * large)
                if crossing:
                    stay &= part[others] != part[i]
                others, equal = others[stay], 0
                for step, least in enumerate(needed):
                    if not len(others):
                        break
                    rows = slice(step * BATCH, (step + 1) * BATCH)
                    equal = equal + (signs[others, rows] == signs[i, rows]).sum(axis=1, dtype=np.int32)
                    stay = equal >= least
                    others, equal = others[stay], equal[stay]
                if not len(others):
                    continue
                # A pair that shares an earlier band too was decided there.
                new = ~(keys[others, :band] == keys[i, :band]).any(axis=1)
                for j in others[new][np.argsort(-equal[new], kind="stable")].tolist():
                    if group[i] == group[j]:
                        continue
                    both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                        group[group == group[j]] = group[i]
                        links.append((i, j))
    return links


def compared_together(classes: DataFrame) -> DataFrame:
    """Which classes one task compares: (node, root, band, one, two, part).

    `classes` has columns node, n (shingles) and bands. A task is a candidate
    cluster (root), or one band of a cluster that is too large, and two blocks
    of it (one and two); `part` is the block that the class is in.
    """
    keyed = classes.select("node", "n", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(
        F.min("node").alias("hub"), F.count("*").alias("members"), F.sum("n").alias("held"), F.bit_xor(F.xxhash64("node")).alias("who")
    )
    # A stored side lets the join split a band value that very many classes share.
    hubs = materialize(hubs.where(F.col("members") > 1))
    near = keyed.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    clusters = connected_components(near)
    sizes = clusters.join(classes.select("node", "n"), "node").groupBy("root").agg(F.sum("n").alias("held"))
    sizes = materialize(sizes.select("root", F.ceil(F.col("held") / BLOCK_SHINGLES).alias("blocks")))

    whole = clusters.join(sizes.where(F.col("blocks") <= CLUSTER_BLOCKS), "root")
    whole = whole.select("node", "root", F.lit(None).cast("long").alias("band"), "blocks")
    large = clusters.join(sizes.where(F.col("blocks") > CLUSTER_BLOCKS).select("root"), "root")
    # Bands that the same classes share need one comparison.
    bands = hubs.join(large, hubs["hub"] == large["node"]).groupBy("root", "who", "members", "held").agg(F.min("band").alias("band"))
    bands = materialize(bands.select("root", "band", F.ceil(F.col("held") / BLOCK_SHINGLES).alias("blocks")))
    by_band = keyed.join(bands, "band").select("node", "root", "band", "blocks")

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).alias("part")
    blocks = whole.union(by_band).select("node", "root", "band", own, every)
    return blocks.select("node", "root", "band", "part", F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two"))


def near_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, miss: float = 1e-6
) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are similar by `percent` or more.

    Words are split at ASCII white space, with A-Z lower-cased. Similarity is
    the intersection's share of the union. A text of fewer than five words is
    one shingle; texts without words and rows without an id are linked with
    nothing. Returns one row per input row: the id, n_shingles, component_id
    (the smallest id that a chain of links reaches) and kept (that is its own
    id). Rows repeating an id with the same text get the same answer. `percent`
    should not be under 80: the bands are chosen for such similarities. Other
    columns are ignored.
    """
    small_batches(docs.sparkSession)
    id_field = T.StructField("id", docs.schema[id_col].dataType)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, b.num_rows, 1000):
                rows = b.slice(start, 1000)
                sizes, marks, keys = [], [], []
                for s in shingle_sets(texts_as_bytes(rows.column(1))):
                    sizes.append(len(s))
                    marks.append((int(s.sum().astype(np.int64)), int(mix(s).sum().astype(np.int64))))
                    keys.append(band_keys(signature(s)).view(np.int64) if len(s) else np.zeros(0, np.int64))
                one, two = (pa.array([m[k] for m in marks], pa.int64()) for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(sizes, pa.int64()), one, two, pa.array(keys, pa.list_(pa.int64()))],
                    names=["id", "n", "k1", "k2", "bands"],
                )

    longs = [T.StructField(c, T.LongType()) for c in ("n", "k1", "k2")]
    bands = T.StructField("bands", T.ArrayType(T.LongType()))
    rows = materialize(docs.select(id_col, text_col).mapInArrow(sketch, T.StructType([id_field, *longs, bands])))
    able = rows.where(F.col("id").isNotNull() & (F.col("n") > 0))
    classes = able.groupBy("n", "k1", "k2").agg(F.min("id").alias("node"), F.min_by("bands", "id").alias("bands"))
    classes = materialize(classes)
    needed = matches_needed(percent / 100, miss, BANDS * ROWS // BATCH)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, texts = table.column("node").combine_chunks(), table.column("text").combine_chunks()
        found = similar_links(list(shingle_sets(texts_as_bytes(texts))), table.column("part").to_numpy(), percent, needed)
        a, b = (pa.array([x[k] for x in found], pa.int64()) for k in (0, 1))
        return pa.table({"a": ids.take(a), "b": ids.take(b)})

    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")).where(F.col(text_col).isNotNull())
    ends = T.StructType([T.StructField("a", id_field.dataType), T.StructField("b", id_field.dataType)])
    links = texts.join(compared_together(classes), "node").groupBy("root", "band", "one", "two").applyInArrow(compare, ends)

    roots = connected_components(links)
    named = classes.select("n", "k1", "k2", "node").join(roots, "node", "left")
    named = named.select("n", "k1", "k2", F.coalesce("root", "node").alias("found"))
    component = F.when(F.col("id").isNull() | (F.col("n") == 0), F.col("id")).otherwise(F.col("found"))
    return (
        rows.select("id", "n", "k1", "k2").join(named, ["n", "k1", "k2"], "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_groups(spark.read.parquet(table_path(data_dir, "documents")))
