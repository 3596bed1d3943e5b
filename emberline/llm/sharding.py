"""Dealing documents out to shards of nearly equal bytes, or to as few as can hold them, without parting copies.

Equal texts form indivisible groups. Best-fit-decreasing packing puts the
groups, largest first, into the shard with the tightest room that still holds
them; the shards' rooms are kept in a balanced tree. Large groups are packed
one by one. There can be billions of small ones, so these are first bundled by
hash, and the bundles are packed: the driver then sees a number of sizes that
depends on the number of shards alone.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.numbering import rank_within
from emberline.session import materialize
from emberline.sources.tables import table_path


class RoomTree:
    """Bins ordered by their room, in a tree that random priorities keep balanced."""

    def __init__(self) -> None:
        self.root = None
        self.random = random.Random(0)

    def _split(self, node, key):
        """Nodes below `key`, and the rest."""
        if node is None:
            return None, None
        at, rank, left, right = node
        if at < key:
            low, high = self._split(right, key)
            return (at, rank, left, low), high
        low, high = self._split(left, key)
        return low, (at, rank, high, right)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            return low[0], low[1], low[2], self._join(low[3], high)
        return high[0], high[1], self._join(low, high[2]), high[3]

    def add(self, room: int, bin_no: int) -> None:
        low, high = self._split(self.root, (room, bin_no))
        self.root = self._join(self._join(low, ((room, bin_no), self.random.random(), None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room for `size`."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(high, (node[0][0], node[0][1] + 1))
        self.root = self._join(low, rest)
        return node[0]


def best_fit(sizes: Iterable[int], capacity: int) -> list[int]:
    """Bin number of each size, packed largest first into bins of `capacity`.

    A new bin opens only when no open one has room; a size over the capacity
    gets a bin of its own.
    """
    sizes = list(sizes)
    bins, tree, opened = [0] * len(sizes), RoomTree(), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take(sizes[i])
        if found is None:
            found, opened = (max(capacity, sizes[i]), opened), opened + 1
        bins[i] = found[1]
        tree.add(found[0] - sizes[i], found[1])
    return bins


def even_bins(sizes: list[int], shards: int) -> list[int]:
    """Best fit into at most `shards` bins, of the smallest capacity that needs no more."""
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high = low + max([*sizes, 1])  # always enough: a bin is left open only with less room than any size needs
    best = best_fit(sizes, high)
    for _ in range(10):
        if low >= high:
            break
        capacity = low + (high - low) // 8
        bins = best_fit(sizes, capacity)
        if max(bins, default=0) < shards:
            best, high = bins, capacity
        else:
            low = capacity + 1
    return best


#: Sizes that the driver packs at most, apart from those of large groups.
MOST_BUNDLES = 1_000_000


def deal_documents(
    docs: DataFrame, shards: int | None = None, id_col: str = "doc_id", text_col: str = "text", units: int = 400, capacity: int | None = None
) -> DataFrame:
    """A shard and a place in it for every document; equal texts share a shard.

    A document counts its UTF-8 bytes plus 8. With `shards`, that many shards
    are nearly equal in bytes. With `capacity` instead, shards of so many bytes
    are opened as they are needed, and only a group larger than that goes over it. Groups over 1/`units` of a shard are packed on their own, smaller ones
    in `units` bundles for each shard. A group over a whole shard's share fills
    its shard alone. Null and empty texts form one group; rows may repeat or
    lack ids. Returns the id, size, text_crc32, shard and slot (0, 1, ... in
    each shard). Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("_id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("_g1"),
            F.xxhash64(F.lit("text"), text).alias("_g2"),
        )
    )
    groups = rows.groupBy("_g1", "_g2").agg(F.sum("size").alias("_bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    if capacity is not None:
        about = max(1, -(-total // capacity))
        bundles = about * max(8, min(units, MOST_BUNDLES // about))
    else:
        bundles = units * shards
    # Fewer than `bundles` groups can be larger than this, so their list is short whatever the table.
    large = groups.where(F.col("_bytes") > max(total // bundles, 1)).collect()
    names = [(r["_g1"], r["_g2"], bundles + i) for i, r in enumerate(large)]
    spark = docs.sparkSession
    alone = F.broadcast(spark.createDataFrame(names, "_g1 long, _g2 long, _own int"))
    bundle = F.pmod("_g1", F.lit(bundles)).cast("int")
    united = rows.join(alone, ["_g1", "_g2"], "left").withColumn("_unit", F.coalesce("_own", bundle))
    sizes = united.groupBy("_unit").agg(F.sum("size").alias("_bytes")).orderBy("_unit").collect()
    weights = [r["_bytes"] for r in sizes]
    places = even_bins(weights, shards) if capacity is None else best_fit(weights, capacity)
    where = F.broadcast(
        spark.createDataFrame([(r["_unit"], b) for r, b in zip(sizes, places, strict=True)], "_unit int, shard int")
    )
    dealt = united.join(where, "_unit").select("_id", "size", "text_crc32", "shard")
    return rank_within(dealt, "shard", ["_id", "text_crc32"], "slot").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, copies side by side."""
    dealt = deal_documents(spark.read.parquet(table_path(data_dir, "documents")), 24)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
