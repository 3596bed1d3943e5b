"""Exact k-means over vectors of whole numbers, with heaps that name who must be looked at.

Vectors live in blocks. In each block every cluster keeps a heap of its
vectors, ordered by how much further away the second nearest centroid is than
their own. When centroids move, that gap can shrink by no more than the
movement of the own centroid plus the largest movement of another. These
movements add up in one number for each cluster, so a heap whose top lies above
it is left alone as a whole. Only vectors whose gap has expired are popped,
compared with all centroids exactly, and pushed onto the heap of the nearest.

Each round stores the blocks once, with the sums that joined and left every
cluster. The driver sees the total of these sums, whose size depends on the
number of clusters and not on the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.tallies import summed
from emberline.session import new_workspace
from emberline.sources.tables import table_path

#: Vectors in a block.
BLOCK = 4096
#: Largest component, as a whole number, for which squared distances of doubles are exact.
LARGEST = 1 << 22
#: Gaps under this are compared exactly; it covers the rounding of roots and their sums.
SLACK = 1e-3

STATE = "points binary, owner binary, gaps binary, slots binary, ends binary, moved binary"


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has `size` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centers, exact for components up to LARGEST."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ centers.T) + (centers**2).sum(axis=1)


class Block:
    """Some vectors, the cluster of each, and a heap of gaps for every cluster."""

    def __init__(self, points: np.ndarray, clusters: int) -> None:
        self.points = points
        self.owner = np.full(len(points), -1, np.int32)
        self.heaps: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0), np.zeros(0, np.int32))] * clusters

    def advance(self, centers: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Move every vector to its nearest center; returns what each cluster won, sums first and the count last."""
        opened: dict[int, list[tuple[float, int]]] = {}
        expired = np.flatnonzero(self.owner < 0).tolist()
        for c, (gaps, slots) in enumerate(self.heaps):
            if len(gaps) and gaps[0] <= drift[c] + SLACK:
                heap = opened[c] = list(zip(gaps.tolist(), slots.tolist(), strict=True))
                while heap and heap[0][0] <= drift[c] + SLACK:
                    expired.append(heappop(heap)[1])
        won = np.zeros((len(centers), self.points.shape[1] + 1), np.int64)
        if not expired:
            return won
        rows = np.array(expired)
        far = distances(self.points[rows].astype(np.float64), centers)
        nearest = far.argmin(axis=1)
        least = far[np.arange(len(rows)), nearest]
        far[np.arange(len(rows)), nearest] = np.inf
        gaps = np.sqrt(far.min(axis=1)) - np.sqrt(least) + drift[nearest]
        fresh = self.owner[rows[0]] < 0
        for slot, c, gap in zip(expired, nearest.tolist(), gaps.tolist(), strict=True):
            if c not in opened:
                opened[c] = list(zip(*(v.tolist() for v in self.heaps[c]), strict=True))
            if fresh:
                opened[c].append((gap, slot))
            else:
                heappush(opened[c], (gap, slot))
        for c, heap in opened.items():
            if fresh:
                heapify(heap)
            self.heaps[c] = np.array([g for g, _ in heap]), np.array([s for _, s in heap], np.int32)
        before = self.owner[rows]
        changed = before != nearest
        full = np.column_stack([self.points[rows[changed]], np.ones(int(changed.sum()), np.int64)]).astype(np.int64)
        np.add.at(won, nearest[changed], full)
        left = before[changed] >= 0
        np.subtract.at(won, before[changed][left], full[left])
        self.owner[rows] = nearest
        return won

    def packed(self) -> list[bytes]:
        gaps, slots = (np.concatenate([h[k] for h in self.heaps]) for k in (0, 1))
        ends = np.cumsum([len(g) for g, _ in self.heaps], dtype=np.int32)
        return [self.points.tobytes(), self.owner.tobytes(), gaps.tobytes(), slots.tobytes(), ends.tobytes()]

    @classmethod
    def unpacked(cls, size: int, points: bytes, owner: bytes, gaps: bytes, slots: bytes, ends: bytes) -> Block:
        out = cls.__new__(cls)
        out.owner = np.frombuffer(owner, np.int32).copy()
        width = len(points) // (len(out.owner) * size)
        out.points = np.frombuffer(points, f"<i{width}").reshape(-1, size)
        cuts = np.frombuffer(ends, np.int32)[:-1]
        out.heaps = list(zip(np.split(np.frombuffer(gaps), cuts), np.split(np.frombuffer(slots, np.int32), cuts), strict=True))
        return out


def whole(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers: every component times `scale`, rounded down."""
    values = np.floor(np.asarray(column.flatten(), np.float64) * scale).reshape(-1, size)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"a component times {scale} lies beyond {LARGEST}, where distances are no longer exact")
    return values.astype(np.int16 if not len(values) or np.abs(values).max() < 1 << 15 else np.int32)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    size: int = 64,
    clusters: int = 40,
    rounds: int = 5,
    scale: int = 256,
    seed: str = "2",
) -> tuple[DataFrame, list[dict]]:
    """Assign every vector of `size` finite components to one of `clusters` centroids.

    Components are multiplied by `scale` and rounded down. The first centroids
    are the vectors whose ids have the smallest hashes with `seed`. Each round
    assigns all vectors to the nearest centroid (the first of several equally
    near) and moves every centroid that has vectors to their mean, rounded
    down; a last assignment follows. The result equals that of comparing every
    vector with every centroid in every round.

    Returns a table of the id, cluster and distance (squared), and for each
    cluster its center, number of vectors and inertia (their summed distances).
    Other vectors, null ones included, are left out; a null id hashes as empty
    text; repeated rows are vectors of their own. With fewer vectors than
    clusters there are as many clusters as vectors. An empty table gives none.
    """
    kept = vectors.where(usable(F.col(vector_col), size)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(mark, "v").limit(clusters).select("v").toArrow().column("v").combine_chunks()
    centers = whole(first, size, scale).astype(np.float64)
    k, spark = len(centers), vectors.sparkSession
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"ids array<{id_type}>, {STATE}"
    if not k:
        return kept.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []

    def rows_of(blocks: Iterator[tuple[pa.Array, Block]], centers: np.ndarray, drift: np.ndarray) -> Iterator[pa.RecordBatch]:
        for ids, block in blocks:
            moved = block.advance(centers, drift).tobytes()
            cells = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), *(pa.array([x], pa.binary()) for x in (*block.packed(), moved))]
            yield pa.RecordBatch.from_arrays(cells, names=["ids", *(c.split()[0] for c in STATE.split(", "))])

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple[pa.Array, Block]]:
            for b in batches:
                for at in range(0, b.num_rows, BLOCK):
                    part = b.slice(at, BLOCK)
                    yield part.column(0), Block(whole(part.column(1), size, scale), k)

        return rows_of(blocks(), centers, drift)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Block]]:
        for b in batches:
            for i in range(b.num_rows):
                yield b.column(0)[i].values, Block.unpacked(size, *(b.column(c)[i].as_py() for c in range(1, 6)))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_of(stored(batches), centers, drift)

    def won(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum((np.frombuffer(x, np.int64) for b in batches for x in b.column(0).to_pylist()), np.zeros(k * (size + 1), np.int64))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in stored(batches):
            apart = ((block.points - centers[block.owner]) ** 2).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(block.owner), pa.array(apart)], names=["id", "cluster", "distance"])

    def inertia(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        out = np.zeros(k, np.int64)
        for b in batches:
            np.add.at(out, b.column(0).to_numpy(), b.column(1).to_numpy())
        return out

    home, sums, drift = new_workspace(spark, "centroids"), np.zeros((k, size + 1), np.int64), np.zeros(k)
    blocks = kept.mapInArrow(begin, schema)
    for turn in range(rounds + 1):
        # Two folders take turns: each round replaces the blocks of the one before the last.
        blocks.write.mode("overwrite").parquet(f"{home}/{turn % 2}")
        blocks = spark.read.schema(schema).parquet(f"{home}/{turn % 2}")
        sums = sums + summed(blocks.select("moved"), sums.size, won).reshape(sums.shape)
        if turn < rounds:
            moved = centers.copy()
            filled = sums[:, -1] > 0
            moved[filled] = sums[filled, :-1] // sums[filled, -1:]
            steps = np.sqrt(((moved - centers) ** 2).sum(axis=1))
            others = np.array([np.delete(steps, c).max(initial=0) for c in range(k)])
            centers, drift = moved, drift + steps + others
            blocks = blocks.mapInArrow(again, schema)
    members = blocks.mapInArrow(measured, f"id {id_type}, cluster int, distance long")
    spread = summed(members.select("cluster", "distance"), k, inertia)
    about = [{"center": c.astype(np.int64).tolist(), "vectors": int(n), "inertia": int(i)} for c, n, i in zip(centers, sums[:, -1], spread, strict=True)]
    return members.withColumnRenamed("id", id_col), about


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight it is and a digest of its centroid."""
    members, about = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    digests = [hashlib.sha256(",".join(map(str, c["center"])).encode()).hexdigest() for c in about]
    return members.select(
        "vec_id", "cluster", "distance",
        of_cluster([c["inertia"] for c in about], "bigint").alias("cluster_inertia"),
        F.lit(sum(c["inertia"] for c in about)).cast("long").alias("inertia"),
        of_cluster(digests, "string").alias("centroid_sha256"),
    )
