"""Clusters of vectors around centroids, in whole numbers.

Components become whole numbers first, so few different ones occur in a dimension. Each round tabulates,
for every dimension and every number that occurs there, the squared differences from all centroids. A
vector's distances are then sums of rows of this table, and every result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

BLOCK = 2048  # vectors that share one table; it has at most this many numbers a dimension
LARGEST = 1 << 27  # components beyond it, as whole numbers, could overflow a distance

BLOCKS = "ids binary, known binary, places binary, numbers binary, sizes binary"


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, numbers): usable vectors with each component x as floor(scale * x)."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    wide = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == dims) & F.forall(wide, lambda x: x.isNotNull() & x.between(-LARGEST, LARGEST))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", numbers.alias("numbers"))


def _blocks(vectors: DataFrame, dims: int) -> DataFrame:
    """Rows of up to ``BLOCK`` vectors: ids and which of them are known, for each dimension in turn the
    different numbers and how many there are, and each component's place among them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(begin, BLOCK)
                ids = batch.column("vec_id")
                values = batch.column("numbers").flatten().to_numpy().reshape(len(batch), dims)
                found = [np.unique(column, return_inverse=True) for column in values.T]
                sizes = np.array([len(f[0]) for f in found], dtype=np.int32)
                begins = np.cumsum(sizes, dtype=np.int32) - sizes
                places = np.stack([f[1].astype(np.int32) + b for f, b in zip(found, begins)])
                row = (ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), places,
                       np.concatenate([f[0] for f in found]), sizes)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in row],
                                                 names=["ids", "known", "places", "numbers", "sizes"])

    return vectors.mapInArrow(pack, BLOCKS)


def _nearest(row: dict[str, bytes], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equal ones the first, and its squared distance."""
    sizes = np.frombuffer(row["sizes"], dtype=np.int32)
    numbers = np.frombuffer(row["numbers"], dtype=np.int64)
    places = np.frombuffer(row["places"], dtype=np.int32).reshape(len(sizes), -1)
    table = (numbers[:, None] - np.repeat(centroids.T, sizes, axis=0)) ** 2
    distances = np.zeros((places.shape[1], len(centroids)), dtype=np.int64)
    for at in places:
        distances += table[at]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For every centroid with vectors, their number and the sums of their components. Tasks add up their
    own vectors, Spark adds up the tasks, and one row for each centroid and dimension comes back."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, dtype=np.int64)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                cluster, _ = _nearest(row, centroids)
                numbers = np.frombuffer(row["numbers"], dtype=np.int64)
                places = np.frombuffer(row["places"], dtype=np.int32).reshape(centroids.shape[1], -1)
                order = np.argsort(cluster, kind="stable")
                met, begins, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
                sums[met] += np.add.reduceat(numbers[places[:, order]], begins, axis=1).T
                counts[met] += sizes
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    parts = blocks.mapInArrow(add, "cluster int, n long, sums array<long>")
    dims = [F.sum(F.col("sums")[i]).alias(str(i)) for i in range(centroids.shape[1])]
    return {r[0]: (r[1], list(r[2:])) for r in parts.groupBy("cluster").agg(F.sum("n"), *dims).collect()}


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose ids, after the seed, have the smallest SHA-256; null ids come last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "numbers").limit(k).collect()
    return np.array([r.numbers for r in rows], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, dims: int = 64,
                    scale: int = 256) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable vector.

    ``vectors`` has vec_id (whole number) and embedding (array of numbers). Components become
    floor(``scale`` * x). Vectors that are null, don't have ``dims`` components, or hold a null, non-finite
    or very large one (from 2**27 after scaling) are left out. ``k`` vectors drawn by ``seed`` start as
    centroids; with fewer vectors there are fewer. Each of ``rounds`` rounds assigns every vector to the
    nearest centroid, the first of equally near ones, and moves each centroid with vectors to the floor of
    their mean. Repeated rows count as often as they occur, a null vec_id stays null, further columns are
    ignored, and no usable vectors give no rows. Only centroids and sums for each centroid, ``k`` times ``dims`` numbers,
    pass through Spark's driver.
    """
    whole = whole_vectors(vectors, dims, scale)
    centroids = _first_centroids(whole, k, seed)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    blocks = stored(_blocks(whole, dims), "centroids")
    for _ in range(rounds):
        for cluster, (n, sums) in _sums(blocks, centroids).items():
            centroids[cluster] = [s // n for s in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cluster, distance = _nearest(row, centroids)
                ids = pa.array(np.frombuffer(row["ids"], dtype=np.int64), mask=~np.frombuffer(row["known"], dtype=bool))
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 names=["vec_id", "cluster", "distance"])

    assigned = stored(blocks.mapInArrow(assign, schema), "centroids")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(c, i, sum(inertia.values()), digests[c]) for c, i in inertia.items()]
    about = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
