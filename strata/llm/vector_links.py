"""Near-duplicate embeddings: a pivot-permutation index with exact verification.

Each vector is described by its nearest reference points. An inverted list for every two reference points
holds the vectors that name both. So two vectors meet if they share at least two points, and are then compared
by cosine. The pair counts in the list of the first two points they share only.

The number of reference points grows with the cube root of the number of vectors. Describing the vectors and
comparing those that meet then both cost about n to the power of 4/3.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.groups import map_sorted_groups
from strata.llm.storage import stored

POINTS = 8  # reference points are this many times the cube root of the number of vectors
SAMPLE = 8  # vectors looked at for each reference point
NEAREST = 5  # points that describe a vector
BLOCK = 1024  # vectors of a list that are compared with as many others in one task


def _unit(rows: np.ndarray) -> np.ndarray:
    scale = np.abs(rows).max(axis=1, keepdims=True)
    rows = rows / scale  # so that squares neither overflow nor vanish
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _vectors(table: DataFrame) -> DataFrame:
    """Usable vectors as bytes of doubles, with their label, length and a digest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, vector in zip(*(batch.column(c) for c in ("vec_id", "label", "embedding"))):
                values = vector.values
                if not label.is_valid or values is None or not len(values) or values.null_count:
                    continue
                values = values.to_numpy().astype(np.float64) + 0.0  # -0.0 equals 0.0
                if np.isfinite(values).all() and values.any():
                    data = values.tobytes()
                    rows.append((vec_id.as_py(), label.as_py(), len(values), hashlib.blake2b(data, digest_size=16).digest(), data))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["vec_id", "label", "size", "digest", "vector"])

    columns = F.col("vec_id"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")
    return table.where("vec_id IS NOT NULL").select(*columns).mapInArrow(
        read, "vec_id long, label long, size int, digest binary, vector binary")


def spread_out(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the unit vectors ``rows``: each is the one farthest from all chosen before it. Fewer if the
    others equal chosen ones."""
    nearest, chosen = np.full(len(rows), -2.0), [0]
    while len(chosen) < min(count, len(rows)):
        np.maximum(nearest, rows @ rows[chosen[-1]], out=nearest)
        farthest = int(nearest.argmin())
        if nearest[farthest] > 1 - 1e-9:
            break
        chosen.append(farthest)
    return rows[chosen]


def reference_points(classes: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, unit vectors that lie far apart, from a sample. A billion vectors get 8,000 points from
    64,000 sampled vectors."""
    count = math.ceil(POINTS * classes.count() ** (1 / 3))
    sample = classes.orderBy(F.xxhash64("vec_id"), "vec_id").select("size", "vector").limit(SAMPLE * count).collect()
    return {size: spread_out(_unit(np.stack([np.frombuffer(r["vector"]) for r in sample if r["size"] == size])), count)
            for size in {r["size"] for r in sample}}


def _describe(classes: DataFrame) -> DataFrame:
    """``classes`` with the sorted numbers of each vector's nearest reference points. Where there are too few
    points to choose from, all vectors of that length name the same two."""
    points = reference_points(classes)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            found = [[-1, 0]] * len(sizes)
            for size in np.unique(sizes):
                if len(points.get(size, ())) > 2 * NEAREST:
                    at = np.flatnonzero(sizes == size)
                    rows = _unit(np.stack([np.frombuffer(batch.column("vector")[i].as_buffer()) for i in at]))
                    named = np.argpartition(-(rows @ points[size].T), NEAREST, axis=1)[:, :NEAREST]
                    for i, numbers in zip(at, np.sort(named, axis=1).tolist()):
                        found[i] = numbers
            yield batch.append_column("points", pa.array(found, pa.list_(pa.int32())))

    schema = "vec_id long, copies long, label long, size int, vector binary, points array<int>"
    return classes.select("vec_id", "copies", "label", "size", "vector").mapInArrow(nearest, schema)


def _links(described: DataFrame, cosine: float) -> DataFrame:
    """(vec_id, links, root): in each list, how many vectors a vector is linked with, and the smallest of those
    it is joined to there."""
    later = lambda point, i: F.transform(F.slice("points", i + 2, F.size("points")), lambda other: F.struct(point.alias("first"), other.alias("second")))
    lists = described.select("*", F.inline(F.flatten(F.transform("points", later))))
    blocks = lists.groupBy("label", "size", "first", "second").agg(F.count("*").alias("vectors")).where("vectors > 1")
    blocks = blocks.withColumn("blocks", F.ceil(F.col("vectors") / BLOCK).cast("int")).drop("vectors")
    lists = lists.join(blocks, ["label", "size", "first", "second"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    cells = lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"row": F.least("block", "other"), "column": F.greatest("block", "other")}).drop("blocks", "other")

    def verify(cell: pa.Table) -> pa.RecordBatch | None:
        ids, copies, block = (cell.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        order = np.argsort(block, kind="stable")
        ids, copies, block = ids[order], copies[order], block[order]
        rows = _unit(np.frombuffer(b"".join(cell.column("vector").to_pylist())).reshape(len(ids), -1)[order])
        named = np.stack(cell.column("points").to_pylist())[order]
        second = cell.column("second")[0].as_py()
        cut = int(np.searchsorted(block, block[-1])) if block[0] != block[-1] else 0
        left, right = (slice(0, cut), slice(cut, None)) if cut else (slice(None), slice(None))
        a, b = np.nonzero(rows[left] @ rows[right].T >= cosine)
        b = b + cut
        before = sum((named[a, i, None] == named[b]).any(axis=1) & (named[a, i] < second) for i in range(named.shape[1]))
        counted = (before == 1) & (a != b)  # no other two shared points come first
        a, b = a[counted], b[counted]
        if not len(a):
            return None
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        if cut:
            links += np.bincount(b, copies[a], len(ids)).astype(np.int64)
        root = ids.copy()
        while True:  # the smallest id spreads over the links of this cell
            least = root.copy()
            np.minimum.at(least, a, root[b])
            np.minimum.at(least, b, root[a])
            if (least == root).all():
                break
            root = least
        linked = links > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(root[linked])],
                                          names=["vec_id", "links", "root"])

    return map_sorted_groups(cells, ["label", "size", "first", "second", "row", "column"], verify, "vec_id long, links long, root long")


def link_vectors(table: DataFrame, cosine: float = 0.98) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links`` (other vectors linked with it), ``component_id`` (the smallest
    ``vec_id`` reachable over links) and ``kept`` (it is that one).

    Vectors (``vec_id``, ``label``, ``embedding``) are linked if their labels are equal, they have the same length
    and their cosine, in double precision, is at least ``cosine``. A null label, and a vector that is null,
    empty, zero or has a null or non-finite component, links with nothing. Equal vectors count one by one,
    as do repeated rows. Rows without ``vec_id`` link with nothing, have no component and are kept. An empty
    table gives an empty table. The index may miss a pair whose nearest reference points hardly overlap.
    """
    vectors = stored(_vectors(table), "vectors")
    classes = vectors.groupBy("label", "size", "digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    classes = stored(classes, "vector_classes")
    links = stored(_links(_describe(classes), cosine), "vector_links")
    members = vectors.select(F.col("vec_id").alias("member"), "label", "size", "digest").join(
        classes.select("vec_id", "copies", "label", "size", "digest"), ["label", "size", "digest"])
    edges = links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).union(
        members.where("member != vec_id").select("member", "vec_id"))
    components = connected_components(edges)
    totals = members.groupBy("member", F.col("vec_id").alias("least")).agg(F.max("copies").alias("copies")).join(
        links.groupBy(F.col("vec_id").alias("least")).agg(F.sum("links").alias("links")), "least", "left")
    totals = totals.groupBy("member").agg(F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    out = table.select("vec_id").join(totals, F.col("vec_id") == F.col("member"), "left").join(
        components, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                      F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
