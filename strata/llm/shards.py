"""Send hashed positions of texts to shards by hash, many to a row.

A corpus has about as many word windows as words. Sending each as a row would cost more in row
overhead than in content, so the windows of a slice of texts that go to one shard travel together:
their hashes, and for each document in turn how many windows it has there and where they begin.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.words import mix

SCHEMA = "shard int, hashes binary, docs binary, runs binary, starts binary"


def shard_count(df: DataFrame) -> int:
    """One shard for each shuffle partition the session is set to use."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def binary_rows(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary array whose row i holds values[cuts[i]:cuts[i + 1]]."""
    offsets = (cuts * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it in any column; 0 is always included."""
    new = np.zeros(len(columns[0]), dtype=bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


@dataclass
class Positions:
    """Windows: hash, document and first word. Those of one document lie together."""

    hashes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray

    def take(self, index: np.ndarray) -> Positions:
        return Positions(self.hashes[index], self.docs[index], self.starts[index])

    def and_(self, other: Positions) -> Positions:
        return Positions(np.append(self.hashes, other.hashes), np.append(self.docs, other.docs),
                         np.append(self.starts, other.starts))

    def to_shards(self, shards: int, width: type = np.uint64) -> pa.RecordBatch:
        """One row for each shard that gets windows. The hash's upper half picks the shard; a
        ``width`` of 32 bits sends its lower half only."""
        shard = ((self.hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        return _rows(shard[order], self.take(order), width)

    def to_one(self, shard: int) -> pa.RecordBatch:
        """One row without hashes: windows that are decided and only pass through."""
        return _rows(np.full(len(self.docs), shard, dtype=np.int32), self, None)

    def to_documents(self, shards: int) -> pa.Table:
        """One row for each shard of documents, without hashes."""
        shard = (mix(self.docs.astype(np.uint64)) % np.uint64(shards)).astype(np.int32)
        order = np.lexsort((self.starts, self.docs, shard))
        return pa.Table.from_batches([_rows(shard[order], self.take(order), None)])


def by_document(found: DataFrame) -> DataFrame:
    """(doc_id, found): from rows of ``to_documents``, the first words of each document's windows."""

    def gather(table: pa.Table) -> pa.Table:
        _, at = from_shard(table)
        order = np.argsort(at.docs, kind="stable")
        docs, starts = at.docs[order], at.starts[order].astype(np.uint32)
        cuts = run_starts(docs)
        return pa.table({"doc_id": docs[cuts], "found": binary_rows(starts, np.append(cuts, len(docs)))})

    return found.groupBy("shard").applyInArrow(gather, "doc_id long, found binary")


def _rows(shard: np.ndarray, at: Positions, width: type | None) -> pa.RecordBatch:
    cuts = np.append(run_starts(shard), len(shard))
    runs = run_starts(shard, at.docs)
    lengths = np.diff(np.append(runs, len(shard))).astype(np.uint32)
    run_cuts = np.searchsorted(runs, cuts)
    narrow = np.uint16 if len(at.starts) and at.starts.max() < 1 << 16 else np.uint32
    hashes = at.hashes.astype(width) if width else np.empty(0, dtype=np.uint8)
    return pa.RecordBatch.from_arrays([
        pa.array(shard[cuts[:-1]]),
        binary_rows(hashes, cuts if width else np.zeros_like(cuts)),
        binary_rows(at.docs[runs], run_cuts),
        binary_rows(lengths, run_cuts),
        binary_rows(at.starts.astype(narrow), cuts),
    ], names=["shard", "hashes", "docs", "runs", "starts"])


def from_shard(table: pa.Table, width: type = np.uint64) -> tuple[Positions, Positions]:
    """A shard's windows: those sent with their hashes, and those that only pass through."""
    parts = {True: ([], [], []), False: ([], [], [])}
    for row in zip(*[table.column(c) for c in ("hashes", "docs", "runs", "starts")]):
        hashes, docs, runs, starts = (np.frombuffer(v.as_buffer(), dtype=np.uint8) for v in row)
        runs = runs.view(np.uint32)
        kind = np.uint16 if len(starts) == 2 * int(runs.sum()) else np.uint32
        part = parts[len(hashes) > 0]
        part[0].append(hashes.view(width) if len(hashes) else np.zeros(runs.sum(), dtype=width))
        part[1].append(np.repeat(docs.view(np.int64), runs))
        part[2].append(starts.view(kind).astype(np.int64))
    none = np.empty(0, dtype=np.int64)
    return tuple(Positions(np.concatenate(p[0] or [none.astype(width)]), np.concatenate(p[1] or [none]),
                           np.concatenate(p[2] or [none])) for p in (parts[True], parts[False]))
