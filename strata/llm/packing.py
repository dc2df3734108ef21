"""Pack documents into training sequences of fixed capacity: bulk-synchronous best fit.

Documents are sorted by size, largest first, and ranked. All documents of one size are placed in one
step: a successor sweep finds the smallest gaps that hold them, ranks decide which document takes which
gap, the gaps shrink, and the next size follows. Documents of one size, and gaps of one size, are
interchangeable, so a sweep works on runs of them: what the driver sees is a count for each size, which the
capacity bounds. The documents stay distributed and find their place by rank.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.storage import stored
from strata.llm.tokens import fast_encoder
from strata.llm.words import slices
from strata.operators.ordering import assign_ids

CAPACITY = 2048
END = np.uint32(0).tobytes()  # the id after each document


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's ids and a closing 0, in pieces: doc_id, piece, start, length, ids_crc32.

    Only documents longer than ``capacity`` are cut. Their first piece takes the remainder and the others are
    full. ``with_ids`` adds the ids as little-endian unsigned 32-bit bytes. A null text counts as empty.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fast_encoder(source.value)
        for batch in slices(batches):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids += END
                size = len(ids) // 4
                start, end = 0, (size - 1) % capacity + 1
                for piece in range(-(-size // capacity)):
                    part = ids[4 * start : 4 * end]
                    rows.append((doc, piece, start, end - start, zlib.crc32(part), part))
                    start, end = end, end + capacity
            columns = list(zip(*rows))[: len(names)]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def sweep_sizes(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where ranks go. One row per run of documents: first rank, documents for each sequence, first
    sequence, offset of the first document there, size. Ranks count from the largest document."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # room -> runs of sequences (first, how many)
    rooms: list[int] = []
    placed, rank, sequences = [], 0, 0

    def leave(room: int, first: int, many: int) -> None:
        if room and many:
            if room not in gaps:
                gaps[room] = []
                bisect.insort(rooms, room)
            gaps[room].append((first, many))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            at = bisect.bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first, many = gaps[room].pop()
                if not gaps[room]:
                    del gaps[room], rooms[at]
            else:
                room, first, many = capacity, sequences, -(-left // (capacity // size))
                sequences += many
            each = min(room // size, left)
            filled = min(many, left // each)
            placed.append((rank, each, first, capacity - room, size))
            leave(room - each * size, first, filled)
            leave(room, first + filled, many - filled)
            rank += filled * each
            left -= filled * each
    return np.array(placed, dtype=np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Each sequence is filled from 0 without gaps. Pieces of equal size are ranked by ``doc_id`` and ``piece``;
    repeated rows get a place each. Other columns pass through, but for those of the result's names, which
    are replaced. An empty table gives an empty table.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = sweep_sizes(counts, capacity)
    ranked = assign_ids(pieces, [F.desc("length"), F.col("doc_id"), F.col("piece")], start=0, name="sequence_id")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("sequence_id").to_numpy()
            first, each, sequence, offset, size = places[np.searchsorted(places[:, 0], rank, side="right") - 1].T
            by, within = np.divmod(rank - first, each)
            batch = batch.set_column(batch.num_columns - 1, "sequence_id", pa.array(sequence + by))
            yield batch.append_column("offset", pa.array(offset + within * size))

    schema = T.StructType([*ranked.schema.fields, T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)
