"""Write token sequences in training order: a keyed Feistel permutation gives each its global slot.

The permutation is computed from a sequence's number alone, so no shuffle key is stored and any slot can be
found again. Ranges of slots become shard files of fixed stride: slot s lies at a known byte of a known
file, and a stopped training run resumes by seeking there. A manifest beside the shards holds what a reader needs.

Sequences are cut from one stream of all documents in the order of their files and rows. How Spark splits the
files doesn't matter: a sequence that crosses a split travels in pieces and is joined in its shard.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.groups import map_sorted_groups
from strata.llm.storage import stored
from strata.llm.tokens import fast_encoder, vocabulary
from strata.llm.words import mix, slices

LENGTH = 2048
SHARD = 8192  # sequences in a shard file
ROUNDS = 6
MANIFEST = "order.json"


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``count`` - 1. The Feistel network permutes the next power of four;
    a number that lands outside walks on along its cycle until it is back inside."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64))
    out = np.asarray(numbers, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def token_stream(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of ``docs`` (``text``, and ``file`` and ``row``, which tell its place), each document closed by id 0.

    Rows hold many documents: ``part`` and ``run`` number a run of rows that follow each other in one file, ``file``
    and ``row`` say where it begins, ``before`` how many ids it has before these. ``size`` counts the ``ids``, of ``width``
    bytes each: 2 where the vocabulary allows, else 4; ``ends`` are the documents' last places among them. A null text
    is empty. Within a partition, rows of a file must come in order, as Spark reads them.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    kind, closing = id_type(source.value), bytes(4)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fast_encoder(source.value)
        part, run, begin, last, before = TaskContext.get().partitionId(), -1, None, (None, 0), 0
        for batch in slices(batches):
            places = list(zip(batch.column("file").to_pylist(), batch.column("row").to_pylist()))
            follows = [a[0] == b[0] and a[1] <= b[1] for a, b in zip([last, *places], places)]
            cuts = [0, *(i for i in range(1, len(places)) if not follows[i]), len(places)]
            last = places[-1]
            encoded = encoder.encode(batch.column("text").to_pylist())
            for first, end in zip(cuts, cuts[1:]):
                if not follows[first]:
                    run, begin, before = run + 1, places[first], 0
                ids = np.frombuffer(closing.join([*encoded[first:end], b""]), dtype=np.uint32)
                ends = np.cumsum([len(i) // 4 + 1 for i in encoded[first:end]]) - 1
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "run": run, "file": begin[0], "row": begin[1], "before": before, "size": len(ids), "width": np.dtype(kind).itemsize,
                    "ends": ends.astype(np.int64).tobytes(), "ids": ids.astype(kind).tobytes()}], schema)
                before += len(ids)

    schema = pa.schema([("part", pa.int32()), ("run", pa.int32()), ("file", pa.string()), ("row", pa.int64()), ("before", pa.int64()),
                        ("size", pa.int64()), ("width", pa.int32()), ("ends", pa.binary()), ("ids", pa.binary())])
    return docs.select("text", "file", "row").mapInArrow(
        encode, "part int, run int, file string, row long, before long, size long, width int, ends binary, ids binary")


def id_type(source: str) -> type:
    """16-bit ids for a tokenizer of up to 65,536 tokens, else 32-bit."""
    return np.uint16 if len(vocabulary(source)[0]) <= 1 << 16 else np.uint32


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)


def shard_path(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:08d}.bin"


def _write_whole(path: str, chunks: Iterator[bytes]) -> None:
    """Write a file under another name and then move it, so that a task that runs twice does no harm."""
    store, path = _file_system(path)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    written = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(written) as out:
        for chunk in chunks:
            out.write(chunk)
    store.move(written, path)


def write_training_order(stream: DataFrame, folder: str, key: int, length: int = LENGTH, shard_size: int = SHARD) -> DataFrame:
    """Cut a ``token_stream`` into sequences of ``length`` ids and write them to shard files in ``folder``, which all
    executors share. The last sequence is filled up with 0.

    Returns one row per sequence: ``slot``, ``shard``, ``position`` in it, ``documents`` (that end in it) and
    ``ids_crc32``. The same files and key give the same shards on any cluster. The manifest is written first: it
    describes the finished order. No documents give a manifest of no sequences.
    """
    stream = stored(stream, "token_stream", "zstd")  # in corpus order, neighbours compress well together
    runs = stream.groupBy("part", "run").agg(  # about one for each split of the input
        F.first("file").alias("file"), F.first("row").alias("row"), F.sum("size").alias("size"), F.max("width").alias("width"))
    runs = sorted(runs.collect(), key=lambda r: (r["file"] or "", r["row"] or 0, r["part"], r["run"]))
    starts = dict(zip([(r["part"], r["run"]) for r in runs], np.cumsum([0, *(r["size"] for r in runs)]).tolist()))
    total, width = -(-sum(r["size"] for r in runs) // length), max((r["width"] for r in runs), default=2)
    manifest = {"sequences": total, "length": length, "id_bytes": width, "shard_size": shard_size, "key": key}
    _write_whole(f"{folder}/{MANIFEST}", [json.dumps(manifest).encode()])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress  # each alone, as neighbours part here
        for batch in batches:
            for part, run, before, size, ends, ids in zip(*(batch.column(c) for c in ("part", "run", "before", "size", "ends", "ids"))):
                begin = starts[part.as_py(), run.as_py()] + before.as_py()
                numbers = np.arange(begin // length, (begin + size.as_py() - 1) // length + 1)
                cuts = np.clip(np.append(numbers, numbers[-1] + 1) * length - begin, 0, size.as_py())
                slot, data = permute(numbers, total, key), memoryview(ids.as_buffer())
                pieces = [compress(data[a * width : b * width]) for a, b in zip(cuts, cuts[1:])]
                documents = np.diff(np.searchsorted(np.frombuffer(ends.as_buffer(), dtype=np.int64), cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(slot), pa.array(slot // shard_size), pa.array((begin + cuts[:-1]) % length), pa.array(documents), pa.array(pieces, pa.binary()),
                ], names=["slot", "shard", "place", "documents", "ids"])

    def write(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("slot", "ascending"), ("place", "ascending")])
        slots, pieces, crcs = table.column("slot").to_numpy(), table.column("ids"), []
        firsts = np.flatnonzero(np.append(True, slots[1:] != slots[:-1]))
        expand = zstandard.ZstdDecompressor().decompress

        def sequences() -> Iterator[bytes]:
            for a, b in zip(firsts, np.append(firsts[1:], len(slots))):
                data = b"".join(expand(pieces[i].as_buffer()) for i in range(a, b)).ljust(length * width, b"\0")
                crcs.append(zlib.crc32(data))
                yield data

        _write_whole(shard_path(folder, slots[0] // shard_size), sequences())
        slot = slots[firsts]
        return pa.RecordBatch.from_arrays([
            pa.array(slot), pa.array(slot // shard_size), pa.array(slot % shard_size),
            pa.array(np.add.reduceat(table.column("documents").to_numpy(), firsts)), pa.array(crcs, pa.int64()),
        ], names=["slot", "shard", "position", "documents", "ids_crc32"])

    slots = stream.mapInArrow(assign, "slot long, shard long, place long, documents long, ids binary")
    return map_sorted_groups(slots, ["shard"], write, "slot long, shard long, position long, documents long, ids_crc32 long")


def read_manifest(folder: str) -> dict[str, int]:
    """Number and length of the sequences, bytes of an id, sequences in a shard, and the order's key."""
    store, path = _file_system(f"{folder}/{MANIFEST}")
    with store.open_input_file(path) as file:
        return json.loads(file.read())


def read_slots(folder: str, slot: int, count: int) -> Iterator[np.ndarray]:
    """The ids of ``count`` sequences from ``slot`` on, or as many as the order has, read in order. A shard that isn't
    written yet raises FileNotFoundError."""
    order = read_manifest(folder)
    size, kind = order["shard_size"], np.dtype(f"u{order['id_bytes']}")
    stride = order["length"] * kind.itemsize
    end = min(slot + count, order["sequences"])
    while slot < end:
        store, path = _file_system(shard_path(folder, slot // size))
        with store.open_input_file(path) as file:
            file.seek(slot % size * stride)
            for slot in range(slot, min(end, (slot // size + 1) * size)):
                yield np.frombuffer(file.read(stride), dtype=kind)
        slot += 1
