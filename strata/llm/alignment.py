"""How the tokens of two vocabularies lie over each other, counted over a corpus.

Both vocabularies begin a token at a space between words, so a text is cut there, and each task keeps the
alignment of the parts it has met. A slice of texts becomes one sorted run: the pairs of ids linked in it,
how many of its documents hold each, and which. Counts of all runs meet in parts by first id, where a heap
merges them in order of that id; with its last pair, the most frequent one is known. The totals then go
back to the runs that hold the pairs, and each slice adds up what its documents get.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from strata.llm.storage import stored
from strata.llm.tokens import fast_encoder, vocabulary
from strata.llm.words import slices

SLICE_BYTES = 8 << 20  # texts that share a run
PART_BYTES = 4 << 20  # compressed counts that meet in one part
RUNS = 2048  # runs that one task merges; more are merged in several steps
KNOWN_PARTS = 250_000  # aligned parts of texts a task remembers before it starts afresh

_UNUSUAL = re.compile(r"^ | \s| $")
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")

DOCUMENT = {"doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
SLICES = ", ".join(f"{n} array<{t}>" for n, t in DOCUMENT.items()) + ", slice long, pairs binary, holders binary, docs binary, times binary"
RESULT = ", ".join(f"{n} {t}" for n, t in DOCUMENT.items()) + ", n_best long, count_sum long"


def _shrunk(values: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed; the first byte tells their width."""
    width = np.min_scalar_type(values.max() if len(values) else 0)
    return bytes([width.itemsize]) + zstandard.ZstdCompressor(level=1).compress(values.astype(width).tobytes())


def _grown(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data[1:]), dtype=f"u{data[0]}").astype(np.int64)


class Aligner:
    """Alignments of texts, each with a space before it.

    Of two tokens that overlap, the bytes they share reach to the first end of either, and no other pair
    shares them. So there is one link for every byte at which a token of either side ends."""

    def __init__(self, first: str, second: bytes):
        tokens, _ = vocabulary(first)
        self.encode_a = fast_encoder(first).encode_parts
        self.encode_b = sentencepiece.SentencePieceProcessor(model_proto=second)
        b = self.encode_b
        self.bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(b.vocab_size())]
        self.sizes_a = np.array([len(t) for t in tokens])
        self.sizes_b = np.array([len(t) for t in self.bytes_b])
        self.names = [f"{i}{end}" for i in range(max(len(tokens), len(self.bytes_b))) for end in ",|;"]
        self.known: dict[str, tuple[str, bytes, int] | None] = {}

    def _learn(self, parts: list[str]) -> None:
        """Align parts, all at once as one text. Of each it keeps the groups as text, the linked pairs, and
        its numbers of ids and groups in one integer; None if the second vocabulary changes its bytes."""
        ids = self.encode_b.encode(" ".join(parts))
        sizes = np.array([len(p.encode()) + 1 for p in parts])
        if b"".join([self.bytes_b[i] for i in ids]) != "".join([" " + p for p in parts]).encode():
            if len(parts) == 1:
                self.known[parts[0]] = None
            else:
                self._learn(parts[: len(parts) // 2])
                self._learn(parts[len(parts) // 2 :])
            return
        a = np.frombuffer(b"".join(self.encode_a([" " + p for p in parts])), dtype=np.uint32)
        b = np.array(ids, dtype=np.uint32)
        ends_a, ends_b, ends_parts = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b]), np.cumsum(sizes)
        ends = np.union1d(ends_a, ends_b)
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        pairs = (a[np.searchsorted(ends_a, ends)] << np.uint32(16) | b[np.searchsorted(ends_b, ends)]).tobytes()
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        names = np.empty(len(a) + len(b), dtype=np.int64)  # groups in order, in each the first side's ids before the second's
        names[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 3 * a.astype(np.int64) + (both[group_a] == ends_a)
        names[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = 3 * b.astype(np.int64) + 2 * (both[group_b] == ends_b)
        named = [self.names[n] for n in names.tolist()]
        cuts = [[0, *np.searchsorted(e, ends_parts, side="right").tolist()] for e in (ends_a, ends_b, both, ends)]
        for k, part in enumerate(parts):
            (a0, a1), (b0, b1), (g0, g1), (l0, l1) = [(c[k], c[k + 1]) for c in cuts]
            self.known[part] = "".join(named[a0 + b0 : a1 + b1]), pairs[4 * l0 : 4 * l1], a1 - a0 | b1 - b0 << 40 | g1 - g0 << 80

    def align(self, texts: list[str | None]) -> list[tuple[str, bytes, int]]:
        """For each text its groups, linked pairs and numbers, all empty if it has no tokens."""
        cut = [(_CUT.split(" " + t) if _UNUSUAL.search(t) else t.split(" ")) if t else [] for t in texts]
        for text, parts in zip(texts, cut):
            if parts and _UNUSUAL.search(text):
                parts[0] = parts[0][1:]
        known = self.known
        new = list({p for parts in cut for p in parts if p not in known})
        if len(known) + len(new) > KNOWN_PARTS:
            known.clear()
            new = list({p for parts in cut for p in parts})
        self._learn([p for p in new if p == p.strip(" ") != ""])
        for part in new:
            if part != part.strip(" ") or not part:  # beside other parts its spaces would run into theirs
                self._learn([part])
        out = []
        for parts in cut:
            found = [known[p] for p in parts]
            if None in found:
                found = []
            out.append(("".join([f[0] for f in found])[:-1], b"".join([f[1] for f in found]), sum([f[2] for f in found])))
        return out


@lru_cache(maxsize=1)
def _aligner(first: str, second: bytes) -> Aligner:
    return Aligner(first, second)


def _slices(docs: DataFrame, first: str, second: str) -> DataFrame:
    """One row for each slice of documents: what is known of them, and the run of their linked pairs."""
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))  # as large as the vocabularies

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for k, batch in enumerate(slices(batches, size=SLICE_BYTES)):
            about, keys = {n: [] for n in DOCUMENT}, []
            about["doc_id"] = batch.column("doc_id").to_pylist()
            for piece in slices([batch], size=1 << 20):
                for groups, pairs, sizes in aligner.align(piece.column("text").to_pylist()):
                    mask = (1 << 40) - 1
                    numbers = sizes & mask, sizes >> 40 & mask, sizes >> 80, len(pairs) // 4
                    for n, v in zip(["n_a", "n_b", "n_groups", "n_links"], numbers):
                        about[n].append(v)
                    about["groups_sha256"].append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                    keys.append(np.frombuffer(pairs, dtype=np.uint32).astype(np.uint64) << np.uint64(32) | np.uint64(len(keys)))
            records, times = np.unique(np.concatenate(keys), return_counts=True)
            pairs, holders = np.unique(records >> np.uint64(32), return_counts=True)
            binary = [np.diff(pairs, prepend=np.uint64(0)), holders, records & np.uint64(0xFFFFFFFF), times]
            columns = [[v] for v in about.values()] + [[TaskContext.get().partitionId() << 32 | k]] + [[_shrunk(v)] for v in binary]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.list_(pa.string())) if n == "groups_sha256" else pa.array(c) for n, c in zip([*DOCUMENT, *[""] * 5], columns)],
                names=[*DOCUMENT, "slice", "pairs", "holders", "docs", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, SLICES)


def _part_of(pairs: np.ndarray, parts: int) -> np.ndarray:
    return (pairs >> 16) % parts


def _runs(sliced: DataFrame, parts: int, batches: int) -> DataFrame:
    """The slices' pairs and counts cut by first id; runs of one part and batch are merged together."""

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in rows for r in b.to_pylist()):
            pairs, holders = np.cumsum(_grown(row["pairs"])), _grown(row["holders"])
            part = _part_of(pairs, parts)
            out = [(p, (row["slice"] + (row["slice"] >> 32)) % batches, row["slice"], _shrunk(np.diff(pairs[at], prepend=0)), _shrunk(holders[at]))
                   for p in np.unique(part).tolist() for at in [part == p]]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["part", "batch", "slice", "pairs", "holders"])

    return sliced.select("slice", "pairs", "holders").mapInArrow(
        cut, "part long, batch long, slice long, pairs binary, holders binary")


def _merged(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each first id in order: its pairs in all runs, and how many documents hold each."""
    runs = []
    for row in table.select(["pairs", "holders"]).to_pylist():
        pairs = np.cumsum(_grown(row["pairs"]))
        ids, begins = np.unique(pairs >> 16, return_index=True)
        runs.append((pairs, _grown(row["holders"]), ids.tolist(), [*begins.tolist(), len(pairs)]))
    heap = [(run[2][0], r, 0) for r, run in enumerate(runs)]
    heapq.heapify(heap)
    while heap:
        first, met = heap[0][0], []
        while heap and heap[0][0] == first:
            _, r, i = heap[0]
            pairs, holders, ids, begins = runs[r]
            met.append((pairs[begins[i] : begins[i + 1]], holders[begins[i] : begins[i + 1]]))
            if i + 1 < len(ids):
                heapq.heapreplace(heap, (ids[i + 1], r, i + 1))
            else:
                heapq.heappop(heap)
        pairs, at = np.unique(np.concatenate([m[0] for m in met]), return_inverse=True)
        counts = np.zeros(len(pairs), dtype=np.int64)
        np.add.at(counts, at, np.concatenate([m[1] for m in met]))
        yield pairs, counts


def _count(runs: DataFrame, batches: int) -> DataFrame:
    """(part, pairs, holders, best): for each part, every pair's documents, and whether no other pair of
    its first id has more. Each step merges up to ``RUNS`` runs into one."""

    def merge(table: pa.Table) -> pa.Table:
        pairs, counts = (np.concatenate(c) for c in zip(*_merged(table)))
        return pa.table({"part": table["part"][:1], "batch": table["batch"][:1],
                         "pairs": [_shrunk(np.diff(pairs, prepend=0))], "holders": [_shrunk(counts)]})

    def finish(table: pa.Table) -> pa.Table:
        pairs, counts, best = (np.concatenate(c) for c in zip(*[(p, c, c == c.max()) for p, c in _merged(table)]))
        return pa.table({"part": table["part"][:1], "pairs": [_shrunk(pairs)], "holders": [_shrunk(counts)], "best": [_shrunk(best.astype(np.uint8))]})

    while batches > 1:
        runs = runs.groupBy("part", "batch").applyInArrow(merge, "part long, batch long, pairs binary, holders binary")
        batches = -(-batches // RUNS)
        runs = runs.withColumn("batch", F.col("batch") % batches)
    return runs.groupBy("part").applyInArrow(finish, "part long, pairs binary, holders binary, best binary")


def _answer(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """Each run's pairs with their totals, in the run's order."""
    total = totals.to_pylist()[0]
    pairs, holders, best = (_grown(total[c]) for c in ("pairs", "holders", "best"))
    found = [np.searchsorted(pairs, np.cumsum(_grown(p.as_py()))) for p in runs["pairs"]]
    return pa.table({"slice": runs["slice"], "part": runs["part"], "holders": pa.array([_shrunk(holders[at]) for at in found], pa.binary()),
                     "best": pa.array([_shrunk(best[at]) for at in found], pa.binary())})


def align_vocabularies(docs: DataFrame, first: str, second: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) for every document.

    ``first`` is the path of a byte-level tokenizer file, ``second`` that of a piece model that puts a space
    before a text; both are read by Spark's driver. Special tokens written in a text are plain text. Ids of
    both vocabularies for a space and the text are linked where their bytes overlap, and the bytes at which
    tokens of both end cut them into groups. A pair counts once for each document that holds it linked.
    ``n_best`` is how many of a document's links have the highest count of their first id, ``count_sum`` the
    sum of its links' counts, ``groups_sha256`` the SHA-256 of its groups, such as ``1,2|3;4|5,6``.

    Null and empty texts, and texts whose bytes the second vocabulary changes, have no tokens: zeros and an
    empty digest. Repeated rows are documents of their own, whatever their ``doc_id``, which may be null;
    further columns are ignored, and no rows give none.
    """
    sliced = stored(_slices(docs, first, second), "alignment")
    size, count = sliced.agg(F.sum(F.octet_length("pairs") + F.octet_length("holders")), F.count("*")).first()
    parts, batches = -(-(size or 1) // PART_BYTES), -(-(count or 1) // RUNS)
    runs = _runs(sliced, parts, batches)
    totals = _count(runs, batches)
    spread = totals.withColumn("batch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))))
    answers = runs.groupBy("part", "batch").cogroup(spread.groupBy("part", "batch")).applyInArrow(
        _answer, "slice long, part long, holders binary, best binary")

    def gather(slice_: pa.Table, totals: pa.Table) -> pa.Table:
        row = slice_.to_pylist()[0]
        pairs, of_pair = np.cumsum(_grown(row["pairs"])), _grown(row["holders"])
        part, count, best = _part_of(pairs, parts), np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
        for total in totals.to_pylist():
            at = part == total["part"]
            count[at], best[at] = _grown(total["holders"]), _grown(total["best"])
        at, times = _grown(row["docs"]), _grown(row["times"])
        sums = np.zeros((2, len(row["doc_id"])), dtype=np.int64)
        for out, value in zip(sums, (best, count)):
            np.add.at(out, at, times * np.repeat(value, of_pair))
        return pa.table([pa.array(row[n], pa.string() if t == "string" else pa.int64()) for n, t in DOCUMENT.items()] + [pa.array(s) for s in sums],
                        names=[*DOCUMENT, "n_best", "count_sum"])

    return sliced.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(gather, RESULT)
