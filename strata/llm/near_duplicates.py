"""Near-duplicate documents: a multi-index Hamming join of b-bit MinHash signatures.

A signature has 32 symbols of 16 bits, in eight chunks of four. Two signatures that differ in at
most 15 symbols have, by the pigeonhole principle, a chunk with at most one difference. So each
chunk is indexed once for every symbol that may be wrong, with the other three as the key, and no
pair within that distance is missed. At a similarity of 0.8 a pair differs in 6.4 symbols on average.
Pairs that share a key are proposed up to 18 differences, which loses about two pairs in a million.

Signatures only propose families of documents. Inside a family, links are decided on the full sets
of shingles, in blocks of bounded size; only what is needed to tell components apart leaves a task.
A large family is first dealt into blocks twice, at random, which joins most near copies of one text
at a cost that grows with their number. Only members that stay apart then meet all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.groups import map_sorted_groups
from strata.llm.shards import binary_rows, shard_count
from strata.llm.storage import stored
from strata.llm.texts import packed, unpacked
from strata.llm.words import mix, slices, windows_of, words_of

CHUNKS, CHUNK = 8, 4
SYMBOLS = CHUNKS * CHUNK
PROPOSED = 18  # differing symbols up to which a pair that shares a key is compared in full; up to 15 all do
CROWD = 64  # entries of one key in one batch from which one stands for all
BLOCK = 384  # documents of a family that are compared with each other, or with as many others, at once

_SEEDS = mix(np.arange(1, 2 * SYMBOLS + 1, dtype=np.uint64))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after the other, and their cuts.
    A text of fewer than ``size`` words has its whole sequence as one shingle."""
    words = words_of(texts, lower=True)
    at, hashes = words.windows(size)
    cuts = np.searchsorted(at, words.first)
    sets = [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        whole = words.hashes[words.first[i] : words.first[i + 1]]
        sets[i] = windows_of(whole, np.array([0, len(whole)]), len(whole))[1]
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    return np.concatenate(sets) if sets else hashes, np.append(0, np.cumsum(sizes))


def signatures(shingles: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """One row of 16-bit symbols for each non-empty set."""
    begins = cuts[:-1][np.diff(cuts) > 0]
    out = np.empty((len(begins), SYMBOLS), dtype=np.uint16)
    if len(begins):
        for i in range(SYMBOLS):
            drawn = (shingles ^ _SEEDS[i]) * (_SEEDS[SYMBOLS + i] | np.uint64(1))
            out[:, i] = mix(np.minimum.reduceat(drawn, begins)).astype(np.uint16)
    return out


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the number of shingles, a 128-bit digest of the set, and its signature."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            shingles, cuts = shingle_sets(batch.column("text"), size)
            full = np.diff(cuts) > 0
            digests = [hashlib.blake2b(shingles[a:b], digest_size=16).digest() if b > a else None
                       for a, b in zip(cuts, cuts[1:])]
            rows = np.append(0, np.cumsum(full)) * SYMBOLS
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(cuts)), pa.array(digests, pa.binary()),
                 binary_rows(signatures(shingles, cuts).ravel(), rows)],
                names=["doc_id", "n_shingles", "digest", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        summarise, "doc_id long, n_shingles long, digest binary, signature binary")


def _index_keys(symbols: np.ndarray) -> np.ndarray:
    """For each signature, one key per chunk and symbol left out: the other three and their place."""
    wide = symbols.astype(np.uint64).reshape(-1, CHUNKS, CHUNK)
    keys = np.empty((len(wide), CHUNKS, CHUNK), dtype=np.uint64)
    for wrong in range(CHUNK):
        a, b, c = (wide[:, :, i] for i in range(CHUNK) if i != wrong)
        place = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(wrong)
        keys[:, :, wrong] = place << np.uint64(48) | a << np.uint64(32) | b << np.uint64(16) | c
    return keys.reshape(len(wide), SYMBOLS)


def _linked(ids: np.ndarray, symbols: np.ndarray) -> list[tuple[int, int]]:
    """Edges that join all signatures within the distance, directly or through others."""
    edges, left, queue = [], np.arange(len(ids)), []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = (symbols[left] != symbols[at]).sum(axis=1) <= PROPOSED
        edges += [(ids[at], i) for i in ids[left[near]]]
        queue += list(left[near])
        left = left[~near]
    return edges


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(edges, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _family_links(classes: DataFrame) -> DataFrame:
    """Edges between documents whose signatures share a key and lie within the distance.

    Where a batch holds many entries of one key, they become one family at once and the first is
    sent for all, marked, and joins whatever shares the key. That only makes a family larger, so it
    loses no pair, and no key gathers more than a few entries from each batch.
    """
    shards = shard_count(classes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column("doc_id").to_numpy()
            symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, SYMBOLS)
            keys = _index_keys(symbols).ravel()
            order = np.argsort(keys, kind="stable")
            begins = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
            sizes = np.diff(np.append(begins, len(order)))
            crowded = np.repeat(sizes >= CROWD, sizes)
            centre = np.repeat(order[begins], sizes)
            rest = crowded & (order != centre)
            edges = np.unique(np.stack([ids[centre[rest] // SYMBOLS], ids[order[rest] // SYMBOLS]], axis=1), axis=0)
            marks = crowded[~rest].astype(np.uint8)
            order = order[~rest]
            shard = (mix(keys[order]) % np.uint64(shards)).astype(np.int32)
            by = np.argsort(shard, kind="stable")
            order, marks, shard = order[by], marks[by], shard[by]
            cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(shard))
            rows = [pa.array(shard[cuts[:-1]]), binary_rows(keys[order], cuts), binary_rows(ids[order // SYMBOLS], cuts),
                    binary_rows(symbols[order // SYMBOLS].astype(np.uint8).ravel(), cuts * SYMBOLS), binary_rows(marks, cuts)]
            if len(edges):
                none = np.zeros(2, dtype=np.int64)
                extra = [pa.array([int(edges[0, 0]) % shards], pa.int32()), binary_rows(edges[:0, 0], none),
                         binary_rows(edges.ravel(), np.array([0, edges.size])), binary_rows(marks[:0], none), binary_rows(marks[:0], none)]
                rows = [pa.concat_arrays([a, b]) for a, b in zip(rows, extra)]
            yield pa.RecordBatch.from_arrays(rows, names=["shard", "keys", "ids", "symbols", "marks"])

    def link(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_pylist() for c in ("keys", "ids", "symbols", "marks")}
        ready = b"".join(i for k, i in zip(columns["keys"], columns["ids"]) if not k)
        edges = [np.frombuffer(ready, dtype=np.int64).reshape(-1, 2)]
        ids = np.frombuffer(b"".join(i for k, i in zip(columns["keys"], columns["ids"]) if k), dtype=np.int64)
        keys, symbols, marks = (np.frombuffer(b"".join(columns[c]), dtype=t) for c, t in
                                (("keys", np.uint64), ("symbols", np.uint8), ("marks", np.uint8)))
        symbols = symbols.reshape(-1, SYMBOLS)
        order = np.argsort(keys, kind="stable")
        begins = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]])) if len(order) else order
        sizes = np.diff(np.append(begins, len(order)))
        pairs = begins[sizes == 2]
        a, b = order[pairs], order[pairs + 1]
        close = ((symbols[a] != symbols[b]).sum(axis=1) <= PROPOSED) | (marks[a] | marks[b] > 0)
        edges.append(np.stack([ids[a[close]], ids[b[close]]], axis=1))
        for begin, size in zip(begins[sizes > 2], sizes[sizes > 2]):
            group = order[begin : begin + size]
            if marks[group].any():
                found = [(ids[group[0]], i) for i in ids[group[1:]]]
            else:
                found = _linked(ids[group], symbols[group])
            edges.append(np.array(found, dtype=np.int64).reshape(-1, 2))
        return pa.Table.from_batches([_edge_batch(np.unique(np.concatenate(edges), axis=0))])

    sent = classes.select("doc_id", "signature").mapInArrow(
        send, "shard int, keys binary, ids binary, symbols binary, marks binary")
    return sent.groupBy("shard").applyInArrow(link, "a long, b long").distinct()


def _first_cells(families: DataFrame) -> DataFrame:
    """(member, part, family, row, column): one cell for a family of up to BLOCK members. Members of a
    larger one go to two cells of about that size, dealt independently."""
    dealt = F.array(*[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64("member", F.lit(i)), "blocks").cast("int").alias("column"))
                      for i in range(2)])
    cells = families.withColumn("cell", F.explode(F.when(F.col("blocks") > 1, dealt).otherwise(F.slice(dealt, 1, 1))))
    return cells.select("member", F.col("member").alias("part"), "family", "cell.row", "cell.column")


def _remaining_cells(large: DataFrame, links: DataFrame) -> DataFrame:
    """The cells, as in ``_first_cells``, where members of large families that ``links`` don't join to
    their family's largest part meet all its members. ``part`` is the part that links join so far."""
    inside = links.join(large.select(F.col("member").alias("a")), "a", "left_semi")
    parts = large.join(connected_components(inside), F.col("member") == F.col("node"), "left").select(
        "member", "family", F.coalesce("component", "member").alias("part"))
    counts = parts.groupBy("family", "part").agg(F.count("*").alias("n"))
    largest = counts.groupBy("family").agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("members"))
    largest = largest.where(F.col("members") > F.col("main.n")).select(
        "family", F.col("main.part").alias("main"), F.ceil((F.col("members") - F.col("main.n")) / BLOCK).alias("apart"),
        F.ceil(F.col("main.n") / BLOCK).alias("joined"))
    # Blocks of members that are apart come first. They meet every block, the others meet only them.
    is_apart = F.col("part") != F.col("main")
    place = F.xxhash64("member")
    block = F.when(is_apart, F.pmod(place, "apart")).otherwise(F.col("apart") + F.pmod(place, "joined"))
    last = F.when(is_apart, F.col("apart") + F.col("joined")).otherwise(F.col("apart")) - 1
    cells = parts.join(largest, "family").select("member", "part", "family", block.alias("block"),
                                                 F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
    return cells.select("member", "part", "family", F.least("block", "other").cast("int").alias("row"),
                        F.greatest("block", "other").cast("int").alias("column"))


def _components_of_sets(shingles: np.ndarray, cuts: np.ndarray, parts: np.ndarray, percent: int) -> np.ndarray:
    """Component numbers of the sets, linked where the similarity reaches ``percent``. Sets of equal
    ``parts`` are known to be joined."""
    sizes = np.diff(cuts)
    distinct, at = np.unique(shingles, return_inverse=True)
    component = np.unique(parts, return_inverse=True)[1]
    todo = np.ones(len(sizes), dtype=bool)
    present = np.zeros(len(distinct), dtype=np.int32)
    while len(sizes):
        # Members of the largest component need no comparison with each other.
        todo_now = todo & (component != np.bincount(component).argmax())
        if not todo_now.any():
            break
        i = int(todo_now.argmax())
        todo[i] = False
        own = at[cuts[i] : cuts[i + 1]]
        present[own] = 1
        shared = np.add.reduceat(present[at], cuts[:-1])
        present[own] = 0
        near = 100 * shared >= percent * (sizes + sizes[i] - shared)
        joined = np.isin(component, component[near])
        component[joined] = component[near].min()
    return component


def _verified_links(texts: DataFrame, cells: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Edges (a, b) that join the documents of each cell as their full sets of shingles do."""

    def verify(cell: pa.Table) -> pa.RecordBatch | None:
        ids, parts = cell.column("doc_id").to_numpy(), cell.column("part").to_numpy()
        texts = pa.concat_arrays([b.column("text") for b in unpacked(cell.select(["text"]).to_batches())])
        shingles, cuts = shingle_sets(texts, shingle)
        full = np.diff(cuts) > 0
        ids, cuts = ids[full], np.append(cuts[:-1][full], len(shingles))
        component = _components_of_sets(shingles, cuts, parts[full], percent)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, component, ids)
        linked = least[component] != ids
        return _edge_batch(np.stack([least[component][linked], ids[linked]], axis=1)) if linked.any() else None

    # The families grow with the corpus: they are joined by shuffle at every size, never broadcast.
    members = texts.join(cells.hint("merge"), texts["doc_id"] == cells["member"]).drop("member")
    return map_sorted_groups(members, ["family", "row", "column"], verify, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set of word shingles),
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` (it is that one).

    Two documents are linked when the shared part of their sets is at least ``percent`` per cent of
    the union. A-Z count as a-z. Documents with no word, or null text, are linked with nothing.
    Rows that share a ``doc_id`` each keep their own row and set size, and share the smallest
    component any of them reaches. A row without ``doc_id`` has no component and is kept. Other
    columns are ignored; an empty table gives an empty table.
    """
    summaries = stored(_summaries(docs, shingle), "near_duplicates")
    known = summaries.where("doc_id IS NOT NULL")
    classes = known.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"))
    families = connected_components(_family_links(classes))
    families = families.select(F.col("node").alias("member"), F.col("component").alias("family"))
    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    families = stored(families.join(sizes, "family"), "near_duplicates")

    texts = packed(docs.select("doc_id", "text"))
    links = stored(_verified_links(texts, _first_cells(families), shingle, percent), "near_duplicates")
    large = families.where("blocks > 1")
    if not large.isEmpty():
        links = links.union(_verified_links(texts, _remaining_cells(large, links), shingle, percent))
    # Documents with equal sets are linked through the class's smallest doc_id.
    copies = known.where("n_shingles > 0").select("doc_id", "digest").join(
        classes.select(F.col("doc_id").alias("least"), "digest"), "digest")
    same = copies.groupBy("doc_id").agg(F.min("least").alias("least"), F.max("least").alias("most"))
    bridges = same.where("least != most").select(F.col("least").alias("a"), F.col("most").alias("b"))
    joined = connected_components(links.union(bridges))
    reached = same.join(joined.withColumnRenamed("node", "least"), "least", "left").select(
        F.col("doc_id").alias("_doc"), F.coalesce("component", "least").alias("component_id"))
    out = summaries.join(reached, F.col("doc_id") == F.col("_doc"), "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
