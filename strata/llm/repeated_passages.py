"""Remove passages that occur earlier in the corpus: fixed-block anchors.

Every document is cut into non-overlapping reference blocks of half a window. Each rolling run of
that many words probes the blocks by hash, in shards. A repeated window always holds a whole
reference block of the other copy, so only windows around a hit can be repeats. Those hits are
extended to whole windows, which are compared by 64-bit hash; every window but the earliest with
its words goes, and overlapping windows join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.shards import SCHEMA, Positions, by_document, from_shard, shard_count
from strata.llm.texts import packed, unpacked
from strata.llm.words import slices, text_buffers, words_of

WINDOW = 20


def _groups(hashes: np.ndarray, *then: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, and where each group begins in it."""
    order = np.lexsort((*then[::-1], hashes)) if then else np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    begins = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(order) else order
    return order, begins


def _later(at: Positions, order: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The windows that do not start where the first of their group does."""
    first = np.repeat(order[begins], np.diff(np.append(begins, len(order))))
    return np.sort(order[(at.docs[order] != at.docs[first]) | (at.starts[order] != at.starts[first])])


def _first_shard() -> int:
    """Where a task starts to deal what is decided, so that many small tasks don't all begin at one shard."""
    return TaskContext.get().partitionId()


def _block_hits(docs: DataFrame, block: int) -> DataFrame:
    """Per document, the rolling runs of ``block`` words that match a reference block
    elsewhere. A run that occurs twice within one slice is a hit at once, and one of its copies
    stands for all in the shard, so a common passage sends one entry for each slice."""
    shards = shard_count(docs)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(slices(batches), _first_shard()):
            words = words_of(batch.column("text"))
            at, hashes = words.windows(block)
            if not len(at):
                continue
            text = words.text_of()[at]
            start = at - words.first[text]
            all_ = Positions(hashes, batch.column("doc_id").to_numpy()[text], start)
            order, begins = _groups(hashes, start % block != 0)  # a reference block comes first
            sizes = np.diff(np.append(begins, len(order)))
            yield all_.take(np.sort(order[begins])).to_shards(shards, np.uint32)
            again = np.sort(order[np.repeat(sizes > 1, sizes)])
            if len(again):
                yield all_.take(again).to_one(k % shards)

    def match(table: pa.Table) -> pa.Table:
        sent, known = from_shard(table, np.uint32)
        order, begins = _groups(sent.hashes)
        if len(begins):
            sizes = np.diff(np.append(begins, len(order)))
            anchored = np.add.reduceat((sent.starts[order] % block == 0).astype(np.int64), begins) > 0
            sent = sent.take(order[np.repeat((sizes > 1) & anchored, sizes)])
        return sent.and_(known).to_documents(shards)

    rows = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(probe, SCHEMA)
    return by_document(rows.groupBy("shard").applyInArrow(match, SCHEMA))


def _later_windows(texts: DataFrame, hits: DataFrame, window: int, block: int) -> DataFrame:
    """Per document, the windows around hits whose words also start earlier."""
    shards = shard_count(texts)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = (b.filter(b.column("found").is_valid()) for b in batches)
        for k, batch in enumerate(slices(unpacked(near)), _first_shard()):
            words = words_of(batch.column("text"))
            hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for first, found in zip(words.first, batch.column("found")):
                hit[first + np.frombuffer(found.as_buffer(), dtype=np.uint32)] = 1
            before = np.append(0, np.cumsum(hit))
            at, hashes = words.windows(window)
            around = before[at + window - block + 1] > before[at]
            at, hashes = at[around], hashes[around]
            if not len(at):
                continue
            text = words.text_of()[at]
            all_ = Positions(hashes, batch.column("doc_id").to_numpy()[text], at - words.first[text])
            order, begins = _groups(hashes, all_.docs, all_.starts)
            yield all_.take(order[begins][np.argsort(all_.docs[order[begins]], kind="stable")]).to_shards(shards)
            later = _later(all_, order, begins)
            if len(later):
                yield all_.take(later).to_one(k % shards)

    def settle(table: pa.Table) -> pa.Table:
        sent, known = from_shard(table)
        order, begins = _groups(sent.hashes, sent.docs, sent.starts)
        sent = sent.take(_later(sent, order, begins))
        return sent.and_(known).to_documents(shards)

    # An outer join, so that this shuffle of the texts is the one that the final join reuses.
    near = texts.join(hits.withColumnRenamed("doc_id", "_near_doc"), F.col("doc_id") == F.col("_near_doc"), "left")
    return by_document(near.mapInArrow(extend, SCHEMA).groupBy("shard").applyInArrow(settle, SCHEMA))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with every word removed that lies in a run of ``window`` words which also starts
    earlier: in a document with a smaller ``doc_id``, or earlier in the same one.

    Repeats are judged on the input, so a passage stays where it first occurs. The white space after
    a removed word goes with it. Adds ``n_words`` (before) and ``n_removed``; columns of these names
    are replaced. A null text stays null and counts 0 words. A row without ``doc_id`` is returned
    unchanged and is not compared. Rows that share a ``doc_id`` count as one document: the same words
    at the same place in them are no repeat of each other, and what is removed at a place in one is
    removed at that place in all. An empty table gives an empty table.
    """
    block = (window + 1) // 2
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = docs.select(*names)
    texts = packed(docs)
    later = _later_windows(texts, _block_hits(docs, block), window, block)
    later = later.select(F.col("doc_id").alias("_later_doc"), F.col("found").alias("_later"))
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(unpacked(batches)):
            texts = batch.column("text")
            words = words_of(texts)
            cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            for first, end, later in zip(words.first, words.first[1:], batch.column("_later")):
                if later.is_valid:
                    at = first + np.frombuffer(later.as_buffer(), dtype=np.uint32).astype(np.int64)
                    np.add.at(cover, at[at < end], 1)
                    np.add.at(cover, np.minimum(at[at < end] + window, end), -1)
            gone = np.cumsum(cover)[:-1] > 0
            removed = np.append(0, np.cumsum(gone))
            removed = removed[words.first[1:]] - removed[words.first[:-1]]
            if gone.any():
                data, offsets = text_buffers(texts)
                ends = np.append(words.start[1:], len(data))
                ends = np.minimum(ends, offsets[1:][words.text_of()])
                drop = np.zeros(len(data) + 1, dtype=np.int8)
                np.add.at(drop, words.start[gone], 1)
                np.add.at(drop, ends[gone], -1)
                keep = np.cumsum(drop[:-1], dtype=np.int8) == 0
                kept = np.append(0, np.cumsum(keep))[offsets]
                data = pa.py_buffer(data[keep])
                fresh = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(kept), data])
                texts = pc.if_else(texts.is_valid(), fresh.cast(pa.string()), None)
            columns = [texts if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), pa.array(removed)], names=schema.names)

    joined = texts.join(later, texts["doc_id"] == later["_later_doc"], "left").drop("_later_doc")
    return joined.mapInArrow(cut, schema)
