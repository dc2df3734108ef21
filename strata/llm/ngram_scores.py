"""Score texts with an n-gram model held in Elias-Fano tries.

The model gives each token a probability from the two words before it. It adds up how often the token follows both,
follows the last one, and occurs at all, each with a weight, and divides by the same sum for the words before it:

    (PAIR * c(v w) + TRIPLE * c(u v w) + ALONE * p(w)) / (PAIR * c(v) + TRIPLE * c(u v) + ALONE)

Everything above the line is counted under w, everything below it under v. So a token visits one shard, which adds
its own numerator and the next token's denominator to its text. Each shard builds tries of the training n-grams it
holds: under each token the words before it, under each such pair the words before that, found through Elias-Fano
pointers, with quantised counts, in memory-mapped levels. Texts don't travel; one sum per text comes back.

A frequent token would fill its shard. Its visits are spread by the word before it, those of a frequent pair by the
word before that, and those of a frequent triple by where they come from. Frequent ones are counted beforehand, from
one number for each slice of texts, and every shard knows their counts.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strata.llm.groups import map_sorted_groups
from strata.llm.shards import binary_rows, run_starts, shard_count
from strata.llm.words import Words, mix, slices, words_of

PAIR, TRIPLE, ALONE = 1.0, 4.0, 100.0
CROWD = 8  # a shard's usual number of visits, divided by this, makes an n-gram frequent
LEVELS = (1 << 16) - 1  # values a quantised count can take
BLOCK = 1 << 18  # visits looked up at once
FOLDS, HELD_OUT = 7, 2

_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among the words' hashes
_LOW = np.uint64((1 << 32) - 1)


class EliasFano:
    """A monotone sequence: low bits as they are, high bits in unary with a count for each 64 of them."""

    def __init__(self, values: np.ndarray):
        universe = int(values[-1]) + 1 if len(values) else 1
        self.low_bits = np.uint64(max(0, (universe // max(1, len(values))).bit_length() - 1))
        self.mask = (np.uint64(1) << self.low_bits) - np.uint64(1)
        values = values.astype(np.uint64)
        self.low = (values & self.mask).astype(np.min_scalar_type(int(self.mask)))
        ones = (values >> self.low_bits).astype(np.int64) + np.arange(len(values))
        bits = np.zeros((int(ones[-1]) // 64 + 1 if len(ones) else 1) * 64, dtype=np.uint8)
        bits[ones] = 1
        self.high = np.packbits(bits, bitorder="little").reshape(-1, 8)
        self.before = np.append(0, np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)))

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        out = np.empty(len(index), dtype=np.int64)
        for at in range(0, len(index), 1 << 16):
            i = index[at : at + (1 << 16)]
            word = np.searchsorted(self.before, i, side="right") - 1
            ranks = np.cumsum(np.unpackbits(self.high[word], axis=1, bitorder="little"), axis=1, dtype=np.uint8)
            place = (ranks == (i - self.before[word] + 1)[:, None]).argmax(axis=1) + word * 64
            out[at : at + len(i)] = (place - i) << np.int64(self.low_bits) | self.low[i].astype(np.int64)
        return out


class NgramTrie:
    """Tokens 0, 1, ... and under each its sorted contexts with a quantised value. The contexts and values
    lie in a file that is mapped into memory and vanishes with the trie."""

    def __init__(self, tokens: np.ndarray, contexts: np.ndarray, values: np.ndarray, n_tokens: int):
        self.pointers = EliasFano(np.searchsorted(tokens, np.arange(n_tokens + 1)))
        self.least = float(values.min()) if len(values) else 0.0
        self.step = max((float(values.max()) - self.least) / LEVELS, 1e-12) if len(values) else 1.0
        self.file = tempfile.TemporaryFile()
        self.size = len(contexts)
        if self.size:
            contexts.astype(np.uint32).tofile(self.file)
            np.rint((values - self.least) / self.step).astype(np.uint16).tofile(self.file)
            self.file.flush()
            self.contexts = np.memmap(self.file, np.uint32, "r", 0, self.size)
            self.values = np.memmap(self.file, np.uint16, "r", 4 * self.size, self.size)

    def place(self, tokens: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each n-gram is there, and its place: a successor search among the token's contexts."""
        if not self.size:
            return np.zeros(len(tokens), dtype=bool), np.zeros(len(tokens), dtype=np.int64)
        distinct, at = np.unique(tokens, return_inverse=True)
        low, end = self.pointers[distinct][at], self.pointers[distinct + 1][at]
        high = end.copy()
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            less = self.contexts[middle] < contexts[open_]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
            open_ = open_[low[open_] < high[open_]]
        place = np.minimum(low, self.size - 1)
        return (low < end) & (self.contexts[place] == contexts), place

    def find(self, tokens: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each n-gram is there, and its value."""
        found, place = self.place(tokens, contexts)
        return found, self.values[place] * self.step + self.least if self.size else np.zeros(len(tokens))


class NgramCounts:
    """Training counts of pairs, under each token, and of triples, under each pair."""

    def __init__(self, token: np.ndarray, contexts: np.ndarray, n_tokens: int):
        order = np.lexsort((contexts, token))
        token, contexts = token[order], contexts[order]
        del order
        triples = run_starts(token, contexts)
        times = np.diff(np.append(triples, len(token)))
        token, contexts = token[triples], contexts[triples]
        last = contexts >> np.uint64(32)
        pairs = run_starts(token, last)
        sizes = np.diff(np.append(pairs, len(token)))
        totals = np.diff(np.append(0, np.cumsum(times))[np.append(pairs, len(times))])
        self.pairs = NgramTrie(token[pairs], last[pairs], np.log10(totals), n_tokens)
        self.triples = NgramTrie(np.repeat(np.arange(len(pairs)), sizes), contexts & _LOW, np.log10(times), len(pairs))

    def find(self, token: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each token follows the word before it, and how often the two words before it."""
        out = np.zeros((2, len(token)))
        found, place = self.pairs.place(token, contexts >> np.uint64(32))
        at = np.flatnonzero(found)
        if len(at):
            out[0, at] = np.rint(10 ** (self.pairs.values[place[at]] * self.pairs.step + self.pairs.least))
            found, value = self.triples.find(place[at], contexts[at] & _LOW)
            out[1, at[found]] = np.rint(10 ** value[found])
        return out[0], out[1]


def held_out(ids: pa.Array) -> np.ndarray:
    """Whether a document is kept out of training: by the CRC-32 of its id as text, null as empty text."""
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % FOLDS == HELD_OUT for i in ids.to_pylist()], dtype=bool)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and an end: hash, the two words before (half a hash each, the last one in the upper half, 0
    before the start), and number of the text."""
    places = np.arange(len(words.hashes)) + words.text_of()
    starts = words.first[:-1] + np.arange(len(words.first) - 1)
    hashes = np.full(len(words.hashes) + len(starts), _END)
    hashes[places] = words.hashes
    last, second = np.zeros_like(hashes), np.zeros_like(hashes)
    last[places + 1] = words.hashes >> np.uint64(32)
    second[1:] = last[:-1]
    second[starts] = 0
    return hashes, last << np.uint64(32) | second, np.repeat(np.arange(len(starts)), words.counts + 1)


def _keys(hashes: np.ndarray, contexts: np.ndarray, words: int) -> np.ndarray:
    """One hash for each token with the last ``words`` words before it."""
    return hashes if not words else mix(hashes ^ mix(contexts >> np.uint64(32) if words == 1 else ~contexts))


@dataclass
class Frequent:
    """Frequent n-grams of one length: sorted keys, and how often each is in training."""

    keys: np.ndarray
    counts: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``keys`` that hold a frequent one, and its count."""
        if not len(self.keys):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = np.flatnonzero(self.keys[at] == keys)
        return found, self.counts[at[found]]


def spread(hashes: np.ndarray, contexts: np.ndarray, frequent: list[Frequent], source: int) -> np.ndarray:
    """A hash for each token that picks its shard; ``source`` is the number of its slice."""
    out, at = hashes.copy(), np.arange(len(hashes))
    for words, known in enumerate(frequent):
        at = at[known.find(_keys(hashes[at], contexts[at], words))[0]]
        out[at] = _keys(hashes[at], contexts[at], words + 1) if words < 2 else mix(np.uint64(source) + at.astype(np.uint64))
    return out


@dataclass
class Vocabulary:
    """What is known before n-grams are counted in tries."""

    tokens: int  # in training, as are the next two
    texts: int
    distinct: int
    unseen: float  # see unseen_share
    each: float
    frequent: list[Frequent]  # tokens, pairs and triples


def _count(docs: DataFrame, shards: int, frequent: list[Frequent]) -> list[Row]:
    """Count the n-grams that are one word longer than those in ``frequent`` and end in one of them. Each slice of
    texts sends a distinct one once. A row per shard: sums, and its most common n-grams."""
    words = len(frequent)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, contexts, texts = _tokens(words_of(batch.column("text"), lower=True))
            for n, known in enumerate(frequent):
                at, _ = known.find(_keys(hashes, contexts, n))
                hashes, contexts, texts = hashes[at], contexts[at], texts[at]
            distinct, at, times = np.unique(_keys(hashes, contexts, words), return_inverse=True, return_counts=True)
            if not len(distinct):
                continue
            trained = np.bincount(at[~held_out(batch.column("doc_id"))[texts]], minlength=len(distinct))
            shard = (distinct % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            cuts = np.append(run_starts(shard[order]), len(shard))
            yield pa.RecordBatch.from_arrays([
                pa.array(shard[order][cuts[:-1]]), *(binary_rows(x[order], cuts) for x in (distinct, trained.astype(np.uint32), times.astype(np.uint32))),
            ], names=["shard", "keys", "trained", "times"])

    def count(shard: pa.Table) -> pa.Table:
        keys, trained, times = (np.concatenate([np.frombuffer(v.as_buffer(), dtype=kind) for v in shard.column(name)])
                                for name, kind in (("keys", np.uint64), ("trained", np.uint32), ("times", np.uint32)))
        distinct, at = np.unique(keys, return_inverse=True)
        counts, times = (np.bincount(at, x).astype(np.int64) for x in (trained, times))
        top = np.argsort(-times)[: 4 * CROWD]
        sums = (times.sum(), counts.sum(), counts[distinct == _END].sum(), *(np.count_nonzero(x) for x in (counts, counts == 0, counts == 1, counts == 2)))
        return pa.table({**{name: [int(n)] for name, n in zip(names, sums)},
                         **{name: pa.array([x[top]], pa.list_(pa.int64())) for name, x in zip(tops, (distinct.view(np.int64), counts, times))}})

    names = ("all", "tokens", "texts", "distinct", "new", "once", "twice")
    tops = ("top_keys", "top_trained", "top_times")
    sent = docs.mapInArrow(send, "shard long, keys binary, trained binary, times binary")
    return sent.groupBy("shard").applyInArrow(count, ", ".join([*(f"`{n}` long" for n in names), *(f"{n} array<long>" for n in tops)])).collect()


def vocabulary_of(docs: DataFrame, shards: int) -> Vocabulary:
    """Count all tokens, then the pairs that end in a frequent one, then the triples that end in a frequent pair."""
    frequent: list[Frequent] = []
    rows = _count(docs, shards, frequent)
    total = lambda name: sum(row[name] for row in rows)
    sums = total("tokens"), total("texts"), total("distinct"), *unseen_share(*map(total, ("tokens", "once", "twice", "new")))
    least = total("all") / shards / CROWD
    while len(frequent) < 3:
        top = sorted((key % (1 << 64), trained) for row in rows
                     for key, trained, times in zip(row["top_keys"], row["top_trained"], row["top_times"]) if times > least)
        frequent.append(Frequent(np.array([k for k, _ in top], dtype=np.uint64), np.array([n for _, n in top], dtype=np.int64)))
        rows = _count(docs, shards, frequent) if top and len(frequent) < 3 else []
    return Vocabulary(*sums, frequent)


def unseen_share(tokens: int, once: int, twice: int, new: int) -> tuple[float, float]:
    """Probability of all tokens not seen in training together, and of each. ``once`` and ``twice`` count the
    distinct training tokens seen that often, ``new`` the distinct tokens that only other texts have.

    Chao's estimate says how many more distinct tokens there are. It is a lower bound, so at least the ``new`` ones
    share the probability, and at least ``once``: no unseen token is likelier than one seen once."""
    together = min(max(once, 1) / max(tokens, 2), 0.5)
    return together, together / max(once * (once - 1) / (2 * (twice + 1)), new, once, 1)


def score_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities of the whole text.

    Tokens are words, A-Z as a-z, and one end per text. Documents of one fold in seven are kept out of training.
    ``base_score`` adds one to each token's training count. ``score`` mixes how often a token
    follows the two words before it, the last of them, and any. Tokens not seen in training get the share of tokens seen once, in equal parts: see
    ``unseen_share``. A null or empty text is one end. Repeated rows count each, and a null ``doc_id`` is treated as an empty one. Other
    columns are ignored; an empty table gives an empty table.
    """
    docs = docs.select("doc_id", "text")
    shards = shard_count(docs)
    vocabulary = vocabulary_of(docs, shards)
    train_tokens = vocabulary.tokens

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for k, batch in enumerate(slices(batches)):
            words = words_of(batch.column("text"), lower=True)
            hashes, contexts, texts = _tokens(words)
            shard = (spread(hashes, contexts, vocabulary.frequent, task + k) % np.uint64(shards)).astype(np.int64)
            order = np.lexsort((contexts, hashes, shard))
            shard, hashes = shard[order], hashes[order]
            heads = run_starts(shard, hashes)
            cuts = np.append(run_starts(shard), len(shard))
            runs = np.diff(np.append(heads, len(hashes))).astype(np.uint32)
            head_cuts = np.searchsorted(heads, cuts)
            numbers = texts[order].astype(np.uint16 if len(words.first) <= 1 << 16 else np.uint32)
            rows = len(cuts) - 1
            held = np.tile(held_out(batch.column("doc_id")), rows)
            # The first shard's row also carries what the texts are.
            ids = [batch.column("doc_id").to_pylist()] + [None] * (rows - 1)
            sizes = [(words.counts + 1).tolist()] + [None] * (rows - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(shard[cuts[:-1]]), pa.array(np.full(rows, task + k)), binary_rows(hashes[heads], head_cuts),
                binary_rows(runs, head_cuts), binary_rows(contexts[order], cuts), binary_rows(numbers, cuts),
                binary_rows(held, np.arange(rows + 1) * batch.num_rows), pa.array(ids, pa.list_(pa.int64())), pa.array(sizes, pa.list_(pa.int64())),
            ], names=["shard", "slice", "tokens", "runs", "contexts", "texts", "held", "ids", "sizes"])

    def score(shard: pa.Table) -> pa.Table:
        column = lambda name, kind: [np.frombuffer(v.as_buffer(), dtype=kind) for v in shard.column(name)]
        runs, contexts, held = column("runs", np.uint32), column("contexts", np.uint64), column("held", bool)
        texts = [t.view(np.uint16 if len(t) == 2 * len(c) else np.uint32) for t, c in zip(column("texts", np.uint8), contexts)]
        distinct, at = np.unique(np.concatenate(column("tokens", np.uint64)), return_inverse=True)
        token = np.repeat(at.astype(np.int32), np.concatenate(runs))
        training = ~np.concatenate([h[t] for h, t in zip(held, texts)])
        contexts = np.concatenate(contexts)
        counts = np.bincount(token[training], minlength=len(distinct))
        ngrams = NgramCounts(token[training], contexts[training], len(distinct))
        frequent, times = vocabulary.frequent[0].find(distinct)
        counts[frequent] = times
        spread_out = np.isin(np.arange(len(distinct)), frequent)
        alone = np.where(counts > 0, counts / max(train_tokens, 1) * (1 - vocabulary.unseen), vocabulary.each)
        value = np.empty(len(token), dtype=np.float32)
        for begin in range(0, len(token), BLOCK):
            t, c = token[begin : begin + BLOCK], contexts[begin : begin + BLOCK]
            pairs, triples = ngrams.find(t, c)
            at = np.flatnonzero(spread_out[t])
            for words, n in ((1, pairs), (2, triples)):  # of a frequent n-gram only a part is here
                found, times = vocabulary.frequent[words].find(_keys(distinct[t[at]], c[at], words))
                at = at[found]
                n[at] = times
            below = np.where(distinct[t] == _END, 1.0, PAIR * counts[t] + TRIPLE * pairs + ALONE)
            value[begin : begin + BLOCK] = np.log10((PAIR * pairs + TRIPLE * triples + ALONE * alone[t]) / below)
        base, known = np.log10(counts + 1.0), counts > 0
        cuts, out = np.append(0, np.cumsum([len(t) for t in texts])), {"base": [], "known": [], "model": []}
        for i, (text, h) in enumerate(zip(texts, held)):
            part = slice(cuts[i], cuts[i + 1])
            for name, v, kind in (("base", base[token[part]], np.float64), ("known", known[token[part]], np.uint32), ("model", value[part], np.float32)):
                out[name].append(np.bincount(text, v, len(h)).astype(kind).tobytes())
        return pa.table({"slice": shard.column("slice"), "ids": shard.column("ids"), "sizes": shard.column("sizes"), **out})

    sums = "slice long, ids array<long>, sizes array<long>, base binary, known binary, model binary"
    visits = docs.mapInArrow(send, "shard long, slice long, tokens binary, runs binary, contexts binary, texts binary, "
                                   "held binary, ids array<long>, sizes array<long>")
    scored = visits.groupBy("shard").applyInArrow(score, sums)
    scale = np.log10(train_tokens + vocabulary.distinct + 1.0)
    start = np.log10((PAIR + TRIPLE) * vocabulary.texts + ALONE)

    def add(slice_: pa.Table) -> pa.RecordBatch:
        total = lambda name, kind: np.sum([np.frombuffer(v.as_buffer(), dtype=kind) for v in slice_.column(name)], axis=0, dtype=np.float64)
        at = next(i for i, v in enumerate(slice_.column("ids")) if v.is_valid)
        ids, sizes = slice_.column("ids")[at].values, slice_.column("sizes")[at].values.to_numpy()
        known = total("known", np.uint32)
        model = total("model", np.float32) - start
        return pa.RecordBatch.from_arrays([
            ids, pa.array(held_out(ids)), pa.array(sizes), pa.array(known.astype(np.int64)),
            pa.array(np.full(len(ids), train_tokens)), pa.array(total("base", np.float64) - sizes * scale), pa.array(model),
        ], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return map_sorted_groups(scored, ["slice"], add,
                             "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
