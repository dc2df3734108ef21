"""The n-gram model: exact counts, a proper distribution, and held-out accuracy."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from strata.llm.ngram_scores import ALONE, PAIR, TRIPLE, EliasFano, NgramTrie, _tokens, score_documents, spread, vocabulary_of
from strata.llm.words import words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_elias_fano_and_trie():
    rng = np.random.default_rng(1)
    for top in (1, 5, 1000, 10**9):
        values = np.sort(rng.integers(0, top, 3000))
        assert (EliasFano(values)[np.arange(3000)] == values).all()
    keys = np.unique(rng.integers(0, 50 * 65536, 4000))
    values = rng.normal(size=len(keys))
    trie = NgramTrie(keys // 65536, keys % 65536, values, 60)
    ask = np.concatenate([keys, rng.integers(0, 60 * 65536, 4000)])
    found, got = trie.find(ask // 65536, ask % 65536)
    assert (found == np.isin(ask, keys)).all()
    assert np.abs(got[: len(keys)] - values).max() < 1e-3


def made_up(seed, n):
    """Invented texts in two languages; a word's ending tells the language."""
    rng = random.Random(seed)
    words = [[f"{rng.choice('abcdefgh')}{i}{end}" for i in range(400)] for end in ("en", "ão")]
    return [(i, " ".join(rng.choice(words[i % 2][: rng.choice([5, 50, 400])]) for _ in range(rng.randrange(90)))) for i in range(n)]


def test_scores(spark):
    docs = made_up(1, 600) + [(900, None), (901, ""), (902, "UNSEEN x"), (902, "UNSEEN x"), (None, "a b"), (903, "w " * 70_000)]
    got = score_documents(spark.createDataFrame([d + (1,) for d in docs], "doc_id long, text string, score int").repartition(3)).collect()
    assert len(got) == len(docs)
    tokens = [(i, [w.lower() if w.isascii() else w for w in WORD.findall(t or "")] + [None]) for i, t in docs]
    out = {i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2 for i, _ in docs}
    counts = Counter(w for i, ws in tokens if not out[i] for w in ws)
    total, size = sum(counts.values()), len(counts)
    rows = {r.doc_id: r for r in got}
    for i, ws in tokens:
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out[i], len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_probabilities_sum_to_one_at_most(spark):
    """One-word texts, so that each score is the word's probability times that of an end."""
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    train, out = [i for i in range(3000) if not held(i)], [i for i in range(3000) if held(i)]
    words = ["common"] * 300 + [f"w{i // 2}" for i in range(200)] + [f"rare{i}" for i in range(100)]
    docs = list(zip(train, words)) + list(zip(out, ["common", *(f"zq{i}" for i in range(200))]))
    docs.append((out[201], ""))  # an end alone
    got = {text: r.score for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect() for text in [dict(docs)[r.doc_id]]}
    assert got["zq1"] < got["rare1"] < got["common"]
    assert sum(10 ** score for score in got.values()) <= 1 + 1e-3


def test_each_word_before_counts(spark):
    """Words of the same first and last letters, and the word before the last, lead to different probabilities."""
    lines = ["bone left", "bane right", "up then in", "down then out"]
    other = ["bone right", "bane left", "up then out", "down then in"]
    docs = list(enumerate(lines * 60 + other * 3))
    got = {docs[r.doc_id][1]: r.score for r in score_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert all(got[a] > got[b] + 0.1 for a, b in zip(lines, other))


def test_frequent_ngrams_are_spread(spark):
    """A token, a pair and a triple that fill the corpus go to many shards, and every text gets the exact counts."""
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice(["the", "of the", "all of the", f"w{rng.randrange(300)} the", "a a a a"]) for _ in range(20))) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    vocabulary = vocabulary_of(frame, 8)
    hashes, contexts, _ = _tokens(words_of(pa.array([t for _, t in docs])))
    shard = spread(hashes, contexts, vocabulary.frequent, 1) % np.uint64(8)
    assert np.bincount(shard.astype(int), minlength=8).max() < 2 * len(hashes) / 8
    counts, padded = Counter(), {i: [0, 0, *t.split(), None] for i, t in docs}
    trained = [ws for i, ws in padded.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    for ws in trained:
        counts.update(tuple(ws[k - n : k + 1]) for k in range(2, len(ws)) for n in range(3))
    counts[0,] = counts[0, 0] = len(trained)
    for r in score_documents(frame).collect():
        ws, expected = padded[r.doc_id], 0
        for u, v, w in zip(ws, ws[1:], ws[2:]):
            single = counts[w,] / vocabulary.tokens * (1 - vocabulary.unseen) if counts[w,] else vocabulary.each
            expected += math.log10((PAIR * counts[v, w] + TRIPLE * counts[u, v, w] + ALONE * single) / (PAIR * counts[v,] + TRIPLE * counts[u, v] + ALONE))
        assert math.isclose(r.score, expected, rel_tol=1e-4)
