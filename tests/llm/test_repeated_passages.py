"""Repeated passages against a plain loop over every window."""

import random
import re

from strata.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(docs, window):
    """Per doc_id: words kept, by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return out


def made_up(seed):
    """Invented documents that share passages at any offset, in other spacing, and copies."""
    rng = random.Random(seed)
    vocabulary = ["é" * k + c for k in range(3) for c in "abcdefghij"] + ["|", "#"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.choice([5, 6, 7, 15, 40]))] for _ in range(6)]
    docs = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(6)):
            words += [rng.choice(vocabulary) for _ in range(rng.randrange(12))] + rng.choice(passages)
        docs.append((i * 3, "".join(w + rng.choice([" ", " ", "\n", " \t ", "\r\n"]) for w in words)))
    docs += [(1000, None), (1001, ""), (1002, " \n "), (1003, docs[5][1]), (1004, "same " * 50), (1005, "x" * 100_000)]
    return docs


def test_matches_a_plain_loop(spark):
    for seed, window in ((1, 6), (2, 7), (3, 20)):
        docs = made_up(seed)
        rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: r for r in remove_repeated_passages(rows, window).collect()}
        for doc_id, kept in expected(docs, window).items():
            assert WORD.findall(got[doc_id].text or "") == kept
            assert got[doc_id].n_words - got[doc_id].n_removed == len(kept)
        assert got[1000].text is None and len(got) == len(docs)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "a", 7), (1, text, "a", 7), (None, text, None, None), (2, "before " + text, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string, n_words long")
    got = sorted(remove_repeated_passages(docs).collect(), key=str)
    assert [(r.doc_id, r.n_words, r.n_removed) for r in got] == [(1, 30, 0), (1, 30, 0), (2, 31, 30), (None, 30, 0)]
    assert got[2].text == "before " and got[2].shard == "b"
    assert remove_repeated_passages(docs.limit(0)).count() == 0
