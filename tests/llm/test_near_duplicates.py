"""Near-duplicate components against a comparison of all pairs."""

import random
import re

from strata.llm import near_duplicates as module
from strata.llm.components import connected_components
from strata.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(nodes, pairs):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def expected(docs, size):
    sets = {d: shingles(t, size) for d, t in docs}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return components(sets, pairs), sets


def made_up(seed):
    """Invented documents: loose ones, chains of small changes, one crowd of near copies, copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    texts = [[word() for _ in range(rng.randrange(1, 80))] for _ in range(60)]
    for _ in range(5):
        text = [word() for _ in range(60)]
        for _ in range(12):
            text = list(text)
            text[rng.randrange(60)] = word()
            texts.append(text)
    crowd = [word() for _ in range(90)]
    for _ in range(150):
        copy = list(crowd)
        for _ in range(rng.randrange(7)):
            copy[rng.randrange(90)] = word()
        texts.append(copy)
    rng.shuffle(texts)
    docs = [(i * 2 + 5, rng.choice([" ", "\n", "  "]).join(t)) for i, t in enumerate(texts)]
    return docs + [(1000, None), (1001, ""), (1002, " \n"), (1003, "One"), (1004, "one"), (1005, docs[0][1].upper())]


def test_components_of_links(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)]
    edges += [(1000, i) for i in range(1001, 1100)] + [(7000, 7000)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(got.collect()) == components({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_matches_all_pairs(spark):
    for seed, size in ((1, 2), (2, 5)):
        docs = made_up(seed)
        got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), size).collect()
        labels, sets = expected(docs, size)
        assert {r.doc_id: r.component_id for r in got} == labels
        assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == labels[r.doc_id]) for r in got)


def test_large_families_match_all_pairs(spark, monkeypatch):
    """Blocks far smaller than the families of near copies, so that every comparison crosses blocks."""
    monkeypatch.setattr(module, "BLOCK", 5)
    docs = made_up(3)
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), 2).collect()
    assert {r.doc_id: r.component_id for r in got} == expected(docs, 2)[0]


def test_large_families_cost_as_much_as_they_hold(spark, monkeypatch):
    """Twice as many near copies of one made-up text: about twice as many texts are sent to be compared."""
    monkeypatch.setattr(module, "BLOCK", 16)
    sent, send = [], module.map_sorted_groups
    monkeypatch.setattr(module, "map_sorted_groups", lambda df, *rest: sent.append(df.count()) or send(df, *rest))
    rng, rows = random.Random(6), []
    for copies in (300, 600):
        docs = []
        for i in range(copies):
            words = [f"w{k}" for k in range(90)]
            for _ in range(2):
                words[rng.randrange(90)] = f"x{rng.randrange(10**6)}"
            docs.append((i, " ".join(words)))
        sent.clear()
        assert {r.component_id for r in near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"), 2).collect()} == {0}
        rows.append(sum(sent))
    assert rows[0] <= 4 * 300 and rows[1] <= 2.2 * rows[0]


def test_odd_rows(spark):
    rows = [(3, "a b c d e f", 1), (3, "a b c d e f", 1), (3, "x y z", 1), (2, "x y z", None), (None, "x y z", 2), (9, "long " * 50_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    got = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [
        (2, 2, True), (3, 2, False), (3, 2, False), (3, 2, False), (9, 9, True), (None, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
