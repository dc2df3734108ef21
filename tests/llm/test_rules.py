"""URL rules, quality rules and line runs against plain Python."""

import random
import re
from collections import Counter

from strata.llm.line_repeats import remove_repeated_lines
from strata.llm.quality_rules import HOST_LIMIT, host_failure_rates, judge_documents, measure_rules
from strata.llm.url_filter import filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def test_url_rules_and_links(spark):
    # Made-up pages: some only reach a decision through a canonical link or a redirect.
    canonical = '<head><LINK href="https://a.example.net/en/1" rel="canonical"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url=//x.net/q">'
    pages = [
        (1, "http://A.Example.NET/en/1?x#y", None, "example.net/en/", "allow"),
        (2, "http://a.example.net/de/1", "", "net/", "block"),
        (3, "https://other.io/p", canonical, None, "allow"),
        (4, "https://other.io/q", refresh, None, "block"),
        (5, "https://other.io/q/#top", None, None, "block"),
        (6, "https://www.example.com/de/z", canonical, "example.com/de/", "block"),
        (7, "https://notnet/de", None, None, "allow"),
        (8, None, refresh, None, "allow"), (9, "mailto:x@y.net", None, None, "allow"), (10, "", None, None, "allow"),
        (11, "http://b.net", None, None, "allow"), (12, "http://e.org/fr/", "x" * 100_000, "org/fr/", "allow"),
        (12, "http://e.org/fr/", None, "org/fr/", "allow"),
    ]
    docs = spark.createDataFrame([p[:3] + (0,) for p in pages], "page_id long, url string, html string, verdict int")
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = filter_urls(docs, rules).collect()
    assert Counter((r.page_id, r.rule, r.verdict) for r in got) == Counter((p[0], p[3], p[4]) for p in pages)
    assert {(r.host, r.path) for r in got if r.page_id in (1, 8, 9)} == {("a.example.net", "/en/1"), ("", "")}
    assert filter_urls(docs.limit(0), rules).count() == 0


def measures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), failed)


def test_quality_measures_and_hosts(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["né", "a", "b|c", "#", "d\x0be", "𝔘", "long", "x"]) + str(rng.randrange(30))
    docs = [(i, " ".join(word() for _ in range(rng.randrange(15, 90))), f"host{i % 5}") for i in range(100)]
    docs += [(200, None, None), (201, "", "host1"), (202, "a\nb\na\n\n \n", "host1"), (203, "one two " * 3000, "host2")]
    phrase = " ".join(word() for _ in range(11))
    docs += [(300 + i, phrase + " " + " ".join(word() for _ in range(i)) + "\n" + phrase, f"host{i % 5}") for i in range(60)]
    docs += [(400 + i, "too short", "junk") for i in range(60)] + [(500, docs[0][1] + " and some more" * 3, "junk")] * 2
    frame = spark.createDataFrame([d + (True,) for d in docs], "doc_id long, text string, source string, kept boolean")
    got = judge_documents(measure_rules(frame)).collect()
    assert len(got) == len(docs)
    texts = {d[0]: d[1] for d in docs}
    for r in got:
        expected = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        assert r.kept == (not r.base_failed and r.source != "junk")
    assert judge_documents(measure_rules(frame.limit(0))).count() == 0 and 0 < HOST_LIMIT < 1


def test_host_rates_follow_the_prior(spark):
    """Made-up hosts of two or three documents whose true rates follow a beta distribution (2, 3): the
    shrunk rates are those that this distribution gives."""
    rng = random.Random(8)
    rows = []
    for host in range(20_000):
        rate = rng.betavariate(2, 3)
        rows += [(f"h{host}", rng.random() < rate) for _ in range(2 + host % 2)]
    hosts = host_failure_rates(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()
    assert len(hosts) == 20_000
    assert all(abs(h.failure_rate - (h.failures + 2) / (h.documents + 5)) < 0.02 for h in hosts)
    alone = spark.createDataFrame([(f"h{i}", i < 5) for i in range(20)], "source string, base_failed boolean")
    assert {round(h.failure_rate, 6) for h in host_failure_rates(alone).collect()} == {0.25}


def test_line_runs(spark):
    rng = random.Random(5)
    for run in (1, 2, 3):
        block = [[f"line {rng.randrange(40)}" for _ in range(6)] for _ in range(5)]
        docs = []
        for i in range(80):
            lines = [x for _ in range(3) for x in [f"own {rng.randrange(900)}", rng.choice(["", " "])] + rng.choice(block)[rng.randrange(3):]]
            docs.append((i, rng.choice(["\n", "\n  ", "\r\n"]).join(lines)))
        docs += [(100, None), (101, ""), (102, "\n\n")]
        seen, expected = set(), {}
        for i, text in docs:
            lines = (text or "").split("\n")
            real = [k for k, x in enumerate(lines) if WORD.search(x)]
            gone = set()
            for a in range(len(real) - run + 1):
                key = tuple(lines[k].strip(" \t\n\v\f\r") for k in real[a : a + run])
                if key in seen:
                    gone.update(real[a : a + run])
                seen.add(key)
            expected[i] = None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone)
        got = remove_repeated_lines(spark.createDataFrame([d + (1,) for d in docs], "doc_id long, text string, places int"), run).collect()
        assert {r.doc_id: r.text for r in got} == expected
    rows = spark.createDataFrame([(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (2, "a\nb\nd")], "doc_id long, text string")
    assert Counter(r.text for r in remove_repeated_lines(rows).collect()) == {"a\nb\nc": 3, "d": 1}
    assert remove_repeated_lines(rows.limit(0)).count() == 0


def test_single_repeated_lines(spark):
    """A line of several words goes without a neighbour, also from a text of one line; shorter lines stay."""
    notice = "All rights reserved."
    docs = [(1, f"one\n{notice}\n}}"), (2, notice), (3, f"two\n  {notice}\n\nthree\n}}\nNot now."), (4, f"Not now.\nfour\n{notice}\n{notice}")]
    got = remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed_lines) for r in got} == {
        1: (docs[0][1], 0), 2: ("", 1), 3: ("two\n\nthree\n}\nNot now.", 1), 4: ("Not now.\nfour", 2)}
