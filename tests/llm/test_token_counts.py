"""Token counts against the tokenizers library."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from strata.llm import token_counts
from strata.llm.token_counts import BorderTransducer, TokenCounter, count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts(seed, n=4000):
    rng = random.Random(seed)
    bits = ["'", "'s", "'re", "'LL", "r", "e", "ll", "v", "the", "Ing", "tion", "S", "é", "É", "e", "́", "Σ", "İ", "ß", "1", "٣", "½", "!", "-", "...",
            " ", " ", "  ", "\n", "　", "\x1c", "中文", "한", "\U0001f600", "꟎", "Ᲊ", "<|startoftext|>", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"]
    return ["".join(rng.choice(bits) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_counts_match_the_library(monkeypatch):
    with open(PATH, encoding="utf-8") as f:
        source = f.read()
    library, counter = Tokenizer.from_str(source), TokenCounter(source)
    texts = made_up_texts(1) + ["", " ", "'", "x" * 50_000, "ab'c " * 20_000, "=" * 3000, "".join(random.Random(2).choices("abcdeinorst", k=5000))]
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts).tolist() == want
    monkeypatch.setattr(token_counts, "KNOWN_STATES", 50)  # start afresh again and again
    monkeypatch.setattr(token_counts, "KNOWN_PIECES", 50)
    assert [int(counter.count([t])[0]) for t in texts[-300:]] == want[-300:]


def test_chunk_maps_give_the_states_of_a_plain_walk():
    borders = BorderTransducer()
    for size in (0, 1, 63, 64, 65, 5000):
        classes = np.random.default_rng(size).integers(0, 7, size).astype(np.uint8)
        state, want = 0, []
        for c in classes:
            want.append(borders.table[state, c] >= 8)
            state = borders.table[state, c] & 7
        assert borders.begins(classes).tolist() == want


def test_documents_are_counted(spark):
    rows = [(i, t, 1) for i, t in enumerate(made_up_texts(3, 60))] + [(5, None, 1), (5, "again", 1), (None, "no id é", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(PATH)
    size = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    want = [(i, len((t or "").encode()), size(t), size(t) > 9) for i, t, _ in rows]
    assert sorted(map(tuple, count_tokens(docs, PATH, limit=9).collect()), key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), PATH).columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert count_tokens(docs.limit(0), PATH).count() == 0
