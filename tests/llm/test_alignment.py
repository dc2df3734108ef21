"""Aligned vocabularies against a plain version over whole texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import sentencepiece
from tokenizers import Tokenizer

from strata.llm import alignment

COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def spans(ids, sizes):
    end, out = 0, []
    for i in ids:
        out.append((i, end, end := end + sizes(i)))
    return out


def plain(rows):
    a, b = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    a.encode_special_tokens = True
    shown = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    shown |= {chr(256 + n): c for n, c in enumerate(c for c in range(256) if chr(c) not in shown)}
    bytes_a = lambda i: bytes(shown[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found = []
    for doc, text in rows:
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        want = (" " + text).encode() if text else b""
        if b"".join(map(bytes_a, ids_a)) != want or b"".join(map(bytes_b, ids_b)) != want:
            ids_a = ids_b = []
        x, y = spans(ids_a, lambda i: len(bytes_a(i))), spans(ids_b, lambda i: len(bytes_b(i)))
        links = [(i, j) for i, s, e in x for j, t, f in y if s < f and t < e]
        ends = sorted({e for *_, e in x} & {e for *_, e in y})
        group = lambda tokens, s, e: ",".join(str(i) for i, _, f in tokens if s < f <= e)
        groups = ";".join(f"{group(x, s, e)}|{group(y, s, e)}" for s, e in zip([0, *ends], ends))
        found.append((doc, len(x), len(y), len(ends), links, sha256(groups.encode()).hexdigest() if groups else ""))
    counts = Counter(p for f in found for p in set(f[4]))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return sorted([(*f[:4], len(f[4]), f[5], sum(counts[p] == best[p[0]] for p in f[4]), sum(counts[p] for p in f[4])) for f in found], key=str)


def made_up_rows():
    rng = random.Random(11)
    bits = ["the", " ", " ", " ", "  ", "\n", "\t", "'s", "é", "𝔘", " ", "123", "!!", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "a" * 9,
            "中文", "ing", "tion", "\x1c", "\r\n", "Th", "re", "in", "on", "__", "é", ".", ","]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(30))) for _ in range(400)]
    texts += ["a▁b", " ▁", "zero\x00byte", " ", "  ", " a", "a ", "", None, "x" * 700, "ab " * 300, "same text", "same text"]
    return [*enumerate(texts), (3, "again"), (None, "no id")]


def test_alignment_matches_the_plain_version(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, slice int").repartition(5)
    want = plain(rows)
    got = alignment.align_vocabularies(docs, FIRST, SECOND)
    assert got.columns == COLUMNS and sorted(map(tuple, got.collect()), key=str) == want
    monkeypatch.setattr(alignment, "RUNS", 2)  # several steps of merging, several parts
    monkeypatch.setattr(alignment, "PART_BYTES", 1000)
    assert sorted(map(tuple, alignment.align_vocabularies(docs, FIRST, SECOND).collect()), key=str) == want


def test_texts_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, "▁")], "doc_id long, text string")
    got = alignment.align_vocabularies(docs, FIRST, SECOND).collect()
    assert sorted(map(tuple, got)) == [(i, 0, 0, 0, 0, "", 0, 0) for i in (1, 2, 2)]
    assert alignment.align_vocabularies(docs.limit(0), FIRST, SECOND).count() == 0
