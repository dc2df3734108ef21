"""Byte-pair encoding by longest matches, and decoding by an offset table.

One Aho-Corasick pass finds every token that occurs in a piece of text. The encoder takes the longest
at each place and steps back to a shorter one where two neighbours don't fit. They fit if merging by
rank would leave the border between them alone; that is looked up in a table of pairs, filled as
pairs are met. The only chain of fitting tokens is what merging by rank gives.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from strata.llm.tokens import PATTERN, Encoder, vocabulary
from strata.llm.words import slices


KNOWN_PAIRS = 500_000  # pairs the table holds before it starts afresh


class PairTable:
    """Whether two tokens can stand side by side."""

    def __init__(self, merges: dict[tuple[int, int], int]):
        self.merges = merges
        self.parts = {made: pair for pair, made in merges.items()}
        self.known: dict[int, bool] = {}

    def fits(self, left: int, right: int) -> bool:
        pair = left << 32 | right
        fits = self.known.get(pair)
        if fits is None:
            if len(self.known) >= KNOWN_PAIRS:
                self.known.clear()
            fits = self.known[pair] = self._fits(left, right)
        return fits

    def _fits(self, left: int, right: int) -> bool:
        """Undo the merges beside the border, latest first, and look for one across it that would have
        come earlier. Ids grow with rank, and of equal merges the one further left comes first."""
        before = len(self.merges) + 512
        while True:
            if self.merges.get((left, right), before) < before:
                return False
            if left > right:
                if left not in self.parts:
                    return True
                before, left = left, self.parts[left][1]
            else:
                if right not in self.parts:
                    return True
                before, right = right + 1, self.parts[right][0]


class BacktrackingEncoder:
    def __init__(self, source: str):
        tokens, special = vocabulary(source)
        spec = json.loads(source)["model"]
        ids = spec["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["merges"])
        # Ranks as ids: bytes come first and merges in order, whatever the file numbers them.
        merges = {(ids[a], ids[b]): ids[a + b] for a, b in pairs}
        self.pairs = PairTable(merges)
        self.matcher = ahocorasick.Automaton()
        for i, token in enumerate(tokens):
            if i not in special.values():
                self.matcher.add_word(token.decode("latin-1"), (i, len(token)))
        self.matcher.make_automaton()
        self.split = regex.compile(PATTERN).findall

    def encode_word(self, word: str) -> list[int]:
        """Ids of one piece that merging never crosses."""
        data = word.encode().decode("latin-1")
        matches: list[list[tuple[int, int]]] = [[] for _ in data]
        for last, match in self.matcher.iter(data):
            matches[last + 1 - match[1]].append(match)  # shorter ones come first
        fits, size = self.pairs.fits, len(data)
        chain: list[tuple[int, int]] = []
        at = 0
        while at < size:
            left = chain[-1][0] if chain else None
            choices = matches[at]
            while choices and left is not None and not fits(left, choices[-1][0]):
                choices.pop()
            if choices:
                chain.append(choices[-1])
                at += choices[-1][1]
            else:
                at -= chain.pop()[1]
                matches[at].pop()
        return [i for i, _ in chain]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        return [np.array([i for w in self.split(p) for i in self.encode_word(w)], dtype=np.uint32).tobytes() for p in parts]


class Decoder:
    """All tokens' bytes in one row, and where each begins."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.offsets = np.append(0, np.cumsum([len(t) for t in tokens]))

    def decode(self, ids: np.ndarray) -> bytes:
        begins = self.offsets[ids]
        sizes = self.offsets[ids + 1] - begins
        ends = np.cumsum(sizes)
        return self.data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)].tobytes()


@lru_cache(maxsize=1)
def encoder_of(source: str) -> Encoder:
    """The encoder for the text of a byte-level tokenizer file."""
    return Encoder(vocabulary(source)[1], BacktrackingEncoder(source).encode_parts)


@lru_cache(maxsize=1)
def decoder_of(source: str) -> Decoder:
    """The decoder for the text of a byte-level tokenizer file."""
    return Decoder(vocabulary(source)[0])


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text as little-endian unsigned 32-bit bytes.

    ``tokenizer`` is the path of a tokenizer file, read by the driver. A special token written in a text
    gets its own id. A null text counts as empty and has no ids. Rows are encoded one by one, so repeated
    rows, repeated or null ``doc_id`` and further columns make no difference; no rows give none.
    """
    source = _shipped(docs, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(source.value)
        for batch in slices(batches):
            ids = encoder.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, text): rows of ``encode_documents`` with their texts."""
    source = _shipped(encoded, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(source.value)
        for batch in slices(batches, "ids"):
            texts = [decoder.decode(np.frombuffer(v.as_buffer(), dtype=np.uint32)).decode(errors="replace") for v in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def digest_round_trip(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Per row of ``encode_documents``: the number of ids, and SHA-256 of the ids (decimal, joined by
    commas) and of the text decoded from them."""
    source = _shipped(encoded, tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(source.value)
        for batch in slices(batches, "ids"):
            ids = [np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in batch.column("ids")]
            sha = [hashlib.sha256(",".join(map(str, i.tolist())).encode()).hexdigest() for i in ids]
            text = [hashlib.sha256(decoder.decode(i)).hexdigest() for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(sha), pa.array(text)],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _shipped(df: DataFrame, tokenizer: str):
    """The tokenizer file's text, sent once to each executor. Its size is that of the vocabulary."""
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
