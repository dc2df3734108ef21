"""Token ids of whole texts with a byte-level BPE vocabulary.

The split pattern of these vocabularies puts a space with the word after it, so a text can be cut at
every space before a non-space and the parts encoded alone. Parts repeat a lot: each task keeps the
ids of those it has met, and encodes only new ones.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 600_000  # parts a task remembers before it starts afresh

_UNUSUAL = re.compile(r" \s| $")
_CUT = re.compile(r" (?=\S)")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary, by default the 50k byte-level one, in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def vocabulary(source: str) -> tuple[list[bytes], dict[str, int]]:
    """Each id's bytes, and the special tokens, from the text of a tokenizer file. In such a file a
    byte that prints stands for itself, and the others for the characters from 256 on, in order."""
    spec = json.loads(source)
    printing = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte_of = {chr(b if b in printing else next(others)): b for b in range(256)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
    tokens |= {i: t.encode() for t, i in special.items()}
    return [tokens[i] for i in range(len(tokens))], special


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit bytes. ``encode_parts`` gives the ids of new parts."""

    def __init__(self, special: dict[str, int], encode_parts: Callable[[list[str]], list[bytes]]):
        self.encode_parts = encode_parts
        self.known: dict[str, bytes] = {}
        self.special = {t: np.uint32(i).tobytes() for t, i in special.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _parts(self, text: str) -> list[str]:
        """Parts to look up. All but the first begin with the space at which the text was cut, which is
        left out; the first is marked to keep it apart from a part of the same letters after a space."""
        parts = _CUT.split(text) if _UNUSUAL.search(text) else text.split(" ")
        parts[0] = " " + parts[0]
        return parts

    def encode(self, texts: list[str | None]) -> list[bytes]:
        pieces = []
        for text in texts:
            if text and self.special_pattern and any(t in text for t in self.special):
                pieces.append([p for s in self.special_pattern.split(text) if s for p in
                               ([s] if s in self.special else self._parts(s))])
            else:
                pieces.append(self._parts(text) if text else [])
        known = self.known
        new = list({p for parts in pieces for p in parts if p not in known})
        if len(known) + len(new) > KNOWN_PARTS:
            known.clear()
            new = list({p for parts in pieces for p in parts})
        known.update(zip(new, self.encode_parts([p[1:] if p[:1] == " " else " " + p for p in new])))
        known.update(self.special)
        return [b"".join([known[p] for p in parts]) for parts in pieces]


@lru_cache(maxsize=2)
def fast_encoder(source: str) -> Encoder:
    """An encoder for a tokenizer file's text that gives new parts to the tiktoken library at once."""
    tokens, special = vocabulary(source)
    ranks = {t: i for i, t in enumerate(tokens) if i not in special.values()}
    library = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    lengths = np.array([len(t) for t in tokens])

    def encode_parts(parts: list[str]) -> list[bytes]:
        # Joined, parts after a space keep their borders; the few others are encoded alone.
        spaced = [p for p in parts if p[:1] == " " and p[1:2].strip()]
        ids = np.array(library.encode_ordinary("".join(spaced)), dtype=np.uint32)
        ends = np.searchsorted(np.cumsum(lengths[ids]), np.cumsum([len(p.encode()) for p in spaced])) + 1
        data, begin, of = ids.tobytes(), 0, {}
        for part, end in zip(spaced, ends.tolist()):
            of[part] = data[4 * begin : 4 * end]
            begin = end
        return [of[p] if p in of else np.array(library.encode_ordinary(p), dtype=np.uint32).tobytes() for p in parts]

    return Encoder(special, encode_parts)
