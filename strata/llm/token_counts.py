"""Token counts from compiled transducers, without making the tokens.

Two deterministic transducers read a normalised text. The first has five states and marks where pieces
begin that merging never crosses. Any run of characters maps its five states to five states, and few
such maps exist; so chunks of a text are read side by side, each as a map, and a prefix scan over the
maps tells in which state each chunk begins. The second reads a piece byte by byte. Its transitions
carry how many tokens the byte adds to the piece read so far; the number is negative where a merge
takes tokens back. Its states are compiled as texts need them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.bpe import PairTable
from strata.llm.tokens import vocabulary
from strata.llm.words import slices

CHUNK = 64  # characters that one map covers
KNOWN_STATES = 150_000  # compiled states a task holds before it starts afresh
KNOWN_PIECES = 400_000  # counted pieces a task remembers before it starts afresh
WORD_END = b"</w>"

# Classes of characters. SHORT letters end a contraction such as 's; PAIR stands for the r, v or l of 're, 've, 'll.
SPACE, DIGIT, OTHER, QUOTE, LETTER, SHORT, PAIR, UNKNOWN = range(8)
# States: between pieces, in letters, in other signs, after a piece's first quote, before a contraction's last letter.
BETWEEN, LETTERS, SIGNS, QUOTED, CLOSING = range(5)


def _border_table() -> np.ndarray:
    """For each state and class, the next state, plus 8 where the character begins a piece."""
    begin = 8
    table = np.empty((5, 7), dtype=np.uint8)
    for state in range(5):
        table[state] = BETWEEN, BETWEEN + begin, SIGNS + begin, QUOTED + begin, *[LETTERS + begin] * 3
    table[LETTERS, LETTER:] = LETTERS
    table[SIGNS, [OTHER, QUOTE]] = table[QUOTED, [OTHER, QUOTE]] = SIGNS
    table[QUOTED, SHORT] = BETWEEN
    table[QUOTED, PAIR] = CLOSING
    table[CLOSING, LETTER:] = BETWEEN
    return table


class BorderTransducer:
    """Marks the characters with which pieces begin."""

    def __init__(self):
        self.table = _border_table()
        maps = [tuple(column) for column in (self.table & 7).T.tolist()]
        ids = {m: i for i, m in enumerate(dict.fromkeys(maps))}
        self.map_of_class = np.array([ids[m] for m in maps], dtype=np.uint16)
        known = 0
        while known < len(ids):  # all maps that runs of characters can have
            known = len(ids)
            for first, then in product(list(ids), repeat=2):
                ids.setdefault(tuple(then[s] for s in first), len(ids))
        self.maps = np.array(list(ids), dtype=np.uint8)
        self.joined = np.array([[ids[tuple(then[s] for s in first)] for then in ids] for first in ids], dtype=np.uint16)

    def begins(self, classes: np.ndarray) -> np.ndarray:
        """Whether each character begins a piece; the text starts between pieces."""
        chunks = -(-len(classes) // CHUNK)
        padded = np.zeros(chunks * CHUNK, dtype=np.uint8)
        padded[: len(classes)] = classes
        columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
        maps = self.map_of_class[columns[0]]
        for column in columns[1:]:
            maps = self.joined[maps, self.map_of_class[column]]
        reach = 1
        while reach < chunks:  # afterwards each map covers the text up to its chunk's end
            maps[reach:] = self.joined[maps[:-reach], maps[reach:]]
            reach *= 2
        state = np.full(chunks, BETWEEN, dtype=np.uint8)
        state[1:] = self.maps[maps[:-1], BETWEEN]
        begins = np.empty((CHUNK, chunks), dtype=bool)
        for column, out in zip(columns, begins):
            step = self.table[state, column]
            np.greater_equal(step, 8, out=out)
            state = step & 7
        return begins.T.ravel()[: len(classes)]


class MergeTransducer:
    """Counts the tokens of one piece.

    A state lists each place where a token could begin that the next bytes may complete: the token's part
    read so far, the token before it, and the tokens up to there less those up to here. Of the tokens that
    end with a byte, exactly one fits the token before it; that is where merging by rank puts it."""

    def __init__(self, source: str):
        tokens, special = vocabulary(source)
        model = json.loads(source)["model"]
        ids = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.fits = PairTable({(ids[a], ids[b]): ids[a + b] for a, b in pairs}).fits
        self.tree: list[dict[int, int]] = [{}]  # for each part of a token, the longer part that a byte makes
        self.token: list[int] = [-1]
        for i, token in enumerate(tokens):
            if i in special.values():
                continue
            symbols = list(token.removesuffix(WORD_END))
            if token.endswith(WORD_END):
                symbols[-1] |= 256  # a piece's last byte is another symbol than the same byte before
            node = 0
            for s in symbols:
                if s not in self.tree[node]:
                    self.tree[node][s] = len(self.tree)
                    self.tree.append({})
                    self.token.append(-1)
                node = self.tree[node][s]
            self.token[node] = i
        self._restart()

    def _restart(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The next state and the number of tokens added."""
        going, last, added = [], -1, 0
        for node, before, count in self.states[state]:
            node = self.tree[node].get(symbol)
            if node is None:
                continue
            token = self.token[node]
            if last < 0 and token >= 0 and (before < 0 or self.fits(before, token)):
                last, added = token, count + 1
            if self.tree[node]:
                going.append((node, before, count))
        after = (*[(node, before, count - added) for node, before, count in going], (0, last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        step = self.steps[state << 9 | symbol] = number, added
        return step

    def count(self, piece: str) -> int:
        if len(self.states) > KNOWN_STATES:
            self._restart()
        data = piece.encode()
        state = total = 0
        steps = self.steps
        for byte in data[:-1]:
            state, added = steps.get(state << 9 | byte) or self._compile(state, byte)
            total += added
        last = data[-1] | 256
        return total + (steps.get(state << 9 | last) or self._compile(state, last))[1]


class TokenCounter(dict):
    """Token counts of texts. As a dictionary, it holds the counts of pieces met before."""

    def __init__(self, source: str):
        library = Tokenizer.from_str(source)
        self.normalize = library.normalizer.normalize_str
        self.pieces = library.pre_tokenizer.pre_tokenize_str
        special = vocabulary(source)[1]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.borders, self.merges = BorderTransducer(), MergeTransducer(source)
        self.classes = np.full(0x110000, UNKNOWN, dtype=np.uint8)
        self._learn(np.arange(128))
        self.classes[[ord(c) for c in "stmd"]] = SHORT
        self.classes[ord("'")] = QUOTE

    def _learn(self, points: np.ndarray) -> None:
        """Class characters by how the library splits them from letters and from themselves."""
        kinds = {1: LETTER, 2: SPACE, 4: OTHER, 5: DIGIT}
        for p in points.tolist():
            self.classes[p] = kinds[len(self.pieces(f"a{chr(p)}a{chr(p)}{chr(p)}"))]

    def __missing__(self, piece: str) -> int:
        count = self[piece] = self.merges.count(piece)
        return count

    def _classes(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        classes = self.classes[points]
        if (new := classes == UNKNOWN).any():
            self._learn(np.unique(points[new]))
            classes = self.classes[points]
        for first, then in ("re", "ve", "ll"):
            classes[:-1][(points[:-1] == ord(first)) & (points[1:] == ord(then))] = PAIR
        return classes

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. A special token written in a text is one token."""
        if len(self) > KNOWN_PIECES:
            self.clear()
        parts = [self.special.split(t) for t in texts]
        plain = [p.lower() if p.isascii() else self.normalize(p) for of_text in parts for p in of_text]
        text = " ".join(plain) + " "
        classes = self._classes(text)
        begins = self.borders.begins(classes)
        starts = np.flatnonzero(begins)
        stops = np.flatnonzero(begins | (classes == SPACE))
        ends = stops[np.searchsorted(stops, starts, side="right")]
        counts = np.fromiter((self[text[b:e]] for b, e in zip(starts.tolist(), ends.tolist())), np.int64, len(starts))
        sums = np.append(0, np.cumsum(counts))
        sizes = np.array([len(of_text) for of_text in parts])
        first = np.append(0, np.cumsum([len(p) + 1 for p in plain]))[np.append(0, np.cumsum(sizes))]
        return np.diff(sums[np.searchsorted(starts, first)]) + sizes - 1


@lru_cache(maxsize=1)
def counter_of(source: str) -> TokenCounter:
    """The counter for the text of a tokenizer file."""
    return TokenCounter(source)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): each whole text's size in UTF-8 and in tokens.

    ``tokenizer`` is the path of a lower-casing BPE vocabulary with word ends, read by Spark's driver.
    ``over_limit`` tells whether the text has more than ``limit`` tokens. A null text counts as empty, with
    0 tokens. Rows are counted one by one: repeated rows, repeated or null ``doc_id`` and further columns
    make no difference, and no rows give none.
    """
    with open(tokenizer, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(source.value)
        for batch in slices(batches, size=1 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            tokens = counter.count(texts.to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens)],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
