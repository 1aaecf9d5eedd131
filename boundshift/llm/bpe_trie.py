"""Byte-level BPE encoding of a corpus by walking a trie of its distinct words.

The last token of a word's encoding depends only on shorter prefixes of the
word: it is the one token that ends there and may follow the last token of
the prefix before it. A task therefore collects the distinct words of its
texts and visits their trie depth-first, carrying the last token of every
prefix on the current path. What words share is encoded once. (Visiting the
words in byte order is that depth-first walk, without building the nodes.)
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from boundshift.llm.shingles import slices

# How a byte-level vocabulary cuts a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Words never reach over the border from a character to the white space after
# it, so these longer pieces can be cut and looked up first. The class is
# Unicode's white space.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")

# A task forgets its known pieces, words or token pairs when it holds this many.
KNOWN = 150_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 letters stand for themselves, the others are numbered on from 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, text: str):
        self._made = json.loads(text)
        self.special = {t["content"]: t["id"] for t in self._made.get("added_tokens", [])}
        self._ids = {self._spell(t): i for t, i in self._made["model"]["vocab"].items()}
        self.spelling = {i: t for t, i in self._ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.tokens: dict[bytes, int] = {}

    @staticmethod
    def _spell(token: str, letters: dict[str, int] = byte_letters()) -> bytes:
        return bytes(letters[c] for c in token)

    def _prepare(self) -> None:
        """What only encoding needs: merges, known pairs and words."""
        ids, merges = self._ids, self._made["model"]["merges"]
        self.ranks: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            a, b = (self._spell(t) for t in (pair if isinstance(pair, list) else pair.split(" ")))
            self.ranks[ids[a], ids[b]] = rank
            self.halves.setdefault(ids[a + b], (ids[a], ids[b], rank))
        self._edges: tuple[dict, dict] = ({}, {})
        self._follows: dict[int, bool] = {}
        # Only tokens that their own spelling is merged to can end an encoding.
        self.tokens = {t: i for t, i in ids.items() if i not in self.halves or self.first_crossing(*self.halves[i][:2]) == self.halves[i][2]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.packed = {i: i.to_bytes(4, "little") for i in self.spelling}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self._made = self._ids = None

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stand at a token's right (1) or left (0) end while it is merged, each with the rank that ends it."""
        if token not in self._edges[side]:
            half = self.halves.get(token)
            before = self.edge(half[side], side) if half else []
            self._edges[side][token] = [*before[:-1], *((before[-1][0], half[2]) for _ in before[:1]), (token, math.inf)]
        return self._edges[side][token]

    def first_crossing(self, a: int, b: int) -> int | None:
        """The rank of the first merge across the border when ``a`` and ``b`` are merged side by side."""
        left, right, i, j = self.edge(a, 1), self.edge(b, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = left[i], right[j]
            rank = self.ranks.get((x, y))
            if rank is not None and rank < x_ends and rank <= y_ends:
                return rank
            if x_ends == y_ends == math.inf:
                return None
            if x_ends <= y_ends:  # equal merges go from left to right
                i += 1
            else:
                j += 1

    def learn(self, words: Iterable[str]) -> None:
        """Encode ``words`` in one depth-first walk of their trie and remember the results."""
        tokens, packed, follows = self.tokens, self.packed, self._follows
        before, last = b"", [(0, -1)]  # last: the begin and id of the last token of each prefix
        for raw, word in sorted((w.encode("utf-8", "surrogatepass"), w) for w in words):
            shared = min(len(before), len(raw))
            while before[:shared] != raw[:shared]:
                shared -= 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(raw) + 1):
                for begin in range(end - 1, -1, -1):  # short tokens are likelier, and only one fits
                    token = tokens.get(raw[begin:end])
                    if token is None:
                        continue
                    if begin:
                        pair = last[begin][1] << 32 | token
                        fits = follows.get(pair)
                        if fits is None:
                            fits = follows[pair] = self.first_crossing(last[begin][1], token) is None
                        if not fits:
                            continue
                    last.append((begin, token))
                    break
            out, end = [], len(raw)
            while end:
                end, token = last[end]
                out.append(packed[token])
            out.reverse()
            self.words[word] = b"".join(out)
            before = raw

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        if not self.tokens:
            self._prepare()
        for known in (self.words, self.pieces, self._follows):
            if len(known) >= KNOWN:
                known.clear()
        special = {t: self.packed[i] for t, i in self.special.items()}
        # Splitting by a group leaves the special tokens at the odd places.
        parts = [self.cut.split(t or "") if self.cut else [t or ""] for t in texts]
        cut = [[p if i % 2 else PIECES.findall(p) for i, p in enumerate(own)] for own in parts]
        fresh = set().union(*(p for own in cut for p in own[::2])) - self.pieces.keys()
        words = {piece: WORDS.findall(piece) for piece in fresh}
        self.learn(set().union(*words.values()) - self.words.keys())
        self.pieces.update((piece, b"".join([self.words[w] for w in own])) for piece, own in words.items())
        known = self.pieces
        return [b"".join([special[p] if i % 2 else b"".join([known[x] for x in p]) for i, p in enumerate(own)]) for own in cut]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _mapped(docs: DataFrame, id_col: str, source: str, target: str, kind, vocabulary: str, method: str) -> DataFrame:
    """``docs`` with ``target`` made from ``source`` by a method of the vocabulary, a slice of rows at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col), F.col(source))

    def run(batches):
        # Made anew for each task: workers live on, and what they keep is missing where other stages run next.
        own = Vocabulary(shared.value)
        for batch in batches:
            values = batch.column(1).to_pylist()
            for span in slices(values):
                out = own.encode(values[span]) if method == "encode" else [own.decode(v or b"") for v in values[span]]
                yield pa.record_batch([batch.column(0).slice(span.start, len(out)), pa.array(out, pa.binary() if method == "encode" else pa.string())], [id_col, target])

    return rows.mapInArrow(run, rows.select(id_col).schema.add(target, kind))


def encoded(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, tokens) for each row: the ids of the whole text as packed little-endian unsigned 32-bit integers.

    A null text is an empty one and has no tokens. Special tokens that a text
    spells out become their own ids. ``vocabulary_file`` is a tokenizer's
    JSON file on the driver; its size doesn't depend on the corpus.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        return _mapped(docs, id_col, text_col, "tokens", BinaryType(), file.read(), "encode")


def decoded(tokens: DataFrame, vocabulary_file: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """(``id_col``, text) for each row of packed token ids; null ids are no tokens."""
    with open(vocabulary_file, encoding="utf-8") as file:
        return _mapped(tokens, id_col, tokens_col, "text", StringType(), file.read(), "decode")
