"""Word and shingle fingerprints of many texts at once, with numpy.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return; A-Z count as a-z. Words and shingles are compared
by 64-bit fingerprints that are equal in every process. Two different
shingles of a pair of texts share one with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers of the fingerprints; an odd number has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
MIX_A = 0xBF58476D1CE4E5B9
MIX_B = 0x94D049BB133111EB
WORD = 2**64

# Texts are worked on in slices of about this many characters, which bounds
# the memory of a task however long the texts of a batch are together.
SLICE_CHARS = 1 << 20

# The same for texts that are still in Arrow columns, in bytes.
SLICE_BYTES = 1 << 18

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def slices(texts: Sequence[str | None], most: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with about ``most`` characters each; a longer text stands alone."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > begin and size + n > most:
            yield slice(begin, i)
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield slice(begin, len(texts))


def text_slices(column: pa.Array) -> Iterator[tuple[slice, list[str | None]]]:
    """Consecutive slices of an Arrow column with about SLICE_BYTES each, and their texts; only these become Python objects."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begin = 0
    while begin < len(column):
        before = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield slice(begin, end), column.slice(begin, end - begin).to_pylist()
        begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the high bits."""
    x = x * np.uint64(MIX_A)
    x ^= x >> np.uint64(32)
    x *= np.uint64(MIX_B)
    return x


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse up to ``n``."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = 1 << int(n + 1).bit_length()
        _powers = np.full(size, BASE, np.uint64)
        _inverses = np.full(size, pow(BASE, -1, WORD), np.uint64)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers, _inverses


def word_fingerprints(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, and each text's begin in them followed by their number."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([0] + [len(r) + 1 for r in raw])
    data = np.frombuffer(b" ".join(raw) + b" ", np.uint8)
    data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank))))
    begins, stops = edges[0::2], edges[1::2]
    powers, inverses = _tables(len(data))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(data * powers[: len(data)], dtype=np.uint64)))
    words = (sums[stops] - sums[begins]) * inverses[begins]
    return mix(words + (stops - begins).astype(np.uint64)), np.searchsorted(begins, ends)


def shingle_fingerprints(texts: Sequence[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the runs of ``size`` words in text order, and each text's begin in them.

    A text with fewer words has its whole sequence as one shingle; one
    without words has none.
    """
    words, begins = word_fingerprints(texts)
    counts = np.diff(begins)
    left = np.repeat(begins[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    terms = [mix(words + np.uint64(k + 1)) * np.uint64(2 * k + 1) for k in range(size)]
    out = terms[0].copy()
    for k in range(1, size):  # a short text has a constant in place of each word it lacks
        out += np.where(left > k, np.roll(terms[k], -k), np.uint64(k))
    whole = np.zeros(len(words), bool)
    whole[begins[:-1][counts > 0]] = True
    keep = (left >= size) | whole
    return mix(out[keep]), np.concatenate(([0], np.cumsum(keep)))[begins]
