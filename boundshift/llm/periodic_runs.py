"""Passages that repeat one stretch of words again and again, found from maximal pairs.

A run is a stretch of words with a smallest period q, so that words q apart
are equal, that no neighbouring word extends. Its first two periods begin a
maximal pair: two places with the same words after them, followed and
preceded by different ones. All maximal pairs close enough to each other are
runs as they stand, so nothing has to be extended word by word.

The pairs come from the tree of LCP intervals, walked from the leaves up. A
node stands for some words and lists the places where they begin, in text
order, each in the class of the word on its left. Where two children meet,
the places of the smaller list are looked up in the larger one. Places a
period apart are neighbours there, so one look to each side is enough, and
only neighbours of different classes pair.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boundshift.llm.shingles import text_slices

# A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

FOUND = "struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _numbered(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Numbers for pairs of numbers, in the order of the pairs."""
    return np.unique(first * (then.max() + 1) + then, return_inverse=True)[1]


def _moved(numbers: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate((numbers[by:], np.zeros(min(by, len(numbers)), numbers.dtype)))


def recurring(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next ``size`` words occur again, ordered by all words from there on, and a number for these ``size`` words.

    Ranks by the first words are doubled in length until all places differ.
    ``words`` are small numbers, and the last one occurs once.
    """
    rank, length = words, 1
    while length < size:
        step = min(length, size - length)
        rank, length = _numbered(rank, _moved(rank, step)), length + step
    counts = np.bincount(rank)
    places = left = np.flatnonzero(counts[rank] > 1)
    grams = rank[places]
    rank = (np.cumsum(counts) - counts)[rank]
    while len(left):
        left = left[np.lexsort((rank[left + length], rank[left]))]
        own, ahead, at = rank[left], rank[left + length], np.arange(len(left))
        group = np.concatenate(([True], own[1:] != own[:-1]))
        part = group | np.concatenate(([True], ahead[1:] != ahead[:-1]))
        rank[left] = own + np.maximum.accumulate(at * part) - np.maximum.accumulate(at * group)
        left = left[~(part & np.concatenate((part[1:], [True])))]
        length *= 2
    order = np.argsort(rank[places])
    return places[order], grams[order]


def shared_words(words: list[int], places: list[int], grams: list[int], size: int) -> list[int]:
    """How many words each of the ordered ``places`` shares with the one before it; 0 under ``size``."""
    before = {p: (q, k) for k, (q, p) in enumerate(zip(places, places[1:]), 1) if grams[k] == grams[k - 1]}
    out, shared, last = [0] * len(places), size, -2
    for p in sorted(before):
        q, k = before[p]
        # The place before shared one word more at least, so these words need no second look.
        shared = max(shared - 1, size) if p == last + 1 else size
        while words[p + shared] == words[q + shared]:
            shared += 1
        out[k], last = shared, p
    return out


def runs(words: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start, then period.

    The first and the last of ``words`` occur once. They bound the texts
    when there are several, whose other words all have numbers of their own.
    """
    size = min(max((periods - 1) * q, least - q) for q in range(1, least + 1))
    ordered, grams = recurring(words, size)
    number, places = words.tolist(), ordered.tolist()
    found: dict[tuple[int, int], int] = {}

    def joined(one: list[int], other: list[int], shared: int) -> list[int]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for p in small:
            at = bisect(large, p)
            for q in large[max(at - 1, 0) : at + 1]:
                start, period = min(p, q), abs(p - q)
                if (periods - 1) * period <= shared >= least - period and number[p - 1] != number[q - 1]:
                    key = start, shared + period
                    found[key] = min(period, found.get(key, period))  # multiples of the period pair as well
        if small[0] > large[-1]:
            large += small
        else:
            for p in small:
                insort(large, p)
        return large

    open_nodes: list[tuple[int, list[int]]] = []
    leaf: list[int] = []
    for place, shared in zip([*places, 0], [*shared_words(number, places, grams.tolist(), size), 0]):
        below = leaf
        while open_nodes and open_nodes[-1][0] > shared:
            depth, own = open_nodes.pop()
            below = joined(own, below, depth)
        if shared:
            if open_nodes and open_nodes[-1][0] == shared:
                below = joined(open_nodes.pop()[1], below, shared)
            open_nodes.append((shared, below))
        leaf = [place]
    return sorted((start, length, period) for (start, length), period in found.items())


def searched(texts: list[str | None], least: int, periods: int) -> Iterator[dict]:
    """Number of words, runs and text without repeats of each text."""
    cut = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]  # bytes split at ASCII white space only
    numbers, begins = [0], []
    top = 1
    for own in cut:
        known: dict[bytes, int] = {}
        begins.append(len(numbers))
        numbers += [known.setdefault(w, top + len(known)) for w in own]
        top += len(known)
        numbers.append(top)
        top += 1
    of_text: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in runs(np.array(numbers, np.int64), least, periods):
        i = bisect(begins, start) - 1
        of_text[i].append((start - begins[i], length, period))
    for own, inside in zip(cut, of_text):
        n = len(own)
        if inside:
            change = np.zeros(n + 1, np.int64)
            for start, length, period in inside:
                change[start + period] += 1
                change[start + length] -= 1
            own = [own[i] for i in np.flatnonzero(np.cumsum(change[:n]) == 0)]
        yield {"n_words": n, "runs": [dict(zip(("start", "length", "period"), r)) for r in inside],
               "collapsed": b" ".join(own).decode("utf-8", "surrogatepass")}


def with_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS, periods: int = LEAST_PERIODS, into: str = "repetition") -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, the runs of each text and its words without repeats.

    ``runs`` is sorted by start, then period; a start is a word number from 0.
    ``collapsed`` keeps the first period of every run and all words outside
    runs, joined by one space. Null, empty and blank texts have no words, no
    runs and an empty ``collapsed``. Every row is judged by itself, so repeated
    rows get equal results. A column named ``into`` is replaced.
    """
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())])
        for texts in batches:
            parts = [pa.array(searched(part, least, periods), kind) for _, part in text_slices(texts)]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return docs.withColumn(into, F.arrow_udf(find, FOUND)(F.col(text_col)))


def strongest(found: Column) -> Column:
    """Of sorted runs, the one with the most periods; the first of equals. Null without runs."""
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    return F.aggregate(found, none, lambda best, r: F.when(best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best))
