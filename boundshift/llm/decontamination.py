"""Finding test items inside long documents by size-partitioned MinHash.

A short item has next to no Jaccard similarity with a long document that
holds it. So items are partitioned by size, and for each partition every
document is cut into windows that are only a little longer than its items:
wherever an item stands, one window holds it whole and resembles it.
Documents whose windows share a MinHash coordinate with an item are
candidates; a candidate counts if the document really holds enough of the
item's shingles. An item with fewer words than a shingle has none to share;
its own words are looked up among all runs of as many words.

Items are taken in blocks of bounded size, each against all documents, so
documents are read in place and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from boundshift.llm.shingles import mix, shingle_fingerprints, slices, word_fingerprints

# Of an item with between s and 2s shingles, a window of 3s has a similarity of
# 0.25 or more when it holds 0.8 of it; 48 coordinates miss that once in 10^6.
COORDINATES = 48

# Items that one pass over the documents looks for; about 10 MB in each task.
BLOCK_ITEMS = 20_000

# Entries of the table that tells most foreign values at once.
FILTER = 1 << 20


class Items:
    """The shingle sets and signatures of a block of test items.

    Items with fewer words than a shingle count wherever they stand, or with
    ``short_inside`` off only where they are a text of their own.
    """

    def __init__(self, texts: list[str | None], shingle_words: int, short_inside: bool = True):
        self.words, self.short_inside = shingle_words, short_inside
        shingles, begins = self._shingles(texts, shingle_words)
        counts = np.diff(word_fingerprints(texts)[1])
        self.short = {}
        for n in range(1, shingle_words):
            own = np.flatnonzero(counts == n)
            if len(own):
                values = self._shingles([texts[i] for i in own], n)[0]
                order = np.argsort(values, kind="stable")
                self.short[n] = values[order], own[order]
        self.sets = [np.unique(shingles[a:b]) for a, b in zip(begins, begins[1:])]
        by_size: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if counts[i] >= shingle_words:
                by_size.setdefault(1 << (len(own).bit_length() - 1), []).append(i)
        self.sizes = {}
        for size, own in by_size.items():
            tables = []
            for k in range(COORDINATES):
                values = np.array([mix(self.sets[i] + np.uint64(k)).min() for i in own])
                order = np.argsort(values, kind="stable")
                seen = np.zeros(FILTER, bool)
                seen[values & np.uint64(FILTER - 1)] = True
                tables.append((values[order], np.array(own)[order], seen))
            self.sizes[size] = tables

    def found(self, texts: list[str | None], share: int) -> Iterator[tuple[int, int, float]]:
        """(text, item, containment) of the items with ``share`` percent or more of their shingles in a text."""
        yield from self._found_short(texts)
        shingles, begins = self._shingles(texts, self.words)
        pairs = set()
        cuts = {size: self._blocks(begins, size) for size in self.sizes}
        for k in range(COORDINATES if len(shingles) else 0):
            values = mix(shingles + np.uint64(k))
            for size, (at, doc) in cuts.items():
                least = np.minimum.reduceat(values, at)
                window = least.copy()
                for step in (1, 2):
                    same = doc[step:] == doc[:-step]
                    window[:-step][same] = np.minimum(window[:-step][same], least[step:][same])
                known, items, seen = self.sizes[size][k]
                for j in np.flatnonzero(seen[window & np.uint64(FILTER - 1)]):
                    a, b = np.searchsorted(known, window[j], "left"), np.searchsorted(known, window[j], "right")
                    pairs.update((int(doc[j]), int(i)) for i in items[a:b])
        for doc, item in sorted(pairs):
            own = self.sets[item]
            held = int(np.isin(own, shingles[begins[doc] : begins[doc + 1]]).sum())
            if 100 * held >= share * len(own):
                yield doc, item, held / len(own)

    def _found_short(self, texts: list[str | None]) -> Iterator[tuple[int, int, float]]:
        """The same for items with fewer words than a shingle; they are there whole or not at all."""
        for n, (known, items) in self.short.items():
            values, begins = self._shingles(texts, n)
            at = np.flatnonzero(np.isin(values, known))
            doc = np.searchsorted(begins, at, "right") - 1
            alone = np.diff(begins)[doc] == 1
            for d, value in sorted({(int(d), int(v)) for d, v, one in zip(doc, values[at], alone) if one or self.short_inside}):
                a, b = (np.searchsorted(known, np.uint64(value), side) for side in ("left", "right"))
                yield from ((d, int(i), 1.0) for i in items[a:b])

    @staticmethod
    def _shingles(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
        """Shingles without regard to case, also beyond A-Z."""
        return shingle_fingerprints([(t or "").lower() for t in texts], words)

    @staticmethod
    def _blocks(begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the blocks of ``size`` shingles begin, and the text of each."""
        counts = -(-np.diff(begins) // size)
        doc = np.repeat(np.arange(len(counts)), counts)
        return begins[doc] + size * (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)), doc


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    """Ids and texts of all items, in blocks of about BLOCK_ITEMS rows."""
    rows = items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    blocks = math.ceil(rows.count() / BLOCK_ITEMS)
    for k in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        yield [r["item"] for r in own], [r["text"] for r in own]


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
                    item_text: str = "text", shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """(``doc_id``, ``item_id``, containment) for every item that a row of ``docs`` holds.

    Null and blank texts hold nothing and are held by nothing. An item with
    fewer words than a shingle is held by every text that has its words in a
    row. Repeated rows on either side give repeated pairs.
    """
    rows = docs.select(F.col(doc_id), F.col(text_col))
    kind = rows.select(doc_id).schema.add(items.select(F.col(item_id)).schema[0]).add("containment", DoubleType())
    share, result = round(100 * containment), docs.sparkSession.createDataFrame([], kind)
    for ids, texts in item_blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def run(batches, shared=shared):
            ids, texts = shared.value
            block, names = Items(texts, shingle_words), pa.array(ids)
            for batch in batches:
                own = batch.column(1).to_pylist()
                for span in slices(own):
                    found = list(block.found(own[span], share))
                    if found:
                        at, item, held = zip(*found)
                        yield pa.record_batch([batch.column(0).take(pa.array(np.array(at) + span.start)), names.take(pa.array(item)), pa.array(held)], kind.names)

        result = result.union(rows.mapInArrow(run, kind))
    return result


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold none of the ``items``.

    A few words in a row are no sign of a leak: an item with fewer words than a
    shingle only takes away texts that have no others.
    """
    share = round(100 * containment)
    for _, texts in item_blocks(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(texts)
        place = docs.columns.index(text_col)

        def run(batches, shared=shared, place=place):
            block = Items(shared.value, shingle_words, short_inside=False)
            for batch in batches:
                own, keep = batch.column(place).to_pylist(), np.ones(batch.num_rows, bool)
                for span in slices(own):
                    keep[[span.start + doc for doc, _, _ in block.found(own[span], share)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
