"""Token counts of whole texts, looked up piece by piece.

A text is cut where no entry of the vocabulary reaches across: before spaces
and around line breaks. The tokens of a piece don't depend on its neighbours,
so a count is a sum of known lengths. Two tiers know them: a table of the
most frequent pieces, which every task gets, and a cache that each worker
fills with the others. No piece is ever sent to another task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boundshift.llm.shingles import text_slices

PIECES = re.compile(r"\n| +[^ \n]*|[^ \n]+")

# The mark that stands for a space in the vocabulary; in a text it counts as one.
SPACE = "▁"

# The table holds so many pieces, found in about so many documents. Both bound
# only memory: pieces that are missing there are encoded by the workers.
TABLE_PIECES, TABLE_DOCS = 20_000, 5_000

# Characters of new pieces that a worker remembers; then it starts afresh.
CACHE_CHARS = 4_000_000


def pieces(text: str | None) -> list[str]:
    """The pieces of a text, which starts with a space of its own unless it is empty."""
    return PIECES.findall(" " + text.replace(SPACE, " ")) if text else []


def loaded(model_proto: bytes):
    """The model, if its entries allow the cuts."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model_proto)
    entries = (model.id_to_piece(i) for i in range(model.vocab_size()))
    if any("\n" in e and len(e) > 1 or re.search(f"[^{SPACE}]{SPACE}", e) for e in entries):
        raise ValueError("the vocabulary has entries with a line break or a space after other characters")
    return model


def lengths(model, some: list[str]) -> list[int]:
    """The number of tokens of each piece inside a text."""
    # The model puts a space first; the line break keeps it apart from the piece.
    return [len(ids) - 2 for ids in model.encode(["\n" + p for p in some], num_threads=1)]


def frequent_pieces(docs: DataFrame, text_col: str) -> list[str]:
    """The most frequent pieces of documents drawn by a hash of their text."""
    share = TABLE_DOCS / max(docs.count(), TABLE_DOCS)
    drawn = docs.select(F.col(text_col).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(10**6)) < int(share * 10**6))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                seen.update(p for p in chain.from_iterable(map(pieces, texts)) if len(p) < 32)
                if len(seen) > 4 * TABLE_PIECES:
                    seen = Counter(dict(seen.most_common(TABLE_PIECES)))
        top = seen.most_common(TABLE_PIECES)
        yield pa.record_batch([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "times"])

    total: Counter[str] = Counter()
    for row in drawn.mapInArrow(count, "piece string, times long").where("times > 1").collect():  # bounded by the drawn documents
        total[row["piece"]] += row["times"]
    return [p for p, _ in total.most_common(TABLE_PIECES)]


def with_token_counts(docs: DataFrame, model_file: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text, as the SentencePiece model on the driver gives them.

    No begin or end tokens are counted, and special tokens written in a text
    are plain text. Null and empty texts have none. Repeated rows are counted
    alike, other columns are left alone, and one named ``into`` is replaced.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    top = frequent_pieces(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((proto, dict(zip(top, lengths(loaded(proto), top)))))

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        proto, table = shared.value
        model, cache, held = loaded(proto), {}, 0
        for batch in batches:
            out: list[int] = []
            for _, texts in text_slices(batch):
                for text in texts:
                    cut = pieces(text)
                    known = list(map(table.get, cut))
                    total = sum(filter(None, known))
                    rare = [p for p, n in zip(cut, known) if n is None]
                    fresh = [p for p in set(rare) if p not in cache]
                    if fresh:
                        held += sum(map(len, fresh))
                        cache.update(zip(fresh, lengths(model, fresh)))
                    out.append(total + sum(map(cache.__getitem__, rare)))
                    if held > CACHE_CHARS:
                        cache, held = {}, 0
            yield pa.array(out, pa.int64())

    return docs.withColumn(into, F.arrow_udf(count, "long")(F.col(text_col)))
