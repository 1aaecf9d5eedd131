"""Quality rules from a public tokenizer: what its tokens cost tells odd text.

Text that a vocabulary was made for has long tokens, hardly any single bytes
and a varied mix of tokens. Each script has its own bands for the three
measures; a document outside a band is rejected.
"""

from __future__ import annotations

import re
from bisect import bisect
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from boundshift.llm.shingles import slices

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

# The first code point of a run of scripts, and the group it is counted with.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"), (0x0590, "semitic"), (0x0780, "other"),
    (0x0900, "indic"), (0x0E00, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "east_asian"),
    (0xA4D0, "other"), (0xAC00, "east_asian"), (0xD7B0, "other"), (0xF900, "east_asian"), (0xFB00, "other"), (0x20000, "east_asian"),
)
STARTS, NAMES = zip(*SCRIPTS)
GROUPS = tuple(dict.fromkeys((*NAMES, "none")))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


@dataclass(frozen=True)
class Band:
    """What a document of a script may measure: characters per token, the share of byte tokens, bits per token."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


# Scripts that the vocabulary knows less well have shorter tokens and more bytes.
BANDS = {
    "latin": Band(1.5, 12, 0.10, 5.0),
    "greek": Band(0.8, 8, 0.30, 4.0),
    "cyrillic": Band(1.2, 10, 0.15, 4.5),
    "semitic": Band(0.7, 8, 0.50, 4.0),
    "indic": Band(0.4, 8, 0.80, 3.5),
    "east_asian": Band(0.3, 8, 0.80, 4.0),
    "other": Band(0.2, 12, 1.00, 3.0),
    "none": Band(1.0, 12, 0.50, 5.0),
}


def script(word: str) -> int:
    """The group of a word's first letter, as a place in GROUPS."""
    letter = "a" if word.isascii() and word.isalpha() else next((c for c in word if c.isalpha()), None)
    return GROUPS.index("none" if letter is None else NAMES[bisect(STARTS, ord(letter)) - 1])


def _numbered(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each different pair of numbers."""
    return pd.factorize(a * (b.max() + 1) + b)[0]


def repeated_words(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which words stand in a run of three that its document has twice or more."""
    out = np.zeros(len(words), bool)
    if len(words) > 2:
        runs = _numbered(_numbered(_numbered(doc[:-2], words[:-2]), words[1:-1]), words[2:])
        inside = doc[:-2] == doc[2:]
        again = inside & (np.bincount(runs[inside], minlength=runs.max() + 1)[runs] > 1)
        for k in range(3):
            out[k : len(words) - 2 + k] |= again
    return out


def measure(texts: list[str | None], model) -> dict[str, np.ndarray | list]:
    """Counts and token measures of some texts."""
    cut = [WORDS.findall(t or "") for t in texts]
    n = len(texts)
    sizes = np.array([len(c) for c in cut], np.int64)
    doc = np.repeat(np.arange(n), sizes)
    word, distinct = pd.factorize(np.array([w for c in cut for w in c], object))

    def of_doc(weights):
        return np.bincount(doc, weights, n)

    tokens = model.encode(list(distinct), num_threads=1) if len(distinct) else []
    lengths = np.array([len(t) for t in tokens], np.int64)
    flat = np.array([t for own in tokens for t in own], np.int64)
    begins = np.cumsum(lengths) - lengths
    spread = np.repeat(begins[word], lengths[word]) if len(word) else flat
    at = np.arange(len(spread)) - np.repeat(np.cumsum(lengths[word]) - lengths[word], lengths[word]) if len(word) else flat
    token, owner = flat[spread + at], np.repeat(doc, lengths[word]) if len(word) else flat
    total = np.bincount(owner, minlength=n)
    is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
    kinds, times = np.unique(owner * model.vocab_size() + token, return_counts=True)
    share = times / total[kinds // model.vocab_size()]
    groups = np.array([script(w) for w in distinct], np.int64)
    by_script = np.bincount(doc * len(GROUPS) + groups[word], minlength=n * len(GROUPS)).reshape(n, -1) if len(word) else np.zeros((n, len(GROUPS)))
    by_script[:, -1] = by_script[:, :-1].sum(axis=1) == 0  # words without letters don't outvote the others

    lines = [[x for x in (t or "").split("\n") if WORDS.search(x)] for t in texts]
    chars = of_doc(np.array([len(w) for w in distinct], np.int64)[word]) if len(word) else np.zeros(n)
    with np.errstate(invalid="ignore"):
        return {
            "n_words": sizes, "word_chars": chars, "n_symbols": [sum((t or "").count(c) for c in SYMBOLS) for t in texts],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines], "n_repeat_words": of_doc(repeated_words(word, doc)),
            "script": [GROUPS[i] for i in by_script.argmax(axis=1)], "chars_per_token": chars / total,
            "byte_share": np.bincount(owner, is_byte[token], n) / total,
            "token_entropy": np.bincount(kinds // model.vocab_size(), -share * np.log2(share), n),
        }


def measured(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, COUNTS, script, MEASURES) of the whole text of every row.

    A text without words (null, empty, blank) counts 0 everywhere, has the
    script "none" and null for the two shares of its tokens. ``model_file``
    is a SentencePiece model on the driver.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.select(id_col).schema
    for name in (*COUNTS, "script", *MEASURES):
        kind = kind.add(name, LongType() if name in COUNTS else StringType() if name == "script" else DoubleType())

    def run(batches):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for span in slices(texts):
                out = measure(texts[span], model)
                columns = [pa.array(np.asarray(out[c]), pa.int64(), safe=False) if c in COUNTS else pa.array(out[c], from_pandas=True) for c in kind.names[1:]]
                yield pa.record_batch([batch.column(0).slice(span.start, len(columns[0])), *columns], kind.names)

    return rows.mapInArrow(run, kind)


def fits_bands(bands: dict[str, Band] = BANDS):
    """Whether a measured row lies in the bands of its script; a row without tokens doesn't."""
    fits = F.lit(False)
    for name, b in bands.items():
        inside = F.col("chars_per_token").between(b.least_chars, b.most_chars) & (F.col("byte_share") <= b.most_bytes) & (F.col("token_entropy") >= b.least_entropy)
        fits = F.when(F.col("script") == name, inside).otherwise(fits)
    return F.coalesce(fits, F.lit(False))
