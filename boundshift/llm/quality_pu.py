"""A quality classifier learned from good examples and unlabelled text alone.

Known good documents are rare and known bad ones rarer, while unlabelled web
text is plentiful. If a share ``prior`` of it is good, the risk on bad
documents can be written without any: the risk of calling the unlabelled bad,
less that of calling the good ones bad. This difference can't be negative for
a true risk, so training bends back where it falls below zero instead of
fitting the noise. The share comes from the same two kinds of text: unlabelled
ones can't reach a score less often than the good ones among them do.

A text is described by the characters it is made of and by how often its
words and word pairs come again, whatever its language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from boundshift.llm.shingles import shingle_fingerprints, slices, word_fingerprints

# The share of good rows that ranks rows before the real one is known, and how sure the limits of the estimate are.
TRIAL_PRIOR, DOUBT = 0.1, 0.1

HIDDEN, EPOCHS, BATCHES, RATE, DECAY = 24, 60, 10, 0.01, 1e-4

# Characters counted one by one; others count as lower case, upper case, digits, white space or the rest.
MARKS = "\n .,;:!?'\"()[]{}-_/\\|#*$%&<>@=+~^"


def character_groups() -> np.ndarray:
    """The group of every character of the basic plane."""
    groups = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        c = chr(code)
        groups[code] = 4 if c.isspace() else 3 if c.isdigit() else 2 if c.isupper() else 1 if c.isalpha() else 0
    for i, c in enumerate(MARKS):
        groups[ord(c)] = 5 + i
    return groups


GROUPS = character_groups()
N_GROUPS = 5 + len(MARKS)


def described(texts: list[str | None]) -> np.ndarray:
    """The features of some texts: character shares, sizes, and the shares of different words, pairs and lines."""
    out = np.zeros((len(texts), N_GROUPS + 6))
    for span in slices(texts):
        own = [t or "" for t in texts[span]]
        sizes = np.array([len(t) for t in own])
        codes = np.frombuffer("".join(own).encode("utf-32-le", "surrogatepass"), np.uint32)
        of_text = np.repeat(np.arange(len(own)), sizes) * N_GROUPS + GROUPS[np.minimum(codes, len(GROUPS) - 1)]
        shares = np.bincount(of_text, minlength=len(own) * N_GROUPS).reshape(len(own), N_GROUPS) / np.maximum(sizes, 1)[:, None]
        words, begins = word_fingerprints(own)
        pairs, at = shingle_fingerprints(own, 2)
        counts = np.diff(begins)
        varied = [[len(np.unique(words[a:b])) / max(1, b - a), len(np.unique(pairs[c:d])) / max(1, d - c)] for a, b, c, d in zip(begins, begins[1:], at, at[1:])]
        lines = [(len(set(x)) / len(x), len(x)) for x in (t.split("\n") for t in own)]
        out[span] = np.column_stack([np.sqrt(shares), np.log1p(counts), sizes / np.maximum(counts, 1) / 10, varied, [x for x, _ in lines], np.log1p([n for _, n in lines])])
    return out


@dataclass
class Model:
    """A network with one hidden layer; the score is the probability of a good text."""

    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    def inner(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1])

    def scores(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.spread, -8, 8)
        return sigmoid(self.inner(x) @ self.layers[2] + self.layers[3])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 1) -> Model:
    """Minimise the non-negative risk of telling ``good`` from bad rows of ``unlabelled``.

    Without good or unlabelled rows every text scores the prior.
    """
    width, dice = good.shape[1], np.random.default_rng(seed)
    odds = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
    model = Model(np.zeros(width), np.ones(width), [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(odds)])
    if not len(good) or not len(unlabelled):
        return model
    model.mean, model.spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    model.layers[0], model.layers[2] = dice.normal(0, width**-0.5, (width, HIDDEN)), dice.normal(0, 0.1, HIDDEN)
    good, unlabelled = (np.clip((x - model.mean) / model.spread, -8, 8) for x in (good, unlabelled))
    first, second, step = [np.zeros_like(x) for x in model.layers], [np.zeros_like(x) for x in model.layers], 0
    for _ in range(EPOCHS):
        for p, u in zip(np.array_split(dice.permutation(len(good)), BATCHES), np.array_split(dice.permutation(len(unlabelled)), BATCHES)):
            if not len(p) or not len(u):
                continue
            x = np.concatenate([good[p], unlabelled[u]])
            hidden = model.inner(x)
            score = sigmoid(hidden @ model.layers[2] + model.layers[3])
            loss = -np.log1p(-np.minimum(score, 1 - 1e-12))  # of calling a row bad
            bad_risk = loss[len(p) :].mean() - prior * loss[: len(p)].mean()
            slope = np.concatenate([np.full(len(p), -prior / len(p)), np.full(len(u), 1 / len(u))]) * score
            if bad_risk < 0:
                slope = -slope
            else:
                slope[: len(p)] += prior / len(p) * (score[: len(p)] - 1)
            inward = np.outer(slope, model.layers[2]) * (1 - hidden**2)
            slopes = [x.T @ inward + DECAY * model.layers[0], inward.sum(axis=0), hidden.T @ slope + DECAY * model.layers[2], slope.sum()]
            step += 1
            for i, g in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                model.layers[i] = model.layers[i] - RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return model


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good rows among the ``unlabelled``, from scores of rows that the scoring model hasn't seen.

    If a part g of the good rows and a part u of the unlabelled ones reach a
    score, the share is at most u / g. The score with the lowest such limit
    counts, with room for chance in both parts, so that a few rows don't
    decide. With under two rows of a kind the share is one half.
    """
    if min(len(good), len(unlabelled)) < 2:
        return 0.5
    shares = []
    for half in (0, 1):
        model = fit(good[half::2], unlabelled[half::2], TRIAL_PRIOR)
        ours, others = (np.sort(model.scores(x[1 - half :: 2])) for x in (good, unlabelled))
        g, u = (1 - np.searchsorted(x, ours, "left") / len(x) for x in (ours, others))
        of_g, of_u = (np.sqrt(np.log(4 / DOUBT) / 2 / len(x)) for x in (ours, others))
        best = np.argmin((u + of_u) / np.maximum(g - of_g, 1e-9))
        shares.append(min(1.0, u[best] / g[best]))
    return float(np.mean(shares))


def learned(docs: DataFrame, labels: DataFrame, allowed: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
            good_docs: int = 3000, unlabelled_docs: int = 6000) -> Model:
    """Fit on samples of at most ``good_docs`` good and ``unlabelled_docs`` other rows, drawn by a hash of the id.

    ``allowed`` tells by the id which labels may be used. Only those of good
    documents are: what is bad shows in the unlabelled texts.
    """
    usable = labels.where(allowed & (F.col(label_col) == 1)).select(F.col(id_col).alias("doc"))
    draw, texts = F.xxhash64("doc"), docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))

    def sample(ids: DataFrame, most: int) -> np.ndarray:
        # At most ``most`` ids, so that they are small enough to broadcast.
        drawn = ids.select("doc").distinct().orderBy(draw, "doc").limit(most)
        own = texts.join(F.broadcast(drawn), "doc").dropDuplicates(["doc"]).orderBy(draw, "doc").select("text")
        return described([r["text"] for r in own.collect()])

    good, unlabelled = sample(usable, good_docs), sample(texts, unlabelled_docs)
    return fit(good, unlabelled, estimated_prior(good, unlabelled))


def scored(docs: DataFrame, model: Model, text_col: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good; null texts score as empty ones.

    A column with the name of the score is replaced.
    """
    rows = docs.drop(score)
    shared = docs.sparkSession.sparkContext.broadcast((model.mean, model.spread, model.layers))
    kind, place = StructType(rows.schema.fields + [StructField(score, DoubleType())]), rows.columns.index(text_col)

    def run(batches):
        own = Model(*shared.value)
        for batch in batches:
            out = own.scores(described(batch.column(place).to_pylist()))
            yield pa.record_batch([*batch.columns, pa.array(out, pa.float64())], schema=pa.schema([*batch.schema, (score, pa.float64())]))

    return rows.mapInArrow(run, kind)
