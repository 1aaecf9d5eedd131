"""Languages of the words in a text, by a linear-chain conditional random field.

A sentence is a chain of words. Each word votes for the languages by its
spelling as a whole, its first and last letters, its letter n-grams and the
lexicon it stands in; learned transitions say how likely the language stays or switches from word
to word. Forward-backward gives every word a probability for each language,
also in text that switches between them, and a document its shares.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boundshift.llm.shingles import mix, text_slices, word_fingerprints
from boundshift.session import written

# About so many labelled documents of each language are learned from.
TRAIN_DOCS = 150

# Buckets of the hashed features, as a power of two.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS

# A third of the training chains switch to another language's sentence half-way.
SWITCH_SHARE = 1 / 3

EPOCHS, RATE, DECAY = 20, 0.15, 1e-6

# Words of letters with their accents and vowel signs, and the marks that end a sentence.
PIECES = regex.compile(r"\p{L}[\p{L}\p{M}]*|[.!?\n]")
UNKNOWN = "und"

# A word is in the lexicon of a language that has so many of its occurrences, as a number and as a share.
LEXICON_TIMES, LEXICON_SHARE = 4, 0.9

# A task forgets its known words when they have this many letters.
KNOWN_LETTERS = 1_000_000


def features(words: list[str], lexicon: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(word, bucket) of all features: each word itself, its affixes of up to three letters, its letter n-grams and its lexicon.

    A word stands between two marks, so that the affixes are the n-grams with
    a mark. Each lexicon has a bucket of its own behind the hashed ones.
    """
    letters = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.cumsum(letters == ord("<")) - 1
    owners, buckets = [np.arange(len(words))], [word_fingerprints([" ".join(words)])[0]]
    gram = mix(letters + np.uint64(1))
    for n in (2, 3, 4):
        gram = mix(gram[:-1] + letters[n - 1 :])
        inside = owner[: len(gram)] == owner[n - 1 :]
        owners.append(owner[: len(gram)][inside])
        buckets.append(gram[inside])
    hashed = (np.concatenate(buckets) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    listed = [(i, BUCKETS + lexicon[w]) for i, w in enumerate(words) if w in lexicon]
    listed = np.array(listed, np.int64).reshape(-1, 2)
    return np.concatenate([*owners, listed[:, 0]]), np.concatenate([hashed, listed[:, 1]])


def summed(weights: np.ndarray, owner: np.ndarray, bucket: np.ndarray, words: int) -> np.ndarray:
    """The votes of each word: the weights of its features, added up."""
    return np.stack([np.bincount(owner, column[bucket], words) for column in weights.T], axis=1)


def chains(text: str | None) -> list[list[str]]:
    """The words of each sentence or line, in lower case."""
    out: list[list[str]] = [[]]
    for piece in PIECES.findall((text or "").lower()):
        if piece in ".!?\n":
            if out[-1]:
                out.append([])
        else:
            out[-1].append(piece)
    return out if out[-1] else out[:-1]


def forward_backward(votes: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the labels of every word, and the expected number of each transition.

    ``votes`` holds the words of all chains in order. All chains take a step
    together, the longest first, so that those still running are the first.
    """
    begins = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = begins[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    scale = np.exp(votes - votes.max(axis=1, keepdims=True))
    step = np.exp(moves)
    ahead, behind, moved = np.empty_like(scale), np.ones_like(scale), np.zeros_like(moves)
    for t, n in enumerate(running):
        at = begins[:n] + t
        now = scale[at] if t == 0 else (ahead[at - 1] @ step) * scale[at]
        ahead[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(running) - 1, 0, -1):
        at = begins[: running[t]] + t
        after = behind[at] * scale[at]
        before = after @ step.T
        moved += ((ahead[at - 1] / (ahead[at - 1] * before).sum(axis=1, keepdims=True)).T @ after) * step
        behind[at - 1] = before / before.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), moved


@dataclass
class Model:
    """Feature weights and transitions for the languages; without any it predicts none."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    lexicon: dict[str, int] = field(default_factory=dict)
    known: dict[str, int] = field(default_factory=dict)
    letters: int = 0
    votes: list[np.ndarray] = field(default_factory=list)

    def word_votes(self, words: list[str]) -> np.ndarray:
        if self.letters >= KNOWN_LETTERS:
            self.known, self.letters, self.votes = {}, 0, []
        fresh = [w for w in set(words) if w not in self.known]
        if fresh:
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            self.letters += sum(map(len, fresh))
            self.votes.append(summed(self.weights, *features(fresh, self.lexicon), len(fresh)))
        if len(self.votes) > 1:
            self.votes = [np.concatenate(self.votes)]
        return self.votes[0][np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """The share of each language in the words of each text; 0 everywhere without words."""
        cut = [chains(t) for t in texts]
        out = np.zeros((len(texts), len(self.languages)))
        words = [w for own in cut for chain in own for w in chain]
        if words and self.languages:
            of_words, _ = forward_backward(self.word_votes(words), np.array([len(c) for own in cut for c in own]), self.moves)
            counts = np.array([sum(map(len, own)) for own in cut])
            full = np.flatnonzero(counts)
            out[full] = np.add.reduceat(of_words, (np.cumsum(counts) - counts)[full]) / counts[full, None]
        return out


def lexicons(words: list[str], marks: list[int]) -> dict[str, int]:
    """The words that hardly any language but one uses, with that language."""
    both, alone = Counter(zip(words, marks)), Counter(words)
    return {w: label for (w, label), n in both.items() if n >= LEXICON_TIMES and n >= LEXICON_SHARE * alone[w]}


def fit(texts: list[str], labels: list[str], seed: int = 1) -> Model:
    """Learn from texts in one language each, by the gradient of the chains' likelihood."""
    languages, dice = sorted(set(labels)), random.Random(seed)
    pool = [[c for t, own in zip(texts, labels) if own == name for c in chains(t)] for name in languages]
    words, marks, lengths = [], [], []
    for label, own in enumerate(pool):
        for chain in own:
            other = dice.randrange(len(languages))
            tail = dice.choice(pool[other]) if dice.random() < SWITCH_SHARE and pool[other] else []
            head = chain[: max(1, len(chain) // 2)] if tail else chain
            tail = tail[len(tail) // 2 :]
            words += head + tail
            marks += [label] * len(head) + [other] * len(tail)
            lengths.append(len(head) + len(tail))
    size = BUCKETS + len(languages)
    model = Model(languages, np.zeros((size, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32), lexicons(words, marks))
    if not words:
        return Model([], model.weights, model.moves)
    numbers: dict[str, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    owner, bucket = features(list(numbers), model.lexicon)
    marks, lengths = np.array(marks), np.array(lengths)
    inner = np.ones(len(marks), bool)
    inner[np.cumsum(lengths) - lengths] = False
    seen = np.zeros_like(model.moves)
    np.add.at(seen, (marks[:-1][inner[1:]], marks[1:][inner[1:]]), 1)
    truth = np.eye(len(languages), dtype=np.float32)[marks]
    past, past_moves = np.full_like(model.weights, 1e-8), np.full_like(model.moves, 1e-8)
    for _ in range(EPOCHS):
        votes = summed(model.weights, owner, bucket, len(numbers))[word]
        guess, moved = forward_backward(votes, lengths, model.moves)
        for k in range(len(languages)):
            of_word = np.bincount(word, truth[:, k] - guess[:, k], len(numbers))
            slope = np.bincount(bucket, of_word[owner], size) / len(word) - DECAY * model.weights[:, k]
            past[:, k] += slope**2
            model.weights[:, k] += RATE * slope / np.sqrt(past[:, k])
        slope = (seen - moved) / len(word)
        past_moves += slope**2
        model.moves += RATE * slope / np.sqrt(past_moves)
    return model


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str, allowed: Column) -> tuple[list[str], list[str]]:
    """Texts and labels of about TRAIN_DOCS allowed rows of each language, drawn by a hash of the id."""
    rows = docs.where(allowed & F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"), (F.pmod(F.xxhash64(id_col), F.lit(10**9)) / 10**9).alias("draw"))
    # As a table of its own, a row for each language, it is known to be small enough to broadcast.
    counts = written(rows.groupBy("label").agg((TRAIN_DOCS / F.count("*")).alias("rate")), "rates")
    drawn = rows.join(counts, "label").where("draw < rate").orderBy("draw", "text").select("label", "text").collect()
    return [r["text"] for r in drawn], [r["label"] for r in drawn]


def languages(docs: DataFrame, model: Model, text_col: str = "text", language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the main language of each text and its share of the words.

    A text without letters (null and empty ones too) is "und" with a score
    of 0, as is every text when nothing was labelled. Of languages with equal
    shares the first in the alphabet wins. Rows are judged one by one, so
    repeated ones get equal results. Columns that have one of the two names
    already are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.moves, model.lexicon))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Model(*shared.value)
        for batch in batches:
            names, tops = [], []
            for _, texts in text_slices(batch):
                shares = own.shares(texts)
                top = shares.max(axis=1, initial=0)
                best = shares.argmax(axis=1) if own.languages else top
                names += [own.languages[i] if s > 0 else UNKNOWN for i, s in zip(best, top)]
                tops.append(np.minimum(top, 1.0))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *tops]))], ["language", "share"])

    # Only the text goes to Python; the other columns stay where they are.
    guess = F.arrow_udf(run, "struct<language:string,share:double>")(F.col(text_col))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (language, score)]
    return docs.select(*kept, guess["language"].alias(language), guess["share"].alias(score))
