import os
import random

import pytest

from boundshift.llm import token_counts


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_counts_as_the_library(spark, model_file, prose):
    from sentencepiece import SentencePieceProcessor

    dice = random.Random(3)
    odd = ["a", "The", " ", "  ", "\n", "\r", "\t", "▁", "é", "é", " ", "　", "<s>", "</s>", "<0x0A>", "\x00", "\U0001f600", "漢字", "ing", ";", "//"]
    texts = ["".join(dice.choice(odd) for _ in range(dice.randint(1, 40))) for _ in range(3000)]
    texts += [prose(2000), "x" * 50_000, " " * 1000, "\n" * 1000, None, "", " ", "same text", "same text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n_tokens long, text string").withColumnRenamed("n_tokens", "id")
    got = {r["id"]: r["n_tokens"] for r in token_counts.with_token_counts(docs, model_file).collect()}
    model = SentencePieceProcessor(model_file=model_file)
    assert got == {i: len(model.encode(t)) if t else 0 for i, t in enumerate(texts)}


def test_counts_do_not_depend_on_the_tables(spark, model_file, monkeypatch):
    docs = spark.createDataFrame([("some words and more words",), ("words",)], "text string")
    usual = token_counts.with_token_counts(docs, model_file).collect()
    monkeypatch.setattr(token_counts, "frequent_pieces", lambda docs, text_col: [])
    assert token_counts.with_token_counts(docs, model_file).collect() == usual
    assert token_counts.with_token_counts(docs.limit(0), model_file).collect() == []
