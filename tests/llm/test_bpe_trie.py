import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from boundshift.llm.bpe_trie import Vocabulary, decoded, encoded

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both():
    with open(FILE, encoding="utf-8") as file:
        return Vocabulary(file.read()), Tokenizer.from_file(FILE)


def same(both, texts):
    own, other = both
    ids = own.encode(texts)
    expected = [e.ids for e in other.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == expected
    assert [own.decode(i) for i in ids] == [other.decode(e, skip_special_tokens=False) for e in expected]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aabthe in'sll  \n\t\r\x0b\x1c\x85\xa0 ​éß漢字🙂1½٣.,!#<|endoftext|>"), max_size=80), max_size=5))
def test_equal_to_the_tokenizers_library(both, texts):
    same(both, texts)


def test_special_tokens_and_long_words(both, prose):
    same(both, [None, "", "<|endoftext|>", "a<|endoftext|> <|endoftext|>", "a" * 20000, "=-" * 3000, " " * 999, prose(5000), prose(5000)])


def test_round_trip_in_spark(spark, prose):
    rows = [(1, prose(50)), (1, prose(50)), (2, None), (None, "é🙂"), (3, "")]
    tokens = encoded(spark.createDataFrame(rows, "doc_id long, text string"), FILE)
    got = [(r.doc_id, r.text) for r in decoded(tokens, FILE).collect()]
    assert sorted(got, key=str) == sorted([(i, t or "") for i, t in rows], key=str)
    assert encoded(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
