import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealwright.llm import queries
from dealwright.llm.tables import read_corpus, tokenizer_path
from dealwright.llm.token_counts import BytePairModel, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose

TOKENIZER = tokenizer_path(queries.BYTE_PAIR_TOKENIZER)

FRAGMENTS = [*" \n\t'.-0aAé文😀 ՘", "  ", "s", "ll", "re", "the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library_counts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda texts: [
        len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts
    ]


@pytest.fixture(scope="module")
def model():
    return BytePairModel(TOKENIZER)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_counts_match_tokenizers_library_for_any_batch(model, library_counts, texts):
    assert model.count(pa.array(texts))[0].tolist() == library_counts(texts)


def test_handles_null_empty_and_very_long_texts(spark, library_counts):
    long_word = "".join(
        random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=100_000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_001,
        "=" * 99_999,
        " " * 50_000,
        long_word,
        prose(1, 100_000),
    ]
    counts_df = count_tokens(documents(spark, texts), TOKENIZER)
    assert in_order(counts_df, "n_tokens") == library_counts(texts)


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairModel(tokenizer_path("word_bpe_49k.json"))


def test_query_counts_tokens_in_sample_corpus(spark, small_corpus, library_counts):
    texts = in_order(read_corpus(spark, small_corpus), "text")
    expected = [
        (len(t.encode()), n, n > 512) for t, n in zip(texts, library_counts(texts))
    ]
    rows = sorted(queries.token_counts(spark, small_corpus).collect())
    assert [row[1:] for row in rows] == expected
