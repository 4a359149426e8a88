"""Tests for behavior shared by all row-level operators that add columns."""

import pytest
from pyspark.sql.functions import col, lit

from dealwright.llm import queries
from dealwright.llm.language import fit_language_model, identify_languages
from dealwright.llm.pieces import encode
from dealwright.llm.pii import detect_pii
from dealwright.llm.quality import assess_quality
from dealwright.llm.secret_scan import scan_secrets
from dealwright.llm.tables import tokenizer_path
from dealwright.llm.token_counts import count_tokens
from tests.llm.corpus import documents, table


@pytest.fixture(scope="module")
def operators(spark, tagger):
    """Return the operators, each keyed by one of its output columns."""
    language_model = fit_language_model(
        table(spark, [("en", "word")], "lang string, text string")
    )
    return {
        "personal_data": lambda df: detect_pii(df, tagger),
        "n_words": lambda df: assess_quality(df, []),
        "token_ids": lambda df: encode(df, tokenizer_path(queries.SENTENCEPIECE_MODEL)),
        "lang_pred": lambda df: identify_languages(df, language_model),
        "n_tokens": lambda df: count_tokens(
            df, tokenizer_path(queries.BYTE_PAIR_TOKENIZER)
        ),
        "secrets": scan_secrets,
    }


@pytest.mark.parametrize(
    "added",
    ["personal_data", "n_words", "token_ids", "lang_pred", "n_tokens", "secrets"],
)
def test_handles_duplicates_nulls_invalid_utf8_column_collisions_and_empty_input(
    spark, operators, added
):
    rows = [
        (1, b"twice"),
        (1, b"twice"),
        (None, b"twice"),
        (2, b"not \xff UTF-8"),
        (3, None),
    ]
    docs_df = table(spark, rows, "doc_id long, raw binary").withColumns(
        {
            "text": col("raw").cast("string"),
            added.upper(): lit("old"),
            "a.b`": lit("own"),
        }
    )
    result = operators[added](docs_df).drop("text").collect()
    assert sorted(map(repr, (row[:3] for row in result))) == sorted(
        repr((*r, "own")) for r in rows
    )
    assert len({repr(row[added]) for row in result if row.raw == b"twice"}) == 1
    assert all("old" not in tuple(row) for row in result)
    assert operators[added](documents(spark, [])).collect() == []
