import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dealwright.llm import queries
from dealwright.llm.quality import (
    assess_quality,
    fit_references,
    jensen_shannon_distance,
    filter_quality_documents,
)
from dealwright.llm.tables import read_corpus
from tests.helpers import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose, table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = len(
        {
            i + k
            for i, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for k in range(3)
        }
    )
    symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len({*lines}),
        repeated,
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (lang, prose(seed, 300, lang))
        for lang in ("en", "de", "ru")
        for seed in range(20)
    ]
    rows += [("twin", text) for lang, text in rows if lang == "en"]
    rows += [("xx", None), (None, "")]
    return fit_references(table(spark, rows, "lang string, text string"))


def test_counts_match_reference_implementation(spark, references):
    rng = random.Random(3)
    fragments = ["a ", "b ", "c\n", "#<é> ", "\t", "\n", "😀"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 150))) for _ in range(100)]
    boundary_cases = [
        " ".join(map(str, [*range(25), *range(n)])) for n in (24, 25, 74, 75)
    ]
    texts += [*EDGE_CASE_TEXTS, *boundary_cases, prose(1, 200_000), "x " * 50_000]
    assessed_df = assess_quality(documents(spark, texts), references)
    actual_counts = [
        row[1:] for row in collect_sorted_rows(assessed_df, "doc_id", *COUNT_COLUMNS)
    ]
    assert actual_counts == [reference_counts(text) for text in texts]


def test_histogram_checks_accept_prose_and_reject_low_quality_text(spark, references):
    words = prose(99, 400).split()
    texts = {
        "english": prose(99),
        "russian": prose(99, 60, "ru"),
        "with numbers": prose(98, 55) + " 1234567890123456 and 99.99.99.99",
        "shouting": prose(99, 80).upper(),
        "symbols": "### ".join(words[:80]),
        "keywords": " ".join(word for word in words if len(word) > 4),
    }
    assessed_df = assess_quality(documents(spark, texts.values()), references)
    rows = dict(zip(texts, sorted(assessed_df.collect())))
    assert [name for name in rows if rows[name].kept] == [
        "english",
        "russian",
        "with numbers",
    ]
    assert not any(row.base_failed for row in rows.values())
    assert (rows["english"].nearest_lang, rows["russian"].word_distance) == ("en", None)
    assert rows["keywords"].char_distance < 0.15 < rows["symbols"].char_distance


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 2], [2, 4]), ([1, 0], [0, 5]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    row = (
        spark.range(1)
        .select(*(jensen_shannon_distance(*map(lit, p)) for p in pairs))
        .first()
    )
    assert row[:3] == pytest.approx((0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))))
    assert row[3] is None


def test_applies_only_count_rules_without_references(spark):
    assert fit_references(table(spark, [], "lang string, text string")) == []
    assessed_df = assess_quality(documents(spark, [prose(1).upper(), "short"]), [])
    assert in_order(assessed_df, "kept") == [True, False]


def test_filter_returns_rows_unchanged(spark):
    valid_rows = [(seed, None, prose(seed), False, "mine") for seed in range(9)]
    rows = [
        *valid_rows,
        valid_rows[0],
        (20, None, prose(20).upper(), True, ""),
        (21, None, None, True, ""),
    ]
    docs_df = table(
        spark, rows, "doc_id long, lang string, text string, kept boolean, row string"
    )
    assert collect_sorted_rows(filter_quality_documents(docs_df)) == [
        valid_rows[0],
        *valid_rows,
    ]


def test_plan_has_no_python_udfs_or_shuffles(spark, small_corpus, references, capsys):
    filtered_df = assess_quality(read_corpus(spark, small_corpus), references).filter(
        "kept"
    )
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(filtered_df, capsys)
    )


def test_query_matches_sample_corpus_labels(spark, small_corpus):
    labels_df = read_corpus(spark, small_corpus, "labels")
    joined_df = queries.quality_verdicts(spark, small_corpus).join(labels_df, "doc_id")
    predictions_and_labels = collect_sorted_rows(
        joined_df.filter("NOT base_failed"), "kept", "quality"
    )
    assert set(predictions_and_labels) == {(True, 1), (False, 0)}
