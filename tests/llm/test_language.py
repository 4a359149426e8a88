import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from dealwright.llm import queries
from dealwright.llm.ftrl import fit_temperature, log_softmax
from dealwright.llm.language import fit_language_model, identify_languages, ngram_counts
from dealwright.llm.tables import read_corpus
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, prose, table

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(spark):
    sizes = {"en": 200, "de": 20, "ru": 6}
    rows = [
        (lang, prose(seed, 40, lang))
        for lang, size in sizes.items()
        for seed in range(size)
    ]
    invalid_rows = [(None, "words"), ("xx", None), ("yy", "12")]
    return table(spark, [*rows, *rows[:1] * 100, *invalid_rows], LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_rows=90)


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["", "Abab", "é", "abab"]
    offsets, features, counts = ngram_counts(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = f" {text.lower()} "
        ngrams = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts[start:end]) == sorted(ngrams.values())
    assert features[offsets[1] : offsets[2]].tolist() == features[offsets[3] :].tolist()


def test_identifies_rare_languages_and_handles_edge_case_texts(spark, model):
    mostly_german = prose(7, 50, "en") + " " + prose(7, 150_000, "de")
    texts = [*(prose(999, 15, lang) for lang in ("en", "de", "ru")), mostly_german]
    predictions_df = identify_languages(
        documents(spark, [*texts, None, "", " 12 😀!"]), model
    )
    rows = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert model.languages == ["de", "en", "ru"]
    assert [row[1] for row in rows] == ["en", "de", "ru", "de", "und", "und", "und"]
    assert all(0.5 < row[2] <= 1 for row in rows[:4]) and all(
        row[2] == 0 for row in rows[4:]
    )


def test_l1_penalty_zeroes_weights_and_ties_resolve_to_first_language(labelled, model):
    regularized_model = fit_language_model(labelled, sample_rows=90, l1=1e6)
    assert len(regularized_model.used_features) == 0 < len(model.used_features)
    languages, scores = regularized_model.predict(pa.array(["anything"]))
    assert (languages[0].as_py(), scores[0].as_py()) == ("de", pytest.approx(1 / 3))


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(documents(spark, ["text"]), empty_model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0.0)]


def test_query_is_accurate_without_leaking_held_out_labels(
    spark, small_corpus, tmp_path
):
    docs_df = read_corpus(spark, small_corpus)
    true_labels = dict(collect_sorted_rows(docs_df, "doc_id", "lang"))
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_lang = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs_df.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = [
        row for row in queries.languages(spark, str(tmp_path)).collect() if row.held_out
    ]
    assert sorted(row.doc_id for row in rows) == held_out_ids
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) >= 0.97
