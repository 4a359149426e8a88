"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed in Spark over all labelled rows. The model is trained on a
bounded sample that is vectorized in Spark, then applied to all rows without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from dealwright.llm.batches import make_batch_udf, iter_chunk_slices, code_points
from dealwright.llm.expressions import text_or_empty, with_struct_fields
from dealwright.llm.ftrl import FtrlLearner, fit_temperature, log_softmax
from dealwright.session import broadcast_if_small, materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"

MAX_NGRAM_LENGTH = 3
HASH_BITS = 18
NUM_FEATURES = 2**HASH_BITS
# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_FACTOR = np.uint32(0x9E3779B9)

# Every fifth sampled row of each language is held out for calibration.
CALIBRATION_STEP = 5
EPOCHS = 2
MIN_UPDATES = 1000


@dataclass(frozen=True)
class LanguageModel:
    """A classifier with at most `NUM_FEATURES` weights per language, regardless of corpus size."""

    languages: list[str]
    idf: np.ndarray
    used_features: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> list:
        offsets, features, values = tf_idf(texts, self.idf)
        feature_to_index = np.full(NUM_FEATURES, -1, np.int32)
        feature_to_index[self.used_features] = np.arange(len(self.used_features))
        active = np.flatnonzero(feature_to_index[features] >= 0)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))[active]
        weight_indices, values = feature_to_index[features[active]], values[active]
        logits = [
            np.bincount(rows, values * w[weight_indices], len(texts))
            for w in self.weights.T
        ]
        probabilities = np.exp(log_softmax(np.stack(logits, axis=1) / self.temperature))
        predictions = pa.array(self.languages).take(probabilities.argmax(axis=1))
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN)
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, probabilities.max(axis=1), 0.0),
        ]


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as do all rows if ``model`` is
    None. Ties go to the language that sorts first. Every row is scored, including duplicates, and
    existing columns with either name are overwritten.
    """
    if model is None:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    predict_udf = make_batch_udf(model.predict, "lang_pred string, score double")
    return with_struct_fields(docs, predict_udf(text_or_empty()))


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 5000,
    sample_bytes: int = 64 * 2**20,
    l1: float = 0.02,
    l2: float = 0.01,
) -> LanguageModel | None:
    """Fit a classifier on ``text`` and ``lang``, or return None if no labelled text has a letter.

    The weights are fitted on at most ``sample_rows`` untruncated texts with an expected total size
    of at most ``sample_bytes``. Both limits are split equally across languages. Rows are sampled
    by a hash of their text, so duplicates count once and reruns are deterministic.
    """
    labelled_df = labelled_df.select("lang", text_or_empty().alias("text"))
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    idf = _inverse_document_frequencies(labelled_df)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        offsets, *columns = tf_idf(texts, idf)
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    vectorize_udf = make_batch_udf(
        vectorize, "features array<int>, values array<float>"
    )
    sample = _balanced_sample(labelled_df, sample_rows, sample_bytes)
    sample = (
        with_struct_fields(sample, vectorize_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    return _train(sample, idf, l1, l2) if len(sample) else None


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams in each lowercased text, returning CSR (offsets, features, counts)."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    points, offsets = code_points(padded)
    key_type = np.min_scalar_type(len(texts) << HASH_BITS)
    row_start_keys = np.arange(len(texts) + 1, dtype=key_type) << HASH_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], np.diff(offsets))
    hashes, keys = np.ones(len(points), np.uint32), []
    for shift in range(MAX_NGRAM_LENGTH):
        num_ngrams = len(points) - shift
        hashes = (hashes[:num_ngrams] ^ points[shift:]) * HASH_FACTOR
        is_same_row = row_prefixes[:num_ngrams] == row_prefixes[shift:]
        keys.append(
            (row_prefixes[:num_ngrams] | hashes >> (32 - HASH_BITS))[is_same_row]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (
        np.searchsorted(unique_keys, row_start_keys),
        (unique_keys % NUM_FEATURES).astype(np.int32),
        counts,
    )


def tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized, sublinear TF-IDF vectors as CSR (offsets, features, values)."""
    offsets, features, counts = ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values**2, offsets[:-1]))
    return offsets, features, values / np.repeat(norms, np.diff(offsets))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for row_slice in iter_chunk_slices(batch["text"]):
                counts[:-1] += np.bincount(
                    ngram_counts(batch["text"][row_slice])[1], minlength=NUM_FEATURES
                )
        observed_features = np.flatnonzero(counts)
        yield pa.record_batch(
            {"feature": observed_features, "documents": counts[observed_features]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "feature long, documents long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.ones(NUM_FEATURES + 1)
    counts[totals["feature"].to_numpy()] += totals["documents"].to_numpy()
    return (1 + np.log(counts[-1] / counts[:-1])).astype(np.float32)


def _balanced_sample(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    hashed_df = labelled_df.withColumn("draw", xxhash64("text", "lang"))
    doc_sizes_df = hashed_df.select("lang", "draw", octet_length("text").alias("bytes"))
    distinct_df = materialize(doc_sizes_df.distinct())
    lang_stats_df = materialize(
        distinct_df.groupBy("lang").agg(
            count("*").alias("rows"), F.sum("bytes").alias("total")
        )
    )
    fraction = least(max_rows / col("rows"), max_bytes / col("total")) / max(
        lang_stats_df.count(), 1
    )
    sampled_keys_df = (
        distinct_df.join(broadcast_if_small(lang_stats_df), "lang")
        .filter(pmod("draw", lit(2**48)) < fraction * 2**48)
        .select("draw")
        .orderBy("draw")
        .limit(max_rows)
    )
    return hashed_df.join(
        broadcast(sampled_keys_df), "draw", "left_semi"
    ).dropDuplicates(["draw"])


def _train(sample: pa.Table, idf: np.ndarray, l1: float, l2: float) -> LanguageModel:
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    features = sample["features"].to_numpy()
    values = sample["values"].to_numpy()
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        rows = np.flatnonzero(labels == label)
        is_holdout[rows[CALIBRATION_STEP - 1 :: CALIBRATION_STEP]] = True

    learner = FtrlLearner(NUM_FEATURES, len(languages), l1, l2)
    train_rows = np.flatnonzero(~is_holdout)
    rng = np.random.default_rng(0)
    for _ in range(max(EPOCHS, math.ceil(MIN_UPDATES / len(train_rows)))):
        for row in rng.permutation(train_rows):
            learner.learn(features[row], values[row], labels[row])

    logits = [
        values[row] @ learner.weights(features[row])
        for row in np.flatnonzero(is_holdout)
    ]
    temperature = fit_temperature(np.array(logits), labels[is_holdout])
    used_features = learner.used_features()
    return LanguageModel(
        languages.tolist(),
        idf,
        used_features,
        learner.weights(used_features),
        temperature,
    )
