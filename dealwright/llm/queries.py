"""Queries that run each corpus operator with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, octet_length, size

from dealwright.llm import pieces, pii_formats, secret_scan
from dealwright.llm.expressions import span_report, text_or_empty
from dealwright.llm.language import fit_language_model, identify_languages
from dealwright.llm.mixing import MixSettings, cycling_weights, mix_report
from dealwright.llm.near_duplicates import (
    SimilaritySettings,
    find_near_duplicate_groups,
)
from dealwright.llm.pii import detect_pii, fit_tagger
from dealwright.llm.pii_examples import generate_training_examples
from dealwright.llm.quality import assess_quality, fit_references
from dealwright.llm.site_templates import extract_main_text
from dealwright.llm.tables import read_corpus, tokenizer_path
from dealwright.llm.token_counts import count_tokens
from dealwright.llm.top_k import quantize, top_k_inner_products

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

SOURCE_WEIGHTS = (5, 2, 1)
MIX = MixSettings(budget=1.5, max_epochs=2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of fixed-format matches, plus all spans."""
    pii_df = detect_pii(
        read_corpus(spark, data_dir), fit_tagger(generate_training_examples(spark))
    )
    return pii_df.select(
        "doc_id", *span_report(col("personal_data"), pii_formats.FORMAT_KINDS)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, with the site template removed."""
    extracted_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_template_subtrees")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filters, with the underlying metrics."""
    docs = read_corpus(spark, data_dir)
    return assess_quality(docs.select("doc_id", "text"), fit_references(docs)).drop(
        "text"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the input text."""
    model_file = tokenizer_path(SENTENCEPIECE_MODEL)
    decoded_df = pieces.decode(
        pieces.encode(read_corpus(spark, data_dir), model_file), model_file
    )
    return decoded_df.select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a data mix 1.5 times the corpus size."""
    return mix_report(
        read_corpus(spark, data_dir), cycling_weights(*SOURCE_WEIGHTS), MIX
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts_df = count_tokens(
        read_corpus(spark, data_dir), tokenizer_path(BYTE_PAIR_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for every 50th embedding, excluding itself."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-format matches, plus all spans."""
    secrets_df = secret_scan.scan_secrets(read_corpus(spark, data_dir))
    return secrets_df.select(
        "doc_id", *span_report(col("secrets"), secret_scan.FORMAT_KINDS)
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% Jaccard similarity over 3-word shingles."""
    settings = SimilaritySettings(shingle_words=3, percent=85)
    return find_near_duplicate_groups(read_corpus(spark, data_dir), settings)
