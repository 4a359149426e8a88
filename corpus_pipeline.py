"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet under
``spark.checkpoint.dir`` and read back as the next stage's input, so losing an executor only
recomputes part of one stage. Handling of nulls, duplicate rows and empty tables is defined by each
stage's operator. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from dealwright.llm.mixing import cycling_weights, mix_sources
from dealwright.llm.near_duplicates import drop_near_duplicates
from dealwright.llm.pieces import encode
from dealwright.llm.quality import filter_quality_documents
from dealwright.llm.queries import MIX, SENTENCEPIECE_MODEL, SOURCE_WEIGHTS
from dealwright.llm.secret_scan import redact_secrets
from dealwright.llm.tables import read_corpus, tokenizer_path
from dealwright.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or do not resemble prose in any language."""
    return filter_quality_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80 percent 5-word shingle similarity)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights. Each document keeps its id and appears up to twice."""
    return mix_sources(docs, cycling_weights(*SOURCE_WEIGHTS), MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token ids. Null or empty text has no tokens."""
    encoded = encode(docs, tokenizer_path(SENTENCEPIECE_MODEL))
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "token_ids", n_tokens)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
