"""Helpers for reading corpus Parquet tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which should have at least the columns in `SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)
