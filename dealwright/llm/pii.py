"""PII detection using regex patterns and a conditional random field (CRF) over word shapes.

The CRF is trained on a small labelled dataset. Its size is fixed by the number of word shapes, and
it tags all lines in a batch together, so detection requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    make_valid_utf8,
    struct,
    upper,
    xxhash64,
)

from dealwright.llm.batches import make_batch_udf
from dealwright.llm.crf import LinearChainCRF, fit_crf
from dealwright.llm.expressions import (
    SPANS_SCHEMA,
    redact,
    text_or_empty,
    with_struct_fields,
)
from dealwright.llm.pii_formats import format_spans
from dealwright.llm.word_shapes import NUM_FEATURES, Tokens

# Decoding takes one step per token of the longest line, so larger batches amortise that cost.
BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class PiiTagger:
    """BIO tagger: label 0 is outside, 2k + 1 begins a span of kind k, and 2k + 2 continues it."""

    kinds: list[str]
    chain: LinearChainCRF

    def spans(self, text: Column) -> Column:
        return make_batch_udf(self._find, f"spans {SPANS_SCHEMA}", BATCH_BYTES)(text)[
            "spans"
        ]

    def _find(self, texts: pa.Array) -> list[list]:
        return [
            list(
                map(
                    _merge_spans, map(format_spans, texts.to_pylist()), self._tag(texts)
                )
            )
        ]

    def _tag(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        tokens = Tokens(texts)
        labels = self.chain.decode(tokens.features(), tokens.line_lengths)
        kind_ids = (labels - 1) >> 1
        is_continuation = (labels & 1 == 0) & (kind_ids == np.roll(kind_ids, 1))
        is_continuation[tokens.line_offsets[:-1]] = False
        first_tokens = np.flatnonzero((labels > 0) & ~is_continuation)
        last_tokens = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        rows = (
            np.searchsorted(
                tokens.text_offsets, tokens.starts[first_tokens], side="right"
            )
            - 1
        )
        starts = (tokens.starts[first_tokens] - tokens.text_offsets[rows]).tolist()
        ends = (tokens.ends[last_tokens] - tokens.text_offsets[rows]).tolist()
        spans_by_row = [[] for _ in range(len(texts))]
        for row, kind_id, start, end in zip(rows, kind_ids[first_tokens], starts, ends):
            spans_by_row[row].append((self.kinds[kind_id], start, end))
        return spans_by_row


def detect_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``personal_data`` with the ``kind``, ``start`` and ``end`` of each PII span in ``text``.

    Regex matches for ``email``, ``ip``, ``card`` and ``phone`` are always reported. The tagger adds
    spans of its own kinds unless a regex match covers them. Spans are sorted by start offset, then
    by kind in the order above, with the tagger's kinds last.

    Null or empty text yields no spans, and long text is not truncated. Every row is scanned
    independently, including duplicates. An existing ``personal_data`` column is overwritten.
    """
    return with_struct_fields(
        docs, struct(tagger.spans(text_or_empty()).alias("personal_data"))
    )


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``.

    Where spans overlap, the first takes precedence. All rows, other columns and null texts are
    preserved.
    """
    detected = detect_pii(docs.select("text", struct("*").alias("row")), tagger)
    redacted_text = redact(
        make_valid_utf8("text"),
        col("personal_data"),
        lambda kind: concat(lit("["), upper(kind), lit("]")),
    )
    return detected.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def fit_tagger(training_df: DataFrame, sample_rows: int = 5000) -> PiiTagger:
    """Train a tagger on short ``text`` rows labelled with ``spans`` (null means no spans).

    At most ``sample_rows`` rows are used, sampled by text hash so that training is reproducible.
    Spans with a null field are ignored. A tagger trained without spans adds none of its own.
    """
    examples = training_df.select(text_or_empty().alias("text"), "spans")
    sample = examples.orderBy(xxhash64("text"), "spans").limit(sample_rows).toArrow()
    tokens = Tokens(sample["text"].combine_chunks())
    spans = [
        (
            span["kind"],
            min(row_start + span["start"], row_end),
            min(row_start + span["end"], row_end),
        )
        for row_spans, row_start, row_end in zip(
            sample["spans"].to_pylist(), tokens.text_offsets, tokens.text_offsets[1:]
        )
        for span in row_spans or ()
        if span and None not in span.values()
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    labels = np.zeros(len(tokens.starts), np.int64)
    for kind, start, end in spans:
        span_labels = labels[slice(*np.searchsorted(tokens.starts, [start, end]))]
        span_labels[:] = 2 * kinds.index(kind) + 2
        span_labels[:1] -= 1
    shape = (NUM_FEATURES, 2 * len(kinds) + 1)
    return PiiTagger(
        kinds, fit_crf(tokens.features(), labels, tokens.line_lengths, shape)
    )


def _merge_spans(regex_spans: list[tuple], crf_spans: list[tuple]) -> list[tuple]:
    merged = []
    max_end = 0
    regex_span_set = set(regex_spans)
    for span in sorted(
        dict.fromkeys(regex_spans + crf_spans), key=lambda span: span[1]
    ):
        if span in regex_span_set or span[2] > max_end:
            merged.append(span)
            max_end = max(max_end, span[2])
    return merged
