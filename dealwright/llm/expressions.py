"""Native column expressions for word splitting, prefix scans and spans. None uses a Python UDF."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    inline,
    lit,
    log2,
    make_valid_utf8,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"


def text_or_empty(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    # Splitting on a single character is twice as fast as matching each word.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise re-evaluate it at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names.

    The struct is evaluated once per row, even if a downstream filter reads its fields.
    """
    fields = inline(array(struct))
    new_columns = {name.lower() for name in df.select(fields).columns}
    other_columns = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in new_columns
    ]
    return df.select(*(f"`{name}`" for name in other_columns), fields)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with ``combine``, in O(log n) passes over the array."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        return let(
            F.pow(2, exponent).cast("int"),
            lambda stride: transform(
                acc,
                lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(
                    x
                ),
            ),
        )

    def scan(items: Column) -> Column:
        exponents = sequence(lit(0), log2(size(items) + 1).cast("int"))
        return aggregate(exponents, items, scan_step)

    return let(values, scan)


def span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return counts per base kind, a hash of the base spans and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def redact(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """Replace each span with ``marker(kind)``, using a single marker for overlapping spans.

    ``spans`` must be sorted by start offset.
    """

    def replace_spans(bound_spans: Column, chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def replace_span(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            fragment = concat(slice_text(prev_end, span["start"]), marker(span["kind"]))
            return when(span["start"] >= prev_end, fragment)

        tail = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(bound_spans, replace_span), ""), tail)

    def redact_if_needed(bound_spans: Column) -> Column:
        redacted = let(
            split(text, ""),
            lambda chars: let(
                prefix_scan(bound_spans["end"], greatest),
                lambda max_ends: replace_spans(bound_spans, chars, max_ends),
            ),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)
