"""Secret detection using known formats and sliding-window entropy.

All checks are row-level Spark expressions, so a scan requires no shuffle. Runtime is linear in the
text length, apart from sorting the findings.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    exists,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from dealwright.llm.expressions import (
    let,
    redact,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = "[0-9a-f]{24,}"

FORMAT_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"

REDACTION_MARKER = "[SECRET]"

# High-entropy false positives. Each pattern is searched for in the full candidate string.
ALLOW_LIST = (
    # Words, numbers, identifiers and paths.
    r"\A(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[A-Za-z]?[0-9]*+(?:[_/+=-]|\z))++\z",
    # UUIDs and integrity hashes.
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"\Asha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|xxxxxx|abcdefgh|01234567",
)

# Entropy is summed in integer microbits to avoid accumulating floating-point error.
MICROBITS_PER_BIT = 10**6


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet with its window size and entropy threshold in bits per character."""

    alphabet: str
    window: int
    min_bits: float


# About 99% of random windows over each alphabet reach its threshold.
HEX = CharacterClass(string.hexdigits, 20, 2.85)
BASE32 = CharacterClass(string.ascii_uppercase + "234567", 20, 3.3)
BASE64 = CharacterClass(string.ascii_letters + string.digits + "+/_-", 20, 3.65)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = (HEX, BASE32, BASE64),
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each finding in the full ``text``.

    The kinds ``assign``, ``access`` and ``hex`` are leftmost, non-overlapping matches of each known
    format and are always reported. The kind ``entropy`` is a string of key characters with a
    high-entropy window in one of the ``classes``, unless it matches an ``allow_list`` pattern or is
    contained in another finding. Findings are sorted by start, then by kind in the order above.

    Null or empty text has no findings. Rows are scanned independently, including duplicates, and an
    existing ``secrets`` column is overwritten.
    """
    spans = find_secret_spans(text_or_empty(), classes, allow_list)
    return with_struct_fields(docs, struct(spans.alias("secrets")))


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = (HEX, BASE32, BASE64),
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each `scan_secrets` finding with ``[SECRET]``, merging overlapping findings.

    All rows and other columns are preserved, and null text stays null.
    """
    spans = find_secret_spans(text_or_empty(), classes, allow_list)
    redacted = redact(make_valid_utf8("text"), spans, lambda _: lit(REDACTION_MARKER))
    return docs.withColumn("text", redacted)


def find_secret_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Return the secret spans in a non-null text, as described in `scan_secrets`."""

    def is_long_enough(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def is_potential_secret(match: Column) -> Column:
        is_allowed = _any_of([match["value"].rlike(pattern) for pattern in allow_list])
        return ~is_allowed & _any_of(
            [_has_high_entropy(match["value"], char_class) for char_class in classes]
        )

    def find_spans(full_text: Column) -> Column:
        key_characters = _regex_character_class(
            "".join(char_class.alphabet for char_class in classes)
        )
        min_window = min(char_class.window for char_class in classes)
        candidate_pattern = (
            f"(?<!{key_characters}){key_characters}{{{min_window},}}={{0,2}}"
        )
        matches_by_kind = (
            F.filter(find_match_spans(full_text, ASSIGNMENT_PATTERN), is_long_enough),
            find_match_spans(full_text, ACCESS_KEY_PATTERN),
            find_match_spans(full_text, LONG_HEX_PATTERN),
            F.filter(
                find_match_spans(full_text, candidate_pattern), is_potential_secret
            ),
        )
        ranked_spans = concat(
            *(_with_rank(matches, rank) for rank, matches in enumerate(matches_by_kind))
        )
        return let(sort_array(ranked_spans), _label_and_filter_spans)

    return let(text, find_spans)


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end`` and ``value``, using running gap and match lengths."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(values, prefix_scan(segment_lengths, operator.add), build_span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def max_window_entropy(text: Column, alphabet: str, window: int) -> Column:
    """Return the maximum window entropy, in bits per character, of a string over ``alphabet``.

    A window's entropy is log2(window) - sum(c log2 c) / window over its character counts c. Each
    step decrements one count and increments one, updating only those two terms of the sum.
    """
    terms = lit(
        [round(c * math.log2(c or 1) * MICROBITS_PER_BIT) for c in range(window + 1)]
    )

    def update_count(state: Column, char_index: Column, delta: int) -> Column:
        counts = state["counts"]
        old_count = state["counts"][char_index]
        before = F.slice(counts, 1, char_index)
        after = F.slice(counts, char_index + 2, len(alphabet))
        return struct(
            concat(before, array(old_count + delta), after).alias("counts"),
            (state["total"] + terms[old_count + delta] - terms[old_count]).alias(
                "total"
            ),
            state["least"].alias("least"),
        )

    def find_min_window_sum(char_indices: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            trimmed_state = when(
                i >= window, update_count(state, char_indices[i - window], -1)
            ).otherwise(state)
            return let(
                let(
                    trimmed_state,
                    lambda trimmed: update_count(trimmed, char_indices[i], 1),
                ),
                lambda updated: updated.withField(
                    "least",
                    when(i >= window - 1, least(updated["least"], updated["total"])),
                ),
            )

        initial_state = struct(
            array_repeat(lit(0), len(alphabet)).alias("counts"),
            lit(0).cast("long").alias("total"),
            lit(None).cast("long").alias("least"),
        )
        return aggregate(
            transform(char_indices, lambda _, i: i), initial_state, advance_window
        )["least"]

    char_indices = transform(
        split(text, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return math.log2(window) - let(char_indices, find_min_window_sum) / (
        window * MICROBITS_PER_BIT
    )


def _has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    runs = regexp_extract_all(
        candidate,
        lit(f"{_regex_character_class(char_class.alphabet)}{{{char_class.window},}}"),
        0,
    )
    return exists(
        runs,
        lambda run: max_window_entropy(run, char_class.alphabet, char_class.window)
        >= char_class.min_bits,
    )


def _with_rank(matches: Column, rank: int) -> Column:
    def to_ranked_span(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        return struct(start, lit(rank).alias("rank"), end)

    return transform(matches, to_ranked_span)


def _label_and_filter_spans(sorted_spans: Column) -> Column:
    """Label sorted spans with their kind and drop entropy spans contained in an earlier span."""
    kinds = lit([*FORMAT_KINDS, ENTROPY_KIND])

    def drop_contained(running_max_end: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: (span["rank"] < len(FORMAT_KINDS))
            | (span["end"] > coalesce(get(running_max_end, i - 1), lit(0))),
        )

    def label_span(span: Column) -> Column:
        kind = kinds[span["rank"]].alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    return transform(
        let(prefix_scan(sorted_spans["end"], greatest), drop_contained), label_span
    )


def _regex_character_class(characters: str) -> str:
    return f"[{re.escape(''.join(sorted(set(characters))))}]"


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
