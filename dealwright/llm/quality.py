"""Document quality filters based on text statistics and distance from language references.

Natural text in a given language has a stable distribution of character classes and common words.
Keyword lists, all-caps text and symbol-heavy text do not. A document is kept if both of its
histograms are within a Jensen-Shannon distance threshold of one language's reference. All rules
are Spark expressions, and applying them requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    map_from_entries,
    median,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from dealwright.llm.expressions import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"

# Character histogram bins: these classes, then other characters, lowercase letters and whitespace.
RARER_CLASSES = (
    r"\p{N}",
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}",
    r""".,;:!?'"()¿¡。、，\p{Pd}\p{Pi}\p{Pf}""",
)
NUM_CHARACTER_CLASSES = len(RARER_CLASSES) + 3

# Digits ignored per document, so that a few numbers or identifiers do not penalize a short text.
FREE_DIGITS = 100

# Maximum length of a reference's common words. These should be function words, which are short.
FUNCTION_WORD_LETTERS = 5

# Capped because every reference is embedded in the query plan.
MAX_REFERENCES = 1000


@dataclass(frozen=True)
class LanguageReference:
    """Expected relative frequencies of a language's character classes and most common words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class DivergenceLimits:
    """Maximum distances (0 to 1), and the lengths below which sampling noise would exceed them."""

    max_char_distance: float = 0.15
    max_word_distance: float = 0.27
    min_chars: int = 200
    min_words: int = 150


class _ParsedText(NamedTuple):
    """A text, its words, their total length, and their characters other than lowercase letters."""

    whole: Column
    words: Column
    word_chars: Column
    unusual: Column


def assess_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    limits: DivergenceLimits = DivergenceLimits(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags computed over each document's full ``text``.

    - ``n_words``, ``word_chars`` and ``n_symbols``; ``n_dup_lines``, non-blank lines that duplicate
      an earlier line; ``n_repeat_words``, words covered by trigrams that occur more than once.
    - ``base_failed``: fewer than 50 words, or more than half of them in duplicate trigrams.
    - ``nearest_lang`` with its ``char_distance`` and ``word_distance``. A distance is null if the
      text is too short for it, and all three are null if there are no references.
    - ``kept``: not ``base_failed``, and no distance exceeds its limit.

    Null or empty text has no words and is not kept. Ties between languages are broken by sort
    order. Rows are evaluated independently, including duplicates, and existing columns with these
    names are overwritten.
    """

    def assess(text: _ParsedText) -> Column:
        nearest = _nearest_language(text, references, limits)
        return let(
            _quality_counts(text),
            lambda counts: let(nearest, lambda n: _quality_verdict(counts, n)),
        )

    return with_struct_fields(docs, _with_parsed_text(text_or_empty(), assess))


def filter_quality_documents(
    docs: DataFrame, limits: DivergenceLimits = DivergenceLimits()
) -> DataFrame:
    """Fit references on all of ``docs`` and return the rows passing `assess_quality`, unchanged."""
    wrapped = docs.select("text", struct("*").alias("row"))
    return (
        assess_quality(wrapped, fit_references(docs), limits)
        .filter("kept")
        .select("row.*")
    )


def fit_references(
    docs: DataFrame, num_common_words: int = 24
) -> list[LanguageReference]:
    """Fit a reference per ``lang`` (``und`` if null) from all its texts with at least 50 words.

    Class frequencies are medians and texts are weighted equally, which limits the effect of
    outliers. Returns an empty list if no text is long enough. Raises ``ValueError`` if there are
    more than `MAX_REFERENCES` languages.
    """
    lang = coalesce("lang", lit("und"))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    texts = texts.filter(
        col("text").rlike(rf"\A(?:\s*+{WORD_PATTERN}+){{{MIN_WORDS}}}")
    )
    language_stats = (
        _median_class_shares(texts)
        .join(_common_word_shares(texts, num_common_words), "lang", "left")
        .orderBy("lang")
        .take(MAX_REFERENCES + 1)
    )
    if len(language_stats) > MAX_REFERENCES:
        raise ValueError(
            f"lang has over {MAX_REFERENCES} values; it should hold language codes."
        )
    return [
        LanguageReference(
            row.lang,
            row.class_shares,
            [entry.word for entry in row.common or ()],
            [float(entry.summed_share) / row.texts for entry in row.common or ()],
        )
        for row in language_stats
    ]


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between histograms with equal bins; null if either is empty."""

    def normalize(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: transform(counts, lambda n: try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    per_bin = zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(_array_sum(per_bin) / 2))


def _with_parsed_text(text: Column, func: Callable[[_ParsedText], Column]) -> Column:
    def bind_joined_words(full_text: Column, words: Column) -> Column:
        return let(
            array_join(words, ""),
            lambda joined: bind_non_lowercase(full_text, words, joined),
        )

    def bind_non_lowercase(full_text: Column, words: Column, joined: Column) -> Column:
        # The cheap ASCII pass removes most characters, leaving little for later regexes to scan.
        non_lowercase = regexp_replace(
            regexp_replace(joined, "[a-z]+", ""), r"[\p{Ll}\p{M}]+", ""
        )
        return let(
            non_lowercase,
            lambda chars: func(_ParsedText(full_text, words, length(joined), chars)),
        )

    return let(
        text,
        lambda full_text: let(
            split_words(full_text), lambda words: bind_joined_words(full_text, words)
        ),
    )


def _character_class_counts(text: _ParsedText) -> Column:
    def build_histogram(rare_counts: Column) -> Column:
        digit_count, *other_counts = (rare_counts[i] for i in range(len(RARER_CLASSES)))
        return array(
            greatest(digit_count - FREE_DIGITS, lit(0)),
            *other_counts,
            length(text.unusual) - sum(other_counts, digit_count),
            text.word_chars - length(text.unusual),
            length(text.whole) - text.word_chars,
        )

    return let(
        array(*(_count_matching_chars(text.unusual, chars) for chars in RARER_CLASSES)),
        build_histogram,
    )


def _quality_counts(text: _ParsedText) -> Column:
    lines = F.filter(split(text.whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(text.words),
        "word_chars": text.word_chars,
        "n_symbols": _count_matching_chars(text.unusual, SYMBOLS),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_words_in_duplicate_ngrams(text.words),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_words_in_duplicate_ngrams(words: Column) -> Column:
    """Count the word positions covered by duplicate trigrams, sorting to make duplicates adjacent.

    Trigrams are first sorted as longs, with the hash in the high bits and the position in the low
    bits. Only the few with a duplicate hash are then converted to strings and sorted again.
    """

    def pack_trigram(third_word: Column, start: Column) -> Column:
        return (
            shiftleft(
                F.hash(words[start], words[start + 1], third_word).cast("long"), 32
            )
            + start
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("start"))

    packed_trigrams = transform(F.slice(words, 3, size(words)), pack_trigram)
    candidates = _items_with_duplicate_key(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _items_with_duplicate_key(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    positions = transform(
        duplicates["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def is_duplicate(sorted_items: Column, item: Column, i: Column) -> Column:
        prev_key, next_key = (key(get(sorted_items, i + offset)) for offset in (-1, 1))
        return (key(item) == prev_key) | (key(item) == next_key)

    return let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda x, i: is_duplicate(sorted_items, x, i)
        ),
    )


def _nearest_language(
    text: _ParsedText, references: Sequence[LanguageReference], limits: DivergenceLimits
) -> Column:
    """Return the language that minimizes ``strain``, the larger of its distance-to-limit ratios."""
    words = text.words

    def score_reference(features: Column, reference: Column) -> Column:
        counts = transform(
            reference["words"],
            lambda w: coalesce(try_element_at(features["words"], w), lit(0)),
        )
        word_distance = let(
            let(
                counts,
                lambda arr: array_append(
                    arr, size(words) - _array_sum(arr).cast("int")
                ),
            ),
            lambda histogram: jensen_shannon_distance(
                histogram, reference["word_shares"]
            ),
        )
        char_distance = jensen_shannon_distance(
            features["classes"], reference["class_shares"]
        )
        distances = array(
            when(features["length"] >= limits.min_chars, char_distance),
            when(size(words) >= limits.min_words, word_distance),
        )
        return let(
            distances, lambda pair: build_score(reference["lang"], pair[0], pair[1])
        )

    def build_score(
        lang: Column, char_distance: Column, word_distance: Column
    ) -> Column:
        max_ratio = greatest(
            char_distance / limits.max_char_distance,
            word_distance / limits.max_word_distance,
        )
        return struct(
            max_ratio.alias("strain"),
            when(max_ratio.isNotNull(), lang).alias("nearest_lang"),
            char_distance.alias("char_distance"),
            word_distance.alias("word_distance"),
        )

    vocabulary = sorted({word for reference in references for word in reference.words})
    histograms = struct(
        length(text.whole).alias("length"),
        _character_class_counts(text).alias("classes"),
        let(F.filter(words, lambda word: word.isin(vocabulary)), _value_counts).alias(
            "words"
        ),
    )
    return let(
        histograms,
        lambda features: array_min(
            transform(
                _references_to_literal(references),
                lambda r: score_reference(features, r),
            )
        ),
    )


def _quality_verdict(counts: Column, nearest: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | too_repetitive
    within_limits = coalesce(nearest["strain"] <= 1, lit(True))
    result = counts.withField("base_failed", base_failed).withField(
        "kept", ~base_failed & within_limits
    )
    for name in ("nearest_lang", "char_distance", "word_distance"):
        result = result.withField(name, nearest[name])
    return result


def _references_to_literal(references: Sequence[LanguageReference]) -> Column:
    """Convert references to an array literal, appending a bin for out-of-vocabulary words."""
    rows = (
        (
            ref.lang,
            [*ref.class_shares],
            [*ref.words],
            [*ref.word_shares, _remaining_share(ref.word_shares)],
        )
        for ref in references
    )
    return array(*(struct(*map(lit, row)) for row in rows)).cast(
        "array<struct<lang string, class_shares array<double>,"
        " words array<string>, word_shares array<double>>>"
    )


def _median_class_shares(texts: DataFrame) -> DataFrame:
    counts = _with_parsed_text(col("text"), _character_class_counts).alias("counts")
    counts_df = with_struct_fields(
        texts, struct(counts, length("text").alias("length"))
    )
    # Rounding limits the exact median's aggregation state to about 1,000 distinct values.
    shares = (
        F.round(col("counts")[i] / col("length"), 3)
        for i in range(NUM_CHARACTER_CLASSES)
    )
    return counts_df.groupBy("lang").agg(
        F.count("*").alias("texts"), array(*map(median, shares)).alias("class_shares")
    )


def _common_word_shares(texts: DataFrame, top_n: int) -> DataFrame:
    words_df = with_struct_fields(
        texts, struct(split_words(col("text")).alias("words"))
    )
    # Use fixed-point weights so that the sum does not depend on aggregation order.
    scale = 10**8
    weight = F.round(scale / size("words")).cast("long")
    rank_window = Window.partitionBy("lang").orderBy(desc("summed_share"), "word")
    return (
        words_df.select("lang", "words", weight.alias("weight"))
        .select("lang", "weight", explode("words").alias("word"))
        .filter(length("word") <= FUNCTION_WORD_LETTERS)
        .groupBy("lang", "word")
        .agg((F.sum("weight") / scale).alias("summed_share"))
        .filter(col("word").rlike(r"\A[\p{L}\p{M}]+\z"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("rank", "word", "summed_share"))).alias(
                "common"
            )
        )
    )


def _value_counts(items: Column) -> Column:
    """Map each distinct item to its count. Intended for low-cardinality arrays."""

    def to_count_entry(item: Column) -> Column:
        return struct(item, size(items) - size(array_remove(items, item)))

    return map_from_entries(transform(array_distinct(items), to_count_entry))


def _count_matching_chars(text: Column, char_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _remaining_share(shares: Sequence[float]) -> float:
    return max(0.0, 1.0 - sum(shares))
