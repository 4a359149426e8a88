"""Normalize company names so that different spellings of the same name match."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    bit_xor,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    split,
    translate,
    when,
    xxhash64,
)

# Common Latin transliterations of the Russian alphabet and the additional Uzbek letters.
CYRILLIC_TO_LATIN = dict(pair.split(":") for pair in """
        а:a б:b в:v г:g д:d е:e ё:e ж:zh з:z и:i й:y к:k л:l м:m н:n о:o п:p р:r с:s т:t у:u ф:f
        х:kh ц:ts ч:ch ш:sh щ:shch ъ: ы:y ь: э:e ю:yu я:ya ў:o қ:q ғ:g ҳ:h
    """.split())

# Maps alternative transliterations of the same sound to a canonical spelling.
PHONETIC_REPLACEMENTS = {"kh": "h", "x": "h", "zh": "j", "q": "k"}

# Legal forms in Latin spelling, and the stop words that accompany them.
LEGAL_FORMS = """
    ag and ao bv co company corp corporation gmbh inc incorporated ip jsc limited llc llp ltd mchj
    oao ooo pao plc sa the too zao
""".split()

# Common business words. They can distinguish names, but are weak evidence of a match.
GENERIC_WORDS = (
    "group holding holdings international savdo service servis trading works".split()
)
GENERIC_WEIGHT = 0.25

# Maps accented Latin letters to their base letters.
_UNACCENTED = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def transliterate_to_latin(text: Column) -> Column:
    """Lowercase the text, transliterate Cyrillic letters and strip accents."""
    result = lower(text)
    char_map = dict(_UNACCENTED)
    for letter, latin in CYRILLIC_TO_LATIN.items():
        if len(latin) == 1:
            char_map[letter] = latin
        else:
            result = replace(result, lit(letter), lit(latin))
    return translate(result, "".join(char_map), "".join(char_map.values()))


def normalize_name(name: Column, stop_words: Sequence[str] = LEGAL_FORMS) -> Column:
    """Normalize a name to letters and digits in canonical Latin spelling, removing stop words.

    Stop words default to legal forms, and are kept if the name contains nothing else.
    """
    cleaned = regexp_replace(transliterate_to_latin(name), r"[.'\p{M}]", "")
    stop_word_pattern = "|".join(stop_words)
    non_alnum = r"[^\p{L}\p{N}]"
    stripped = regexp_replace(
        cleaned, rf"(?U)\b(?:{stop_word_pattern})\b|{non_alnum}", ""
    )
    normalized = coalesce(
        nullif(stripped, lit("")), regexp_replace(cleaned, non_alnum, "")
    )
    for variant, canonical in PHONETIC_REPLACEMENTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return normalized


def name_weight(name: Column) -> Column:
    """Return the length of the `normalize_name` result, with generic words down-weighted."""
    core_length = length(normalize_name(name, [*LEGAL_FORMS, *GENERIC_WORDS]))
    return core_length + GENERIC_WEIGHT * (length(normalize_name(name)) - core_length)


def one_edit_signatures(spellings: DataFrame) -> DataFrame:
    """Generate ``signature`` hashes per ``id``; ``spelling`` values one edit apart share a hash.

    An edit is an insertion, deletion, substitution or adjacent transposition of letters. ``cat``
    yields ``c*t``, shared with ``cut``; ``ca*t``, shared with ``cart``; and ``<act``, shared with
    ``act``. Digits are never edited: shop 12 is not a typo of shop 13. The prefix and suffix around
    the edit are cumulative hashes of their characters and offsets from the respective end of the
    name, so the cost per character is constant regardless of name length.
    """
    chars = spellings.select(
        "id",
        length("spelling").alias("size"),
        posexplode(array_append(split("spelling", ""), "")).alias("at", "letter"),
    )
    char_window = Window.partitionBy("id").orderBy("at")
    prefix_window = char_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = char_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    letter = col("letter")
    next_letter = col("following")

    def hash_from_end(char: Column, offset: int = 0) -> Column:
        return xxhash64(char, col("size") - col("at") - offset)

    def xor_over(hashes: Column, window: WindowSpec) -> Column:
        return coalesce(bit_xor(hashes).over(window), lit(0))

    char_hash = hash_from_end(letter)
    hashed_chars = chars.withColumns(
        {
            "before": xor_over(xxhash64(letter, "at"), prefix_window),
            "from_here": xor_over(char_hash, full_window).bitwiseXOR(
                xor_over(char_hash, prefix_window)
            ),
            "following": lead(letter).over(char_window),
        }
    )
    suffix_hash = col("from_here").bitwiseXOR(char_hash)
    pair_suffix_hash = suffix_hash.bitwiseXOR(hash_from_end(next_letter, offset=1))
    sorted_pair = concat(
        lit("<"), least(letter, next_letter), greatest(letter, next_letter)
    )
    is_letter, is_next_letter = (char.rlike(r"\p{L}") for char in (letter, next_letter))
    signatures = array(
        xxhash64("before", lit("*"), "from_here"),
        when(is_letter, xxhash64("before", lit("*"), suffix_hash)),
        when(
            is_letter & is_next_letter,
            xxhash64("before", sorted_pair, pair_suffix_hash),
        ),
    )
    return hashed_chars.select(
        "id", explode(array_compact(signatures)).alias("signature")
    )
