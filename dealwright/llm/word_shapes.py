"""Tokenize a batch of texts and extract word-shape features from each token's context window.

A token is a run of letters, a run of digits or any other single non-whitespace character. Its shape
encodes its capitalisation, digit count or symbol, and whether it is adjacent to the previous token.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealwright.llm.batches import as_binary, code_points, lengths_to_offsets

SPACE, LETTER, DIGIT, OTHER_SIGN = range(4)
SYMBOLS = ".,:-/()[]+@'#_"

LOWER, INITIAL, TWO_CAPITALS, CAPITALS, CAPITALISED, MIXED = range(6)
FIRST_NUMBER_SHAPE = MIXED + 1
MAX_NUMBER_LENGTH = 20
FIRST_SYMBOL_SHAPE = FIRST_NUMBER_SHAPE + MAX_NUMBER_LENGTH
NUM_SHAPES = 2 * (FIRST_SYMBOL_SHAPE + 1 + len(SYMBOLS))

# Groups of words that signal or form part of PII, in English, German, French and Spanish.
CUE_WORDS = (
    "mr mrs ms mx dr prof herr frau mme monsieur madame sr sra señor señora",
    "name dear regards sincerely signed patient nom nombre",
    "street road avenue lane drive boulevard straße platz weg rue calle avenida",
    "phone tel telephone mobile call fax telefon téléphone teléfono",
    "born birth dob birthday geboren naissance nacimiento",
    "account iban ssn passport card konto compte cuenta",
    "january february march april may june july august september october november december",
    "at",
    "dot",
)
NUM_CUES = 1 + len(CUE_WORDS)

SHAPE_REACH = range(-2, 3)
CUE_REACH = range(-3, 3)
# Each template has an extra padding feature for neighbours beyond the line boundary.
NUM_FEATURES = len(SHAPE_REACH) * (NUM_SHAPES + 1) + len(CUE_REACH) * (NUM_CUES + 1)


def _character_kind(char: str) -> int:
    if char in SYMBOLS:
        return OTHER_SIGN + 1 + SYMBOLS.index(char)
    if unicodedata.category(char)[0] in "LM":
        return LETTER
    return SPACE if char.isspace() else DIGIT if char.isdecimal() else OTHER_SIGN


# Code points beyond these lookup tables are clipped to the last entry, which is OTHER_SIGN.
CHARACTER_KINDS = np.array(
    [_character_kind(chr(codepoint)) for codepoint in range(2**16)], np.uint8
)
IS_CAPITAL = np.array([chr(codepoint).isupper() for codepoint in range(2**16)])


class Tokens:
    """The tokens of a batch of texts, with offsets into the concatenated text."""

    def __init__(self, texts: pa.Array):
        codepoints, self.text_offsets = code_points(texts)
        kinds = CHARACTER_KINDS.take(codepoints, mode="clip")
        is_boundary = np.ones(len(codepoints) + 1, bool)
        is_boundary[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] >= OTHER_SIGN)
        is_boundary[self.text_offsets] = True
        non_space = kinds != SPACE
        self.starts = np.flatnonzero(is_boundary[:-1] & non_space)
        self.ends = np.flatnonzero(is_boundary[1:] & non_space) + 1

        line_breaks = np.append(
            np.flatnonzero(codepoints == ord("\n")), self.text_offsets
        )
        self.line_offsets = np.unique(np.searchsorted(self.starts, line_breaks))
        self.line_lengths = np.diff(self.line_offsets)

        token_chars = codepoints[non_space]
        offsets = lengths_to_offsets(self.ends - self.starts)
        is_adjacent = self.starts == np.roll(self.ends, 1)
        is_adjacent[self.line_offsets[:-1]] = False
        self.shapes = (
            2 * _token_shapes(token_chars, offsets, kinds[self.starts]) + is_adjacent
        )
        self.cues = _cue_groups(token_chars, offsets)

    def features(self) -> Iterator[np.ndarray]:
        """Yield each template's per-token feature ids, encoding a neighbour's shape or cue group."""
        padding = max(abs(shift) for shift in (*SHAPE_REACH, *CUE_REACH))
        num_lines = len(self.line_lengths)
        positions = np.arange(len(self.starts)) + padding * np.repeat(
            np.arange(num_lines), self.line_lengths
        )
        feature_offset = 0
        feature_specs = (self.shapes, NUM_SHAPES, SHAPE_REACH), (
            self.cues,
            NUM_CUES,
            CUE_REACH,
        )
        for values, cardinality, window in feature_specs:
            padded = np.full(
                len(positions) + padding * (num_lines + 1), cardinality, np.int16
            )
            padded[padding:][positions] = values
            for shift in window:
                yield feature_offset + padded[padding + shift :][positions]
                feature_offset += cardinality + 1


def _token_shapes(
    token_chars: np.ndarray, offsets: np.ndarray, kinds: np.ndarray
) -> np.ndarray:
    lengths = np.diff(offsets)
    is_capital = IS_CAPITAL.take(token_chars, mode="clip")
    token_idx = np.searchsorted(offsets, np.flatnonzero(is_capital), side="right") - 1
    capital_counts = np.bincount(token_idx, minlength=len(lengths))
    cases = (
        (kinds >= OTHER_SIGN, FIRST_SYMBOL_SHAPE - OTHER_SIGN + kinds),
        (
            kinds == DIGIT,
            FIRST_NUMBER_SHAPE + np.minimum(lengths, MAX_NUMBER_LENGTH) - 1,
        ),
        (capital_counts == 0, LOWER),
        (capital_counts == lengths, np.minimum(INITIAL + lengths - 1, CAPITALS)),
        (is_capital[offsets[:-1]] & (capital_counts <= 2), CAPITALISED),
    )
    return np.select(*zip(*cases), default=MIXED)


def _cue_groups(token_chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each token's 1-based group index in `CUE_WORDS`, or 0 if it is not a cue word."""
    groups = {
        word: group
        for group, words in enumerate(CUE_WORDS, 1)
        for word in words.split()
    }
    cue_chars, cue_offsets = code_points(pa.array(list(groups)))
    # Uppercase and lowercase Latin-1 letters differ only in this bit.
    case_bit = 0x20
    cues = as_binary(cue_chars | case_bit, cue_offsets)
    cue_idx = pc.index_in(as_binary(token_chars | case_bit, offsets), cues)
    return np.array([*groups.values(), 0])[cue_idx.fill_null(-1).to_numpy()]
