"""Byte-level BPE token counting with vectorized merges.

The distinct pre-tokens of a batch form the rows of a ragged array of symbols. Each iteration
merges the lowest-ranked pair of every row in parallel. A row with no mergeable pair is removed
from the array, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from dealwright.llm.batches import (
    as_binary,
    make_batch_udf,
    code_points,
    lengths_to_offsets,
    row_sums,
    utf8_bytes,
)
from dealwright.llm.expressions import text_or_empty, with_struct_fields

OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

NO_MERGE = 2**31 - 1

# Larger batches benefit more from pre-token deduplication.
BATCH_BYTES = 4 * 2**20


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text`` under a byte-level BPE ``tokenizer.json``.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null or
    empty text has 0 tokens, and long text is not truncated. Equal pairs merge from left to right.
    Every row gets a count, including duplicates. An existing ``n_tokens`` column is replaced.
    """
    count_udf = make_batch_udf(
        BytePairModel(tokenizer_file).count, "n_tokens long", BATCH_BYTES
    )
    return with_struct_fields(docs, count_udf(text_or_empty()))


class BytePairModel:
    """A tokenizer's BPE merge rules, stored as arrays that scale with the vocabulary size."""

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges] + [2**62]
        )
        order = np.argsort(pairs)
        self.sorted_pairs = pairs[order]
        self.pair_ranks = order.astype(np.int32)
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
        self.byte_ids = np.array([vocab[char] for char in char_to_byte], np.int32)
        self.byte_ranks = self._ranks(self.byte_ids[:, None], self.byte_ids[None, :])
        self.joinable = np.zeros((256, 256), bool)
        for left, right in merges:
            self.joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self.special_pattern = (
            "|".join(map(re.escape, reversed(special_tokens))) or r"[^\s\S]"
        )
        self.classes = _character_classes()

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        split_texts = pc.split_pattern_regex(texts, self.special_pattern)
        segments = split_texts.flatten()
        data, segment_offsets = utf8_bytes(segments)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        starts = char_starts[self._starts_pre_token(*code_points(segments))]
        pre_tokens = as_binary(data, np.append(starts, len(data))).dictionary_encode()
        counts = self._tokens_per_pre_token(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        segment_counts = row_sums(counts, np.searchsorted(starts, segment_offsets))
        return [row_sums(segment_counts + 1, split_texts.offsets.to_numpy()) - 1]

    def _starts_pre_token(
        self, codepoints: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Mark pre-token starts: contractions, and same-class runs with any leading space."""
        padded = np.append(codepoints, np.zeros(3, np.uint32))
        classes = self.classes[padded]
        is_text_start = np.zeros(len(padded), bool)
        is_text_start[offsets] = True
        starts = is_text_start.copy()
        starts[1:] |= classes[1:] != classes[:-1]

        last_space = np.flatnonzero(
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_text_start[1:]
        )
        starts[last_space] = True
        starts[last_space[padded[last_space] == ord(" ")] + 1] = False

        apostrophes = np.flatnonzero(starts & (padded == ord("'")))
        for suffix in CONTRACTIONS:
            idx = apostrophes
            for step, char in enumerate(suffix, 1):
                idx = idx[
                    (padded[idx + step] == ord(char)) & ~is_text_start[idx + step]
                ]
            starts[idx + 1] = False
            starts[idx + 1 + len(suffix)] = True
        return starts[: len(codepoints)]

    def _tokens_per_pre_token(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(pre_tokens)
        # Splitting between bytes that never merge keeps rows short without changing the result.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        splits = np.flatnonzero(is_boundary)
        return row_sums(
            self._survivors(data, np.diff(splits)), np.searchsorted(splits, offsets)
        )

    def _survivors(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each non-empty row of bytes after applying all merges."""
        token_counts = np.zeros(len(lengths), np.int64)
        active_rows = np.arange(len(lengths))
        symbols = self.byte_ids[data]
        ranks = self.byte_ranks[data, np.roll(data, -1)]
        while len(active_rows):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks < NO_MERGE
            token_counts[active_rows] = lengths

            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_positions(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True

            active_rows = active_rows[can_merge]
            lengths = row_sums(keep_mask, offsets)[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            is_merged = is_merged[keep_mask]
            changed = np.flatnonzero(is_merged[:-1] | is_merged[1:])
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return token_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(self.sorted_pairs[idx] == pairs, self.pair_ranks[idx], NO_MERGE)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (spec["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible, else the next from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of the ``tokenizers`` library."""
    codepoints = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    all_chars = str(codepoints, "utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = char_class
    return classes
