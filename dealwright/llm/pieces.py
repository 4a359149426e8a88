"""SentencePiece encoding and decoding, using a shared-prefix Viterbi search to encode.

The distinct words in a batch, including their word-start markers, are visited in sorted order,
which is a depth-first traversal of their trie. The search keeps one Viterbi column per node on the
current path, so the forward scores of a prefix are computed once for all words that share it.

For a unigram model, the best path is the most likely one. In a BPE model, scores are merge
priorities, and the encoding is the unique path in which each pair of adjacent pieces is also the
encoding of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
same search finds this path by allowing only those transitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from dealwright.llm.batches import (
    as_binary,
    make_batch_udf,
    lengths_to_offsets,
    positions_in_rows,
    utf8_bytes,
)
from dealwright.llm.expressions import text_or_empty, with_struct_fields
from dealwright.llm.piece_model import (
    BPE,
    WORD_START_MARKER,
    NORMAL,
    SentencePieceModel,
)

# The unknown token's penalty relative to the lowest piece score, and its decoded text.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " ⁇ "

# Larger batches put more words in one trie, which increases prefix reuse.
BATCH_BYTES = 8 * 2**20

# Size limits for the caches that a task reuses across batches.
CACHED_STEPS = 2**18
REMEMBERED_WORDS = 2**19

# A piece's length, score, text and ids. Byte fallback has multiple ids, stored in reverse order.
type Piece = tuple[int, float, str, list[int]]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Tokenize ``text`` into ``token_ids`` with a unigram or BPE model, without BOS or EOS ids.

    Null or empty text yields no ids, and long text is not truncated. Unknown characters use byte
    fallback if the model has byte pieces, otherwise the unknown id. Ties between paths are broken
    by the longest final piece, and ties between merges by the leftmost position. Every row is
    encoded, including duplicates. An existing ``token_ids`` column is overwritten.
    """
    encoder = Encoder(SentencePieceModel(model_file))
    encode_udf = make_batch_udf(encoder.encode, "token_ids array<int>", BATCH_BYTES)
    return with_struct_fields(docs, encode_udf(text_or_empty()))


def decode(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting it if it exists.

    A round trip returns the text as normalised by the model, except that U+2581 becomes a space.
    A null or empty list decodes to an empty string. Control ids are skipped, null and invalid ids
    are treated as unknown, and invalid UTF-8 bytes become U+FFFD.
    """
    decode_udf = make_batch_udf(
        Decoder(SentencePieceModel(model_file)).decode, "decoded string"
    )
    return with_struct_fields(df, decode_udf("token_ids"))


class Encoder:
    def __init__(self, model: SentencePieceModel):
        self.model = model
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        words, text_offsets = self._marked_words(texts)
        ids_per_word = self._ids_of(words.dictionary).take(words.indices)
        return [
            pa.ListArray.from_arrays(
                ids_per_word.offsets.take(text_offsets), ids_per_word.values
            )
        ]

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return each distinct word's token ids, encoding cache misses in one trie traversal."""
        if len(self.known_words) > REMEMBERED_WORDS:
            self._forget()
        cache_indices = (
            pc.index_in(distinct_words, self.known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses))]
        cache_indices[misses] = len(self.known_words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        ids = self._walk.best_paths(new_words.cast(pa.large_string()).to_pylist())
        self.known_words = pa.concat_arrays([self.known_words, new_words])
        self.known_ids = pa.concat_arrays([self.known_ids, ids])
        return self.known_ids.take(cache_indices)

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise texts and split them into a ragged array of words, keeping leading markers."""
        normalized = pa.array(
            map(self._normalize, texts.to_pylist()), pa.large_string()
        )
        data, offsets = utf8_bytes(normalized)
        byte0, byte1, byte2 = WORD_START_MARKER.encode()
        markers = np.flatnonzero(data == byte0)
        markers = markers[(data[markers + 1] == byte1) & (data[markers + 2] == byte2)]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            markers[np.diff(markers, prepend=-1) != len(WORD_START_MARKER.encode())]
        ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return as_binary(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    @cached_property
    def _normalize(self) -> Callable[[str], str]:
        return SentencePieceProcessor(model_proto=self.model.serialized).normalize

    @cached_property
    def _walk(self) -> ViterbiSearch:
        return ViterbiSearch(self.model)


class Lattice:
    """The possible segmentations of words into a model's pieces."""

    def __init__(self, model: SentencePieceModel):
        self.model = model
        self.pieces: dict[str, Piece] = {
            token: (len(token), model.scores[i], token, [i])
            for i, token in enumerate(model.spellings)
            if model.kinds[i] == NORMAL
        }
        self.scores = {token: score for _, score, token, _ in self.pieces.values()}
        self.unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY
        self.beginnings = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }

    def advance(self, text: str) -> tuple[str, list[Piece]]:
        """Return the longest suffix that is a piece prefix, and suffix matches, longest first."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        matches = [self.pieces[suffix] for suffix in suffixes if suffix in self.pieces]
        if (char := text[-1]) not in self.pieces:
            ids = [
                self.model.byte_ids[byte]
                for byte in char.encode()
                if self.model.byte_ids
            ]
            matches.append(
                (1, self.unknown_score, char, ids[::-1] or [self.model.unknown_id])
            )
        return next(suffix for suffix in suffixes if suffix in self.beginnings), matches

    def may_follow(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to ``left + right`` yields the same two pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == ([left, right] if left else [right])


class ViterbiSearch:
    """Viterbi search over sorted words, with LRU-cached lattice lookups."""

    def __init__(self, model: SentencePieceModel):
        self.model, lattice = model, Lattice(model)
        self.advance = lru_cache(CACHED_STEPS)(lattice.advance)
        self.may_follow = lru_cache(CACHED_STEPS)(lattice.may_follow)

    def best_paths(self, sorted_words: Iterable[str]) -> pa.ListArray:
        """Return the token ids on each word's best path."""
        advance = self.advance
        may_follow = self.may_follow
        is_bpe = self.model.model_type == BPE
        reversed_ids, offsets = [], [0]
        # Each node holds its forward score; the text, ids and backpointer of the best piece ending
        # there; and the suffix that a longer piece could extend.
        root = (0.0, "", (), None, "")
        path, prev_word = [root], ""
        for word in sorted_words:
            prefix_len = 0
            for word_char, prev_char in zip(word, prev_word):
                if word_char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            node, prev_word = path[-1], word
            for char in word[prefix_len:]:
                suffix, matches = advance(node[-1] + char)
                node = None
                for length, score, token, ids in matches:
                    start_node = path[-length]
                    if is_bpe and not may_follow(start_node[1], token):
                        continue
                    if node is None or start_node[0] + score > node[0]:
                        node = (start_node[0] + score, token, ids, start_node, suffix)
                    if is_bpe:
                        break
                path.append(node)
            while node is not root:
                _, _, ids, node, _ = node
                reversed_ids += ids
            offsets.append(len(reversed_ids))
        return self._forwards(np.array(reversed_ids, np.int32), np.array(offsets))

    def _forwards(self, reversed_ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Reverse each word's ids and collapse consecutive unknown ids into one."""
        lengths = np.diff(offsets)
        position = positions_in_rows(lengths)
        ids = reversed_ids[np.repeat(offsets[1:] - 1, lengths) - position]
        is_unknown = ids == self.model.unknown_id
        keep_mask = ~(is_unknown & np.roll(is_unknown, 1) & (position > 0))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask]
        )


class Decoder:
    def __init__(self, model: SentencePieceModel):
        piece_bytes = [
            s.encode() * (kind == NORMAL)
            for s, kind in zip(model.spellings, model.kinds)
        ]
        piece_bytes[model.unknown_id] = UNKNOWN_TEXT.encode()
        for byte, byte_id in model.byte_ids.items():
            piece_bytes[byte_id] = bytes([byte])
        self.spelled = pa.array(piece_bytes, pa.binary())
        self.unknown_id = model.unknown_id
        self.first_mark = WORD_START_MARKER * model.adds_first_mark
        self.trimmed = WORD_START_MARKER * model.trims_blanks

    def decode(self, id_lists: pa.ListArray) -> list[list[str]]:
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.spelled)), ids, self.unknown_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self.spelled.take(ids)), b""
        )
        decoded = (text.decode(errors="replace") for text in joined.to_pylist())
        trimmed = (
            text.removeprefix(self.first_mark).lstrip(self.trimmed) for text in decoded
        )
        return [[text.replace(WORD_START_MARKER, " ") for text in trimmed]]
