"""SetSketch over word shingles, with Jaccard similarity estimation for pairs of sketches.

Each register holds the minimum of an exponentially distributed hash over a set, quantized to a
power of the base. Sketches merge by element-wise maximum, and the probability that two registers
are equal approximates the sets' Jaccard similarity. See Ertl, "SetSketch: Filling the Gap between
MinHash and HyperLogLog" (VLDB 2021).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dealwright.llm.batches import positions_in_rows, row_sums

# With 32 LSH bands of 5 registers, the false negative rate at similarity 0.8 is about 3e-6.
BANDS, BAND_REGISTERS = 32, 5
NUM_REGISTERS = BANDS * BAND_REGISTERS

# The paper's base and rate for two-byte registers, which cover sets of any practical size.
BASE, RATE = 1.001, 20.0
REGISTER_TYPE = np.dtype("<u2")

# Reject a similarity when the maximum likelihood estimate is over e^20 times as likely.
MAX_LOG_ODDS = 20.0

# Odd multipliers: one to combine word hashes into a shingle hash, and one per register.
SHINGLE_FACTOR = np.uint64(0x9E3779B97F4A7C15)
REGISTER_FACTORS = np.array(
    [xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(NUM_REGISTERS)], np.uint32
)


class Shingles:
    """Word shingle sets for a batch of texts, after ASCII lowercasing.

    Each distinct shingle gets a collision-free integer ID. The sorted IDs of text i are
    ``numbers[offsets[i]:offsets[i + 1]]``, and ``hashes`` maps each ID to its 64-bit hash. A text
    with fewer than ``width`` words forms a single shingle, and a text with no words has none.
    """

    def __init__(self, texts: pa.Array, width: int):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word).dictionary_encode()
        lengths = row_sums(is_word, tokens.offsets.to_numpy())
        vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
        word_hashes = np.array([0, *map(xxh3_64_intdigest, vocabulary)], np.uint64)

        # Right-pad short texts with word ID 0 so that they form one full shingle.
        padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
        positions = positions_in_rows(padded_lengths)
        padded_ids = np.zeros(len(positions), np.int64)
        padded_ids[positions < np.repeat(lengths, padded_lengths)] = (
            words.indices.to_numpy() + 1
        )
        starts = np.flatnonzero(
            positions + width <= np.repeat(padded_lengths, padded_lengths)
        )

        codes = np.zeros(len(starts), np.int64)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            if int(codes.max(initial=0)) >= 2**62 // len(word_hashes):
                codes = np.unique(codes, return_inverse=True)[1]
            word_ids = padded_ids[starts + offset]
            codes = codes * len(word_hashes) + word_ids
            hashes = (hashes ^ hashes >> 29) * SHINGLE_FACTOR + word_hashes[word_ids]
        unique_codes, shingle_ids = np.unique(codes, return_inverse=True)
        self.hashes = np.zeros(len(unique_codes), np.uint64)
        self.hashes[shingle_ids] = hashes

        text_indices = np.repeat(np.arange(len(texts)), padded_lengths)[starts]
        packed_keys = np.sort(text_indices << 32 | shingle_ids)
        packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
        self.numbers = packed_keys & 0xFFFFFFFF
        self.offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        self.sizes = np.diff(self.offsets)

    def shared_with(self, text_index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the exact shingle intersection size between one text and each given text."""
        in_text = np.zeros(len(self.hashes), bool)
        in_text[
            self.numbers[self.offsets[text_index] : self.offsets[text_index + 1]]
        ] = True
        sizes = self.sizes[other_indices]
        other_shingle_ids = self.numbers[
            np.repeat(self.offsets[other_indices], sizes) + positions_in_rows(sizes)
        ]
        return row_sums(in_text[other_shingle_ids], np.append(0, np.cumsum(sizes)))

    def registers(self) -> np.ndarray:
        """Compute one row of registers per text. An empty set yields all zeros."""
        hashes = (self.hashes >> 32).astype(np.uint32)[self.numbers] | 1
        non_empty = self.sizes > 0
        starts = self.offsets[:-1][non_empty]
        min_hashes = [
            np.minimum.reduceat(hashes * factor, starts) for factor in REGISTER_FACTORS
        ]
        exponential = (
            -np.log1p(-np.stack(min_hashes, axis=1).astype(np.float64) / 2**32) / RATE
        )
        levels = np.floor(1 - np.log(exponential) / np.log(BASE))
        registers = np.zeros((len(non_empty), NUM_REGISTERS), REGISTER_TYPE)
        registers[non_empty] = np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max)
        return registers


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(first, second)


class JointEstimate:
    """Likelihood model of Jaccard similarity for pairs of non-empty sets with known cardinalities.

    The probabilities that a register is higher in the first sketch, higher in the second or equal
    match the fractions of the union that are only in the first set, only in the second or in both.
    This holds for a base near 1, where the maximum likelihood estimate has a closed form.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_size: np.ndarray,
        second_size: np.ndarray,
    ):
        self.higher = np.count_nonzero(first > second, axis=-1)
        self.lower = np.count_nonzero(first < second, axis=-1)
        self.equal = NUM_REGISTERS - self.higher - self.lower
        self.u = first_size / (first_size + second_size)
        self.v = 1 - self.u

    def likeliest(self) -> np.ndarray:
        u, v = self.u, self.v
        first_term = u**2 * (self.equal + self.lower)
        second_term = v**2 * (self.equal + self.higher)
        root = np.sqrt(
            (first_term - second_term) ** 2
            + 4 * self.higher * self.lower * (u * v) ** 2
        )
        return (first_term + second_term - root) / (2 * NUM_REGISTERS * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        outcomes = (
            (self.higher, self.u - self.v * similarity),
            (self.lower, self.v - self.u * similarity),
            (self.equal, similarity),
        )
        return sum(count * np.log(np.maximum(prob, 1e-12)) for count, prob in outcomes)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Flag pairs that pass both the size filter and likelihood-ratio test for ``threshold``."""
        passes_size_filter = np.minimum(
            self.u, self.v
        ) + 1e-9 >= threshold * np.maximum(self.u, self.v)
        mle = self.likeliest()
        log_ratio = self.log_likelihood(mle) - self.log_likelihood(
            np.maximum(mle, threshold)
        )
        return passes_size_filter & (log_ratio <= MAX_LOG_ODDS)
