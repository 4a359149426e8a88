"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections import defaultdict
from pathlib import Path

# The symbol SentencePiece uses to represent a space.
WORD_START_MARKER = "▁"

# Piece types, model types and field numbers from sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
PIECES, TRAINER, NORMALIZER = 1, 2, 3
SPELLING, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
ADD_DUMMY_PREFIX, REMOVE_EXTRA_WHITESPACES = 3, 4


class SentencePieceModel:
    """A unigram or BPE vocabulary whose pieces never cross a word boundary."""

    def __init__(self, model_file: str):
        self.serialized = Path(model_file).read_bytes()
        model = _parse_protobuf_fields(self.serialized)
        pieces = [_parse_settings([piece]) for piece in model[PIECES]]
        self.spellings = [piece[SPELLING].decode() for piece in pieces]
        self.scores = [
            struct.unpack("<f", piece.get(SCORE, bytes(4)))[0] for piece in pieces
        ]
        self.kinds = [piece.get(KIND, NORMAL) for piece in pieces]
        self.unknown_id = self.kinds.index(UNKNOWN)
        self.byte_ids = {
            int(self.spellings[i][1:-1], 16): i
            for i, kind in enumerate(self.kinds)
            if kind == BYTE
        }
        self.model_type = _parse_settings(model[TRAINER]).get(MODEL_TYPE, UNIGRAM)
        normalizer = _parse_settings(model[NORMALIZER])
        self.adds_first_mark = bool(normalizer.get(ADD_DUMMY_PREFIX, 1))
        self.trims_blanks = bool(normalizer.get(REMOVE_EXTRA_WHITESPACES, 1))

        if self.model_type not in (UNIGRAM, BPE):
            raise ValueError(f"{model_file} is neither a unigram nor a BPE model.")
        if not {*self.kinds} <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{model_file} has user-defined or unused pieces.")
        if any(
            WORD_START_MARKER in token.lstrip(WORD_START_MARKER)
            for token in self.spellings
        ):
            raise ValueError(f"{model_file} has pieces that reach across words.")


def _parse_settings(messages: list[bytes]) -> dict:
    """Merge serialized protobuf messages, keeping the last value of each field."""
    return {
        field_number: values[-1]
        for field_number, values in _parse_protobuf_fields(b"".join(messages)).items()
    }


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Return a protobuf message's values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[field_number].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 0x80:
        return message[pos], pos + 1
    high_bits, end = _read_varint(message, pos + 1)
    return high_bits << 7 | message[pos] & 0x7F, end
