import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from dealwright.llm import pieces, queries
from dealwright.llm.piece_model import NORMAL, UNKNOWN, SentencePieceModel
from dealwright.llm.pieces import Decoder, Encoder, ViterbiSearch, decode, encode
from dealwright.llm.tables import read_corpus, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, prose, table

BPE_MODEL = tokenizer_path(queries.SENTENCEPIECE_MODEL)

FRAGMENTS = [*" \n\r.-0abcdé文😀▁", "   ", "the", "ing", "<s>", "<0x41>", "="]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


def encode_message(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def encode_piece(piece: str, score: float, piece_type: int = NORMAL) -> bytes:
    fields = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
    return encode_message(1, encode_message(1, piece.encode()) + fields)


@pytest.fixture(scope="module")
def unigram_model(tmp_path_factory) -> str:
    """Write a synthetic unigram model with no byte fallback. Integer scores cause frequent ties."""
    rng = random.Random(2)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abc", repeat=size)
    ]
    vocab = ["▁", *stems, *(f"▁{stem}" for stem in stems[:12])]
    encoded_pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(encode_piece(p, -rng.randint(1, 6)) for p in vocab),
    ]
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    path.write_bytes(b"".join(encoded_pieces))
    return str(path)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def coders(request, unigram_model):
    path = BPE_MODEL if request.param == "bpe" else unigram_model
    model = SentencePieceModel(path)
    return Encoder(model), Decoder(model), SentencePieceProcessor(model_file=path)


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(coders, texts):
    encoder, decoder, reference = coders
    (token_ids,) = encoder.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode(text) for text in texts]
    assert decoder.decode(token_ids) == [
        [reference.decode(ids) for ids in token_ids.to_pylist()]
    ]


def test_shared_prefix_is_scored_once():
    search = ViterbiSearch(SentencePieceModel(BPE_MODEL))
    search.best_paths(["▁inter", "▁internal", "▁internet", "▁into"])
    cache_info = search.advance.cache_info()
    assert cache_info.hits + cache_info.misses == len("▁internal" + "et" + "o")


def test_word_cache_evicts_earlier_batches_when_full(coders, monkeypatch):
    encoder, _, reference = coders
    monkeypatch.setattr(pieces, "REMEMBERED_WORDS", 3)
    for text in ("a b c ab", "b a", "c b a", "cab a", "ab"):
        assert encoder.encode(pa.array([text]))[0].to_pylist() == [
            reference.encode(text)
        ]
    assert len(encoder.known_words) == 1


def test_round_trip_handles_null_empty_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000, " " * 1001 + "x", prose(1, 100_000)]
    decoded_df = decode(encode(documents(spark, texts), BPE_MODEL), BPE_MODEL)
    result = decoded_df.toArrow().sort_by("doc_id")
    expected = [text or "" for text in texts]
    assert result["decoded"].to_pylist() == expected
    assert result["token_ids"].to_pylist() == SentencePieceProcessor(BPE_MODEL).encode(
        expected
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    utf8_lead_byte_id = 3 + 0xC3
    id_lists = [None, [], [1, 2], [None], [-1], [10**6], [utf8_lead_byte_id]]
    tokens_df = table(spark, enumerate(id_lists), "doc_id long, token_ids array<int>")
    assert in_order(decode(tokens_df, BPE_MODEL), "decoded") == [
        "",
        "",
        "",
        *[" ⁇ "] * 3,
        "�",
    ]


def test_rejects_pieces_spanning_word_boundaries(tmp_path):
    (tmp_path / "m").write_bytes(
        encode_piece("<unk>", 0, UNKNOWN) + encode_piece("of▁the", -1)
    )
    with pytest.raises(ValueError, match="across words"):
        SentencePieceModel(str(tmp_path / "m"))


def test_query_encodes_sample_corpus(spark, small_corpus):
    texts = in_order(read_corpus(spark, small_corpus), "text")
    expected = [
        (ids, len(ids), True) for ids in SentencePieceProcessor(BPE_MODEL).encode(texts)
    ]
    rows = sorted(queries.piece_round_trips(spark, small_corpus).collect())
    assert [row[1:] for row in rows] == expected
