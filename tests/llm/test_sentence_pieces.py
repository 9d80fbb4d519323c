import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from relval.llm import piece_model, sentence_pieces
from relval.llm.jobs import PIECE_MODEL_FILE, vocabulary_path
from relval.llm.piece_model import Kind, read_piece_model
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)

FRAGMENTS = [
    *" ▁\na=.é😀1",
    "  ",
    " " * 15,
    "\r\n",
    "the",
    "ing",
    "aa",
    "--",
    "日本",
    "<s>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map(
    "".join
)


@pytest.fixture(scope="module")
def model_file() -> str:
    return vocabulary_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file) -> sentence_pieces.Encoder:
    return sentence_pieces.Encoder(read_piece_model(model_file))


@pytest.fixture(scope="module")
def decoder(model_file) -> sentence_pieces.Decoder:
    return sentence_pieces.Decoder(read_piece_model(model_file))


@settings(max_examples=1500, deadline=None)
@given(text=TEXT_STRATEGY)
def test_encode_matches_sentencepiece(encoder, library, text):
    assert encoder.encode(text).tolist() == library.encode(text)


def test_encode_matches_sentencepiece_for_single_and_doubled_pieces(encoder, library):
    texts = [piece * repeats for piece in encoder.scores for repeats in (1, 2)]
    assert [encoder.encode(text).tolist() for text in texts] == library.encode(texts)


def test_last_pieces_returns_final_piece_of_every_prefix(encoder, library):
    word = "internationalisations"
    expected = [
        library.encode(word[:length], out_type=str)[-1]
        for length in range(1, len(word) + 1)
    ]
    assert encoder.last_pieces(f"▁{word}") == ["▁", *expected]


@settings(max_examples=1500, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 31_999)
        | st.integers(0, 262)
        | st.sampled_from([1, 35, 172, 198, 28_705])
    )
)
def test_decode_matches_sentencepiece(decoder, library, ids):
    assert decoder.decode(np.array(ids, np.intc)) == library.decode(ids)


def test_text_is_not_segmented_when_pieces_span_words():
    assert sentence_pieces.segment_pattern(["▁of", "the", "."]).findall("▁the.▁▁") == [
        "▁the",
        ".",
        "▁▁",
    ]
    assert sentence_pieces.segment_pattern(["▁of▁the", "."]).findall("▁the.\n▁") == [
        "▁the.\n▁"
    ]


def test_handles_edge_case_rows_and_colliding_columns(spark, model_file, library):
    documents = with_colliding_columns(
        make_documents(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
    )
    rows = sentence_pieces.round_trip(documents, model_file).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or ""),
            row.text or "",
        )
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(documents, model_file), model_file
        ).collect()
        == rows
    )


def test_empty_input_returns_no_rows(spark, model_file):
    result = sentence_pieces.round_trip(make_documents(spark, []), model_file)
    assert result.collect() == [] and result.columns[-2:] == ["token_ids", "decoded"]


def test_invalid_token_ids_decode_to_null(spark, model_file):
    token_ids = frame(
        spark,
        "token_ids array<int>",
        [(None,), ([None],), ([-1],), ([32_000],), ([],), ([1, 272, 2],)],
    )
    assert [
        row.decoded for row in sentence_pieces.decode(token_ids, model_file).collect()
    ] == [None] * 4 + ["", "the"]


def test_model_options_are_applied_or_rejected(model_file, tmp_path):
    # Build two synthetic models by appending a protobuf field, which overrides its earlier value.
    no_prefix_path = tmp_path / "without_space.model"
    unigram_path = tmp_path / "unigram.model"
    no_prefix_path.write_bytes(Path(model_file).read_bytes() + b"\x1a\x02\x18\x00")
    unigram_path.write_bytes(Path(model_file).read_bytes() + b"\x12\x02\x18\x01")
    model = read_piece_model(str(no_prefix_path))
    ids = sentence_pieces.Encoder(model).encode(" the end")
    assert ids.tolist() == SentencePieceProcessor(
        model_file=str(no_prefix_path)
    ).encode(" the end")
    assert sentence_pieces.Decoder(model).decode(ids) == " the end"
    with pytest.raises(ValueError, match="is not a BPE model"):
        read_piece_model(str(unigram_path))


def field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a protobuf field. Integer values and byte lengths must be below 128."""
    if isinstance(value, bytes):
        wire_type, body = 2, bytes([len(value)]) + value
    else:
        wire_type, body = (
            (5, struct.pack("<f", value))
            if isinstance(value, float)
            else (0, bytes([value]))
        )
    high, low = divmod(8 * field_number + wire_type, 128)
    return bytes([low + 128, high] if high else [low]) + body


RESERVED_TOKENS = ["<turn>", "<turn>>", "n>a", "▁<sep>", "aa=", "😀😀"]
TOKENIZER_VARIANTS = {
    "no byte fallback": (False, False, True),
    "squeezed spaces": (True, True, True),
    "squeezed spaces and none added": (False, True, False),
}


@pytest.fixture(scope="module", params=TOKENIZER_VARIANTS)
def variant(request, model_file, tmp_path_factory):
    """Return (reference processor, encoder, decoder) for a synthetic model with custom options and reserved tokens."""
    byte_fallback, remove_extra_whitespaces, add_dummy_prefix = TOKENIZER_VARIANTS[
        request.param
    ]
    base_model = read_piece_model(model_file)
    entries = [
        *zip(base_model.pieces, base_model.scores, base_model.kinds),
        *((piece, 0.0, Kind.USER_DEFINED) for piece in RESERVED_TOKENS),
    ]
    pieces = (
        field(piece_model.TEXT, piece.encode())
        + field(piece_model.SCORE, score)
        + field(piece_model.KIND, kind)
        for piece, score, kind in entries
        if byte_fallback or kind != Kind.BYTE
    )
    trainer_spec = field(piece_model.MODEL_TYPE, piece_model.BPE) + field(
        piece_model.BYTE_FALLBACK, byte_fallback
    )
    normalizer_spec = field(piece_model.ADDS_SPACE, add_dummy_prefix) + field(
        piece_model.SQUEEZES_SPACES, remove_extra_whitespaces
    )
    options = field(piece_model.TRAINING, trainer_spec) + field(
        piece_model.NORMALISER, normalizer_spec
    )
    path = tmp_path_factory.mktemp("models") / "variant.model"
    path.write_bytes(
        b"".join(field(piece_model.PIECES, piece) for piece in pieces) + options
    )
    model = read_piece_model(str(path))
    return (
        SentencePieceProcessor(model_file=str(path)),
        sentence_pieces.Encoder(model),
        sentence_pieces.Decoder(model),
    )


@settings(max_examples=400, deadline=None)
@given(
    text=st.lists(
        st.sampled_from([*FRAGMENTS, *RESERVED_TOKENS, "<sep>", "𝔵", "\U0010fff0"]),
        max_size=40,
    ).map("".join)
)
def test_variants_match_sentencepiece_on_unknown_characters_whitespace_and_reserved_tokens(
    variant, text
):
    library, encoder, decoder = variant
    ids = encoder.encode(text)
    assert (ids.tolist(), decoder.decode(ids)) == (
        library.encode(text),
        library.decode(library.encode(text)),
    )


@settings(max_examples=400, deadline=None)
@given(
    pieces=st.lists(
        st.sampled_from(
            ["▁", "▁▁", "▁the", "a", "<s>", "<unk>", "<0x20>", "<0xC3>", "▁<sep>"]
        )
    )
)
def test_variants_match_sentencepiece_when_decoding_leading_spaces(variant, pieces):
    library, _, decoder = variant
    ids = [library.piece_to_id(piece) for piece in pieces]
    assert decoder.decode(np.array(ids, np.intc)) == library.decode(ids)
