import random
from functools import cache
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from relval.llm import bpe
from relval.llm.jobs import RANK_FILE, vocabulary_path
from tests.builders import frame
from tests.llm.brute_force import merging_encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)


@cache
def encoder_of(name: str) -> bpe.Encoder:
    return bpe.Encoder(bpe.read_ranks(vocabulary_path(name)))


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.text() | st.text("aeinst '.=-0\n", max_size=200))
def test_backtracking_encoder_matches_tiktoken(name, text):
    assert encoder_of(name).encode(text) == merging_encoder(name).encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_code_points():
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x20000, 0x40000, 7)]
    # The contraction is a single token only after a letter, a digit or whitespace.
    mismatches = [
        hex(code_point)
        for code_point in code_points
        if (encoder_of(RANK_FILE).split(text := f"{chr(code_point)}'s")[-1] == "'s")
        != (
            merging_encoder(RANK_FILE).encode_ordinary(text)[-1]
            == encoder_of(RANK_FILE).ranks["'s"]
        )
    ]
    assert not mismatches


@pytest.mark.parametrize("seed", range(20))
def test_encoder_matches_tiktoken_on_random_vocabularies(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 35)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = bpe.Encoder(ranks)
    oracle = tiktoken.Encoding(
        "", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    for text in ("".join(rng.choices("ab", k=size)) for size in range(1, 60)):
        assert encoder.encode(text) == oracle.encode_ordinary(text)


def test_compatibility_checks_are_linear_in_word_length(monkeypatch):
    encoder, checks = encoder_of(RANK_FILE), []

    class LookupRecorder(dict):
        def __missing__(self, tokens, original=encoder.compatible):
            checks.append(tokens)
            return original[tokens]

    monkeypatch.setattr(encoder, "compatible", LookupRecorder())
    text = "".join(random.Random(0).choices("aeinrst", k=20_000))
    assert encoder.encode(text) == merging_encoder(RANK_FILE).encode_ordinary(text)
    assert len(checks) < 3 * len(text)


def test_edge_case_rows_round_trip(spark):
    documents = with_colliding_columns(
        make_documents(spark, EDGE_CASE_ROWS), "token_ids"
    )
    path = vocabulary_path(RANK_FILE)
    rows = bpe.decode(bpe.encode(documents, path), path).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_colliding_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == merging_encoder(RANK_FILE).encode_ordinary(
            row.text or ""
        )
        assert row.decoded == (row.text or "").encode()


def test_arrays_with_unknown_ids_decode_to_null(spark):
    df = frame(
        spark,
        "token_ids array<long>",
        zip([[64, 65], [], None, [64, None], [-1], [50_256], [2**40]]),
    )
    assert [
        row.decoded for row in bpe.decode(df, vocabulary_path(RANK_FILE)).collect()
    ] == [b"ab", b"", *[None] * 5]
