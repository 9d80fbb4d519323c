"""Tests that hashing word shingles preserves set sizes and overlaps."""

from itertools import combinations_with_replacement

from hypothesis import given, settings
from hypothesis import strategies as st

from relval.llm.jaccard import shingle_sets

# Synthetic inputs: word fragments around the 8-byte boundary, whitespace, and control bytes that resemble whitespace.
FRAGMENTS = [
    b"a",
    b"A",
    b"\0",
    b"1234567",
    b"12345678",
    b"abcdefgh",
    b"\xc3\x89",
    b"\xc3\xa9",
    b"\x1c",
    b"\x08",
]
WHITESPACE = [b" ", b"  ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS + WHITESPACE), max_size=30).map(
    b"".join
)


def word_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=6), st.integers(1, 5))
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, width):
    sets = zip(
        shingle_sets(texts, width),
        (word_shingles(text, width) for text in texts),
        strict=True,
    )
    for (hashes, shingles), (
        other_hashes,
        other_shingles,
    ) in combinations_with_replacement(sets, 2):
        assert hashes.tolist() == sorted(set(hashes.tolist()))
        assert len(set(hashes) & set(other_hashes)) == len(shingles & other_shingles)


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    texts = [
        b"12345678abcdefgh",
        b"abcdefgh12345678",
        b"x" * 100_000,
        b"x" * 100_001,
        b"x" * 99_999 + b"y",
    ]
    batch_hashes = [hashes.item() for hashes in shingle_sets(texts, 4)]
    assert len(set(batch_hashes)) == len(texts)
    assert batch_hashes == [
        hashes.item() for text in texts for hashes in shingle_sets([text], 4)
    ]
