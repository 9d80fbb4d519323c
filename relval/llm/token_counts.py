"""Exact token counts for texts of any length, using overlap resynchronisation.

A tokenizer uses on the order of a hundred bytes per output token, so very long texts are encoded in
overlapping chunks. Tokens near a chunk edge are unreliable. However, tokenizers split words from left to
right and encode each independently, so the later chunk is correct from any word boundary both chunks share.
Counts are merged at that boundary. If the overlap has no such boundary, it is doubled until it does.
"""

import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from relval.llm.frames import text_or_empty, with_python_columns
from relval.llm.memo import BoundedCache

# Maximum lookahead of a pre-tokenizer pattern past a word, e.g. the "'ll" after "we".
LOOKAHEAD_CHARS = 4
# With byte-level pre-tokenization, a space after a non-whitespace character always starts a word.
_WORD_SPACE = re.compile(r" (?<=\S )")
_WHOLE_WORDS = re.compile(r" (?<=\S ).*\S(?= )", re.DOTALL)
# Byte-level vocabularies map non-printable bytes and the space to code points starting at U+0100.
_UNPRINTED_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SPELLING = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTED_BYTES)}


class Chunk(NamedTuple):
    """The tokens of ``text[start:end]``. ``words`` maps each word's offset to the index of its first token.

    Interior tokens that cannot fall in an overlap may be None, and their words may be omitted.
    """

    start: int
    end: int
    ids: list[int | None]
    words: dict[int, int]


class JsonEncoder:
    """Encodes chunks with a ``tokenizers`` file. A special token that appears in the text counts as one token."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = config["added_tokens"]
        # If a chunk ends inside a special token, everything from that token's start is invalid.
        self.unsafe_tail = LOOKAHEAD_CHARS + max(
            (len(token["content"]) for token in added_tokens), default=0
        )

        pre_tokenizer = config["pre_tokenizer"] or {}
        self.splits_at_spaces = (
            config["normalizer"] is None
            and pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and all(
                re.fullmatch(r"[<\[]\S*", token["content"]) for token in added_tokens
            )
            and not any(token["rstrip"] for token in added_tokens)
        )
        self.word_counts = BoundedCache(self._count_word, capacity=2**19)

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _count_word(self, word: str) -> int:
        """Count the tokens in a space-prefixed word.

        Alphabetic words need no pre-tokenization, and a trailing period or comma is one token.
        """
        letters = word[:-1] if word.endswith((".", ",")) else word
        if not letters.isalpha():
            return len(self._encode(" " + word))
        byte_encoded = (
            (" " + letters).encode().decode("latin-1").translate(_BYTE_SPELLING)
        )
        return (
            len(self.tokenizer.model.tokenize(byte_encoded)) + len(word) - len(letters)
        )

    def _extend(self, chunk: Chunk, text: str, start: int, end: int) -> None:
        encoding = self._encode(text[start:end])
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        word_starts = (
            index
            for index in range(1, len(word_ids))
            if word_ids[index] != word_ids[index - 1]
        )
        chunk.words.update(
            {start + offsets[index][0]: len(chunk.ids) + index for index in word_starts}
        )
        chunk.ids.extend(encoding.ids)

    def chunk(self, text: str, start: int, end: int, overlap: int) -> Chunk:
        chunk = Chunk(start, end, [], {})
        if interior := self.splits_at_spaces and _WHOLE_WORDS.search(
            text, start + overlap, end - overlap
        ):
            self._extend(chunk, text, start, interior.start())
            chunk.ids.extend([None] * self.count(interior[0]))
            start = interior.end()
        self._extend(chunk, text, start, end)
        return chunk

    def count(self, text: str) -> int:
        """Count tokens in a span with no chunk boundary. No offsets are needed, so cached word counts can be reused."""
        if not self.splits_at_spaces:
            return len(self._encode(text))
        first, *rest = _WORD_SPACE.split(text)
        return len(self._encode(first)) + sum(map(self.word_counts.__getitem__, rest))


class PieceEncoder:
    """Encodes chunks with a ``sentencepiece`` model whose pieces don't span words (the default)."""

    unsafe_tail = LOOKAHEAD_CHARS

    def __init__(self, content: bytes):
        self.processor = SentencePieceProcessor(model_proto=content)

    def chunk(self, text: str, start: int, end: int, overlap: int) -> Chunk:
        encoding = self.processor.encode(text[start:end], out_type="offset_mapping")
        piece_pairs = enumerate(pairwise(encoding["pieces"]), 1)
        word_starts = (
            index
            for index, (prev, piece) in piece_pairs
            if piece.startswith("▁") and not prev.endswith("▁")
        )
        return Chunk(
            start,
            end,
            encoding["ids"],
            {start + encoding["offsets"][index][0]: index for index in word_starts},
        )

    def count(self, text: str) -> int:
        return len(self.processor.encode(text))


def _find_stable_boundary(
    left: Chunk, right: Chunk, unsafe_tail: int
) -> tuple[int, int] | None:
    """Find a whole word in the overlap, away from both chunk edges, that both chunks tokenize identically.

    Return the index of its first token in each chunk, or None if there is no such word.
    """
    shared_offsets = (
        pos
        for pos in left.words.keys() & right.words.keys()
        if right.start < pos <= left.end - unsafe_tail
    )
    for start, end in pairwise(sorted(shared_offsets)):
        if (
            left.ids[left.words[start] : left.words[end]]
            == right.ids[right.words[start] : right.words[end]]
        ):
            return left.words[start], right.words[start]
    return None


def count_tokens_chunked(
    text: str, encoder: JsonEncoder | PieceEncoder, chunk_chars: int, overlap_chars: int
) -> int:
    """Count the tokens in a text, encoding at most one chunk plus a few times its longest word at once."""
    if len(text) <= chunk_chars:
        return encoder.count(text)
    overlap = overlap_chars
    left = encoder.chunk(text, 0, chunk_chars, overlap)
    total = 0
    first_uncounted = 0
    while left.end < len(text):
        right = encoder.chunk(text, left.end - overlap, left.end + chunk_chars, overlap)
        boundary = _find_stable_boundary(left, right, encoder.unsafe_tail)
        if boundary is None:
            left = encoder.chunk(text, left.start, left.end + overlap, 2 * overlap)
            overlap = 2 * overlap
        else:
            total += boundary[0] - first_uncounted
            left = right
            first_uncounted = boundary[1]
            overlap = overlap_chars
    return total + len(left.ids) - first_uncounted


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the token count of each full text excluding BOS and EOS tokens.

    ``tokenizer_file`` is a ``.json`` or ``.model`` file. It is broadcast, so executors need no local copy.
    Null and empty texts count as 0, and counts do not depend on the chunk sizes. Duplicate rows are
    each counted, other columns pass through unless they share a name with an output column, and empty
    input gives empty output. No shuffle is required.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("The overlap must be positive and shorter than a chunk")
    path = Path(tokenizer_file)
    encoder_type = PieceEncoder if path.suffix == ".model" else JsonEncoder
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_bytes()
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[list]:
        encoder = encoder_type(tokenizer_broadcast.value)
        for texts in batches:
            yield [
                [
                    count_tokens_chunked(text, encoder, chunk_chars, overlap_chars)
                    for text in texts.to_pylist()
                ]
            ]

    with_byte_counts = documents.withColumn(
        "n_bytes", F.octet_length(text_or_empty(text_column)).cast("long")
    )
    return with_python_columns(
        with_byte_counts,
        text_or_empty(text_column),
        count_batch_tokens,
        "n_tokens long",
    )
