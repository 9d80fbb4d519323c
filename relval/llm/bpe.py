"""Linear-time byte-level BPE encoding, and decoding.

Two tokens are *compatible* if merging their bytes by rank reproduces the same two tokens. Exactly one
tokenization of a piece of text has only compatible adjacent tokens, and it equals the result of
merging the whole piece (van Antwerpen and Neubeck, 2024). The encoder finds it by longest-match search
with backtracking, and records failed positions so that they are never revisited.
"""

import base64
import math
from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from relval.llm.frames import text_or_empty, with_python_columns
from relval.llm.memo import BoundedCache

# Standard byte-level pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(rank_file).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{rank_file} is not byte-level: some byte has no token")
    return ranks


class Encoder:
    """Byte-level BPE encoder. Bytes are represented as Latin-1 characters because the automaton requires strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.quick_splitter = regex.compile(pattern)
        self.careful_splitter = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token[::-1], token)
        self.automaton.make_automaton()
        self.shorter = BoundedCache(self._longest_proper_prefix)
        self.compatible = BoundedCache(self._merges_back, capacity=2**19)
        self.pieces = BoundedCache(self._encode_piece, capacity=2**19)

    def split(self, text: str) -> list[str]:
        """Pre-tokenize the text into matches of the pattern.

        The faster ``regex`` engine recognises newer Unicode letters that ``tokenizers`` treats as symbols.
        Python reports these as non-printable, so such texts fall back to the ``tokenizers`` engine.
        """
        if text.replace("\n", " ").isprintable() and not self.quick_splitter.groups:
            return self.quick_splitter.findall(text, concurrent=False)
        return [piece for piece, _ in self.careful_splitter.pre_tokenize_str(text)]

    def _longest_proper_prefix(self, token: str) -> str:
        return next(
            (
                token[:size]
                for size in range(len(token) - 1, 0, -1)
                if token[:size] in self.ranks
            ),
            "",
        )

    def _merges_back(self, tokens: tuple[str, ...]) -> bool:
        """Check whether merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
        get_rank = self.ranks.get
        parts = list("".join(tokens))
        while len(parts) > 1:
            ranks = [
                get_rank(left + right, math.inf) for left, right in pairwise(parts)
            ]
            min_rank = min(ranks)
            if min_rank == math.inf:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts) == tokens

    def _encode_piece(self, text: str) -> bytes:
        """Return the token ids of a piece, packed as C integers."""
        piece = text.encode().decode("latin-1")
        tokens = [piece] if piece in self.ranks else self._spell(piece)
        return array("i", [*map(self.ranks.__getitem__, tokens)]).tobytes()

    def _spell(self, piece: str) -> list[str]:
        """Tokenize a piece into its unique sequence of compatible tokens. Positions are offsets from its end."""
        # Scanning the reversed piece reports matches by start position, longest first.
        longest_match = dict(reversed([*self.automaton.iter(piece[::-1])]))
        compatible = self.compatible
        longest_prefix = self.shorter
        tokens = []
        failed_positions = set()
        position = len(piece) - 1
        token = longest_match[position]
        while token:
            end = position - len(token)
            if (
                end not in failed_positions
                and compatible[(tokens[-1], token) if tokens else (token,)]
            ):
                tokens.append(token)
                position, token = end, longest_match.get(end)
            elif not (token := longest_prefix[token]):
                failed_positions.add(position)
                token = tokens.pop()
                position += len(token)
        return tokens

    def _ids(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self.pieces.__getitem__, self.split(text))), np.intc
        )

    def encode(self, text: str) -> list[int]:
        return self._ids(text).tolist()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        ids = [self._ids(text) for text in texts.to_pylist()]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
        )


class Decoder:
    """Vectorised decoder from token id lists to bytes, using one lookup and one concatenation per batch."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        end_offsets = pc.cumulative_sum(id_lists.value_lengths().fill_null(0))
        offsets = pa.concat_arrays([pa.array([0], end_offsets.type), end_offsets])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )


def _broadcast_ranks(df: DataFrame, rank_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast({"ranks": read_ranks(rank_file)})


def _get_worker_encoder(ranks_broadcast: Broadcast, pattern: str) -> Encoder:
    """Return an encoder cached in the Python worker's broadcast value, so later tasks reuse its warm caches."""
    if "encoder" not in ranks_broadcast.value:
        ranks_broadcast.value["encoder"] = Encoder(
            ranks_broadcast.value["ranks"], pattern
        )
    return ranks_broadcast.value["encoder"]


def encode(
    documents: DataFrame,
    rank_file: str,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``token_ids`` by encoding each match of ``pattern`` independently, with no special tokens.

    Null and empty texts produce no ids, and run time is linear in the length of any text or word.
    Duplicate rows are each encoded, other columns are preserved except an existing ``token_ids``, and
    empty input gives empty output. There is no shuffle, and executors need no copy of ``rank_file``.
    """
    ranks_broadcast = _broadcast_ranks(documents, rank_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        encoder = _get_worker_encoder(ranks_broadcast, pattern)
        return ([encoder.encode_all(texts)] for texts in batches)

    return with_python_columns(
        documents, text_or_empty(text_column), encode_batches, "token_ids array<int>"
    )


def decode(
    encoded: DataFrame, rank_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into the binary column ``decoded``; null if the list is null or has a null or unknown id."""
    ranks_broadcast = _broadcast_ranks(encoded, rank_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        decoder = Decoder(ranks_broadcast.value["ranks"])
        return ([decoder.decode_all(id_lists)] for id_lists in batches)

    return with_python_columns(
        encoded,
        F.col(ids_column).try_cast("array<int>"),
        decode_batches,
        "decoded binary",
    )


def round_trip(
    documents: DataFrame,
    rank_file: str,
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, which avoids serialising the ids to the JVM and back.

    Null and empty texts produce no ids and empty bytes, and texts may have any length. Duplicate rows are each
    encoded, ``token_ids`` and ``decoded`` overwrite existing columns, and empty input gives empty output.
    """
    ranks_broadcast = _broadcast_ranks(documents, rank_file)

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        encoder = _get_worker_encoder(ranks_broadcast, pattern)
        decoder = Decoder(ranks_broadcast.value["ranks"])
        return (
            [ids, decoder.decode_all(ids)] for ids in map(encoder.encode_all, batches)
        )

    return with_python_columns(
        documents,
        text_or_empty(text_column),
        round_trip_batches,
        "token_ids array<int>, decoded binary",
    )
