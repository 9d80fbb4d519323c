"""SentencePiece BPE encoding and decoding. The encoder uses dynamic programming over prefixes.

Two pieces are *compatible* if applying BPE merges to their characters, highest score first, yields the same pair.
A sequence of pieces is the encoding of its text if and only if all adjacent pairs are compatible, so every
prefix of a valid encoding is also valid (van Antwerpen and Neubeck, 2024). Each prefix of a text therefore
has exactly one possible last piece: the Aho-Corasick match ending there that is compatible with the last
piece of the preceding prefix. The encoder builds a table of these pieces, then backtracks to get the token IDs.
"""

import math
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from relval.llm.frames import text_or_empty, with_python_columns
from relval.llm.memo import BoundedCache
from relval.llm.piece_model import SPACE, Kind, PieceModel, read_piece_model

# Python's "surrogateescape" error handler maps each malformed byte to a code point in this range.
MALFORMED_BYTE = re.compile("[\udc80-\udcff]")


def segment_pattern(pieces: list[str]) -> re.Pattern:
    """Build a regex that splits text at boundaries no piece crosses, so segments can be encoded and cached separately.

    A segment is a run of letters or of non-letters, with its leading spaces. Letters are inferred from
    the vocabulary: characters that are transitively connected to "e" by appearing in the same piece.
    """
    char_sets = [set(piece.lstrip(SPACE)) for piece in pieces]
    if any(SPACE in chars for chars in char_sets):
        return re.compile(".+", re.DOTALL)
    letters = {"e"}
    while (
        new_letters := set().union(
            *(chars for chars in char_sets if not letters.isdisjoint(chars))
        )
        - letters
    ):
        letters |= new_letters
    letter_class = re.escape("".join(sorted(letters)))
    return re.compile(
        f"{SPACE}*+(?:[{letter_class}]+|[^{letter_class}{SPACE}]+)|{SPACE}+"
    )


def build_segmenter(
    pieces: list[str], reserved: list[str]
) -> Callable[[str], list[str]]:
    """Return a function that splits text on ``reserved`` pieces (leftmost-longest), then by ``segment_pattern``."""
    find_segments = segment_pattern(pieces).findall
    if not reserved:
        return find_segments
    split = re.compile(
        f"({'|'.join(map(re.escape, sorted(reserved, key=len, reverse=True)))})"
    ).split
    return lambda text: [
        segment
        for i, part in enumerate(split(text))
        for segment in ([part] if i % 2 else find_segments(part))
    ]


class Encoder:
    def __init__(self, model: PieceModel):
        self.normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        piece_to_id = model.ids_of(Kind.NORMAL)
        self.scores = {
            piece: model.scores[token_id] for piece, token_id in piece_to_id.items()
        }
        self.packed_ids = {
            piece: array("i", [token_id]).tobytes()
            for piece, token_id in piece_to_id.items()
        }
        self.byte_ids = model.byte_ids() if model.byte_fallback else None
        self.unknown_id = model.kinds.index(Kind.UNKNOWN)
        self.reserved_ids = model.ids_of(Kind.USER_DEFINED)
        self.segments = build_segmenter(list(piece_to_id), list(self.reserved_ids))
        self.automaton = ahocorasick.Automaton()
        for piece in piece_to_id:
            if self._merges_back((piece,)):
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.compatible = BoundedCache(self._merges_back, capacity=2**19)
        self.encoded = BoundedCache(self._encode_segment, capacity=2**19)

    def _merges_back(self, pieces: tuple[str, ...]) -> bool:
        """Check whether BPE merges (highest score, then leftmost) rebuild one or two pieces from their characters."""
        get_score = self.scores.get
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [
                get_score(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return tuple(symbols) == pieces

    def last_pieces(self, segment: str) -> list[str]:
        """Return the last piece of each prefix's encoding. An unknown character is treated as its own piece."""
        table = list(segment)
        resolved_end = -1
        compatible = self.compatible
        # Matches with the same end position arrive longest first, so a single character is the final fallback.
        for end, piece in self.automaton.iter(segment):
            if (
                end != resolved_end
                and (size := len(piece)) > 1
                and (size > end or compatible[table[end - size], piece])
            ):
                table[end], resolved_end = piece, end
        return table

    def _encode_segment(self, segment: str) -> bytes:
        """Return a segment's token IDs, packed as C integers."""
        if segment in self.reserved_ids:
            return array("i", [self.reserved_ids[segment]]).tobytes()
        table = self.last_pieces(segment)
        reversed_ids = []
        end = len(segment) - 1
        while end >= 0:
            piece = table[end]
            reversed_ids.append(
                self.packed_ids.get(piece) or self._encode_unknown(piece)
            )
            end -= len(piece)
        return b"".join(reversed(reversed_ids))

    def _encode_unknown(self, character: str) -> bytes:
        ids = (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        ids = np.frombuffer(
            b"".join(
                map(self.encoded.__getitem__, self.segments(self.normalize(text)))
            ),
            np.intc,
        )
        if self.byte_ids:
            return ids
        # Collapse consecutive unknown tokens into one.
        return ids[(ids != self.unknown_id) | (np.diff(ids, prepend=-1) != 0)]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        ids = [self.encode(text) for text in texts.to_pylist()]
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
        )


class Decoder:
    def __init__(self, model: PieceModel):
        self.surfaces = np.array(
            [model.surface(token_id) for token_id in range(len(model.pieces))], object
        )
        self.is_control = np.array(model.kinds) == Kind.CONTROL
        strip_leading_space = model.adds_space or model.squeezes_spaces
        self.has_added_space = [
            strip_leading_space and piece.startswith(SPACE) for piece in model.pieces
        ]
        # Mask of the tokens that produce no output at the start of a text.
        self.is_silent = self.is_control | [
            model.squeezes_spaces and piece == SPACE for piece in model.pieces
        ]

    def decode(self, ids: np.ndarray) -> str | None:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.surfaces):
            return None
        is_skippable = self.is_silent[ids]
        if is_skippable.all():
            return ""
        ids = ids[is_skippable.argmin() :]
        # Control tokens produce no output, but bytes on either side of one must not combine into a character.
        text = "".join(
            map(self._spell, np.split(ids, np.flatnonzero(self.is_control[ids])))
        )
        return text[1:] if self.has_added_space[ids[0]] else text

    def _spell(self, ids: np.ndarray) -> str:
        raw_bytes = b"".join(self.surfaces[ids].tolist())
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return MALFORMED_BYTE.sub(
                "\N{REPLACEMENT CHARACTER}", raw_bytes.decode(errors="surrogateescape")
            )

    def decode_all(self, id_lists: pa.ListArray) -> list[str | None]:
        return [
            self.decode(ids.values.fill_null(-1).to_numpy()) if ids.is_valid else None
            for ids in id_lists
        ]


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        {"model": read_piece_model(model_file)}
    )


def _get_worker_coder(model_broadcast: Broadcast, coder_class: type):
    """Get or create the encoder or decoder stored with this worker's model, so that later tasks reuse its caches."""
    if coder_class.__name__ not in model_broadcast.value:
        model_broadcast.value[coder_class.__name__] = coder_class(
            model_broadcast.value["model"]
        )
    return model_broadcast.value[coder_class.__name__]


def encode(
    documents: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column matching the sentencepiece library's output, without BOS or EOS tokens.

    Null and empty texts produce an empty array, and run time is linear in the length of any text or word.
    Duplicate rows are each encoded. An existing ``token_ids`` column is replaced and other columns are preserved.
    Empty input returns no rows. There is no shuffle, and executors do not need a copy of ``model_file``.
    """
    model_broadcast = _broadcast_model(documents, model_file)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [_get_worker_coder(model_broadcast, Encoder).encode_all(texts)]
            for texts in batches
        )

    return with_python_columns(
        documents, text_or_empty(text_column), encode_batches, "token_ids array<int>"
    )


def decode(
    encoded: DataFrame, model_file: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column, which is null if the ID array is null or contains a null or out-of-range ID.

    Control tokens produce no output, and each invalid UTF-8 byte becomes U+FFFD. Rows and
    other columns are handled as in ``encode``.
    """
    model_broadcast = _broadcast_model(encoded, model_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [_get_worker_coder(model_broadcast, Decoder).decode_all(id_lists)]
            for id_lists in batches
        )

    return with_python_columns(
        encoded,
        F.col(ids_column).try_cast("array<int>"),
        decode_batches,
        "decoded string",
    )


def round_trip(
    documents: DataFrame, model_file: str, text_column: str = "text"
) -> DataFrame:
    """Apply ``encode`` and ``decode`` in one pass, with the same edge-case handling; null text decodes as empty.

    The decoded text is normalised by the model, with each U+2581 replaced by a space. A model without byte
    fallback emits its unknown-token placeholder for each run of out-of-vocabulary characters.
    """
    model_broadcast = _broadcast_model(documents, model_file)

    def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            ids = _get_worker_coder(model_broadcast, Encoder).encode_all(texts)
            yield [ids, _get_worker_coder(model_broadcast, Decoder).decode_all(ids)]

    return with_python_columns(
        documents,
        text_or_empty(text_column),
        round_trip_batches,
        "token_ids array<int>, decoded string",
    )
