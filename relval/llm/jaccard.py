"""Exact Jaccard self-join of word shingle sets, using set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

1. Deduplicate identical sets, and prune sets with too many unique shingles to reach the threshold with any
   other. This removes most of a corpus, and only requires counting shingles in a fraction of the hash range.
2. Build an inverted index on the rarest shingles of each remaining set. Posting lists are split into blocks
   of equal-sized sets, sorted by position, so a probe skips the rest of a block at the first entry that fails.
   Candidate pairs are filtered with bitmaps proportional to set size before any shingles are fetched.
3. Assign each set an *anchor*: the most typical set in its home posting list, if the two match. The set is
   stored as a delta from its anchor, and its overlaps are derived from those computed for the anchor.

Sets that share an anchor are already connected, so grouping skips their blocks too: a cluster of
near-duplicates is never expanded into all its pairs. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_metrics,
    scratch_table,
)
from relval.llm.frames import (
    row_key,
    unique_column_name,
    text_or_empty,
    with_python_columns,
    join_lookup_columns,
)
from relval.operators.graphs import find_connected_components

# Approximate maximum number of entries per posting list block.
BLOCK_ENTRIES = 1024
# The prefilter samples this multiple of the fraction of shingles by which matching sets may differ.
SCREEN_MARGIN = Fraction(5, 3)
BITMAP_WORDS = 4
# Maximum bits per shingle in a fine bitmap. The coarse bitmap must stay small because every index entry stores it.
FINE_BITS = 16
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


def _hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's offset and hash: the sum of its 8-byte chunk hashes, salted with the remaining length."""
    padded = b" " + text.lower() + b" " * 8
    octets = np.frombuffer(padded, np.uint8)
    is_whitespace = (octets == ord(" ")) | (
        (octets >= ord("\t")) & (octets <= ord("\r"))
    )
    starts, ends = (
        np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]).reshape(-1, 2).T
    )
    uint64_view = np.ndarray(len(text), "<u8", padded, offset=1, strides=(1,))

    def hash_chunks(offsets: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining = (word_ends - offsets).view(np.uint64)
        return _mix_hash(
            (uint64_view[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            ^ (remaining * _HASH_MULTIPLIERS[0])
        )

    hashes = hash_chunks(starts, ends)
    word_indices = np.repeat(np.arange(len(starts)), (ends - starts - 1) // 8)
    chunk_indices = (
        1 + np.arange(len(word_indices)) - np.searchsorted(word_indices, word_indices)
    )
    np.add.at(
        hashes,
        word_indices,
        hash_chunks(starts[word_indices] + 8 * chunk_indices, ends[word_indices]),
    )
    return starts, hashes


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes."""
    hashes = np.full(max(len(word_hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIERS[1]
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def shingle_sets(texts: list[bytes], words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text; fewer than ``words_per_shingle`` words form one shingle.

    Words are split on ASCII whitespace, and only A to Z are lowercased. All texts are hashed as one array
    to avoid a per-word Python loop, and shingles that cross a text boundary are ignored.
    """
    starts, word_hashes = _hash_words(b" ".join(texts))
    shingle_hashes = _hash_shingles(word_hashes, words_per_shingle)
    text_boundaries = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    for start, end in pairwise(text_boundaries.tolist()):
        if end - start < words_per_shingle:
            yield _hash_shingles(word_hashes[start:end], max(end - start, 1))
        else:
            hashes = np.sort(shingle_hashes[start : end - words_per_shingle + 1])
            yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def _build_parity_bitmaps(slices: Iterator[pa.Array]) -> Iterator[list]:
    """Build a bitmap for each shingle list, with one bit per hash bin that is set if the bin's count is odd."""
    n_bins = 64 * BITMAP_WORDS
    for batch in slices:
        bin_offsets = np.repeat(
            np.arange(len(batch)) * n_bins, batch.value_lengths().to_numpy()
        )
        counts = np.bincount(
            bin_offsets + batch.flatten().to_numpy() % n_bins,
            minlength=len(batch) * n_bins,
        )
        yield [list(np.packbits(counts & 1).view(np.int64).reshape(-1, BITMAP_WORDS))]


def _build_fine_bitmaps(slices: Iterator[pa.Array]) -> Iterator[list]:
    """Build bitmaps like ``_build_parity_bitmaps``, with enough bins (a power of two) that differences rarely cancel."""

    def build_bitmap(shingles: np.ndarray) -> bytes:
        octets = np.zeros(1 << (len(shingles) * FINE_BITS // 16).bit_length(), np.uint8)
        np.bitwise_xor.at(
            octets,
            (shingles >> 3) % len(octets),
            (1 << (shingles & 7)).astype(np.uint8),
        )
        return octets.tobytes()

    return (
        [[build_bitmap(shingles.values.to_numpy()) for shingles in batch]]
        for batch in slices
    )


def _hamming_distances(slices: Iterator[pa.Array]) -> Iterator[list]:
    """Compute the Hamming distance of each pair of fine bitmaps, XOR-folding the longer to the shorter's length."""

    def hamming_distance(shorter: bytes, longer: bytes) -> int:
        chunks = (
            int.from_bytes(longer[i : i + len(shorter)])
            for i in range(0, len(longer), len(shorter))
        )
        return reduce(xor, chunks, int.from_bytes(shorter)).bit_count()

    return (
        [[hamming_distance(*sorted(pair, key=len)) for pair in batch.to_pylist()]]
        for batch in slices
    )


def _with_shingle_sets(
    texts: DataFrame, words_per_shingle: int, fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Replace ``text`` with its set's ``digest`` and ``size``, and its ``shingles`` in a ``fraction`` of the hash range."""
    max_hash = int(fraction * (2**64 - 1)) - 2**63

    def compute(slices: Iterator[pa.Array]) -> Iterator[list]:
        for batch in slices:
            sets = list(shingle_sets(batch.to_pylist(), words_per_shingle))
            digests = [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in sets]
            yield [
                digests,
                [len(hashes) for hashes in sets],
                [hashes[hashes <= max_hash] for hashes in sets],
            ]

    schema_ddl = "digest binary, size long, shingles array<long>"
    return with_python_columns(
        texts, F.col("text").cast("binary"), compute, schema_ddl
    ).drop("text")


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Keep only the ``shingles`` that each set shares with other sets, sorted by ascending frequency.

    The first ``twice`` shingles occur in exactly two sets, and ``holders`` lists the frequencies of the rest. Two
    is the most common frequency for a shared shingle, so only shingles with other frequencies are joined back.
    """
    occurrences = sets.selectExpr("set", "explode(shingles) AS shingle")
    frequencies = occurrences.groupBy("shingle").agg(
        F.expr("count(*) AS holders"), F.expr("min(set) AS set")
    )
    frequencies = scratch_table(frequencies.filter("holders != 2"))
    unique_and_frequent = (
        occurrences.join(
            frequencies.filter("holders > 2").drop("set").hint("merge"), "shingle"
        )
        .unionByName(frequencies.filter("holders = 1"))
        # Repartition first, since map-side partial aggregation does not shrink collected lists.
        .repartition("set")
        .groupBy("set")
        .agg(
            F.expr("collect_list(if(holders = 1, shingle, NULL)) AS private"),
            F.expr(
                "sort_array(collect_list(if(holders > 2, (holders, shingle), NULL))) AS frequent"
            ),
        )
    )
    return (
        sets.join(unique_and_frequent.hint("merge"), "set", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("private", "frequent")}
        )
        .selectExpr(
            *("set", "size", "frequent.holders"),
            "int(size - size(private) - size(frequent)) AS twice",
            "concat(array_except(shingles, concat(private, frequent.shingle)), frequent.shingle) AS shingles",
        )
    )


def _min_key_sql(key_column: str) -> str:
    """Return a SQL aggregate for the minimum row key in a group, ordering null ids last."""
    return f"min_by({key_column}, ({key_column}.id IS NULL, {key_column}))"


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The threshold is treated as an exact decimal, so a similarity equal to it is a match. A text that is null
    or has no words has an empty set and no matches, and long texts are not truncated. Repeated rows are
    duplicates, while rows with the same id but different texts are separate documents. A row with a null id
    can match, but never supplies a group's id. Only the id and text columns are read, and empty input gives
    empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        words_per_shingle: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if words_per_shingle < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self.documents = documents
        self.words_per_shingle = words_per_shingle
        self.id_column = id_column
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.key = row_key(id_column, text_column)
        self.texts = documents.select(
            self.key.alias("key"), text_or_empty(text_column).alias("text")
        )

    def groups(self) -> DataFrame:
        """Return the documents with ``n_shingles``, ``class_id`` and ``component_id`` added.

        ``class_id`` is the smallest id with an identical shingle set, and ``component_id`` is the smallest id
        in the connected component. Existing columns with these names are overwritten.
        """
        group_lookup = (
            self._rows.join(self._labels, "digest", "left")
            .selectExpr(
                "key", "size", "first.id AS class_id", "leader.id AS component_id"
            )
            .distinct()
        )
        return join_lookup_columns(
            self.documents,
            self.key,
            group_lookup,
            lambda row: {
                "n_shingles": F.coalesce(row["size"], F.lit(0)),
                "class_id": F.coalesce(row["class_id"], self.id_column),
                "component_id": F.coalesce(row["component_id"], self.id_column),
            },
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``class_id1``, ``class_id2`` (see ``groups``) and ``jaccard``."""
        class_ids = self._classes.hinted().select("set", "first.id")
        return (
            self._links(across_anchors_only=False)
            .join(class_ids.toDF("set", "set_id"), "set")
            .join(class_ids.toDF("other", "other_id"), "other")
            .selectExpr(
                "least(set_id, other_id) AS class_id1",
                "greatest(set_id, other_id) AS class_id2",
                "jaccard",
            )
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each group, unchanged. All rows without words are kept."""
        key_column = unique_column_name(self.documents, "key")
        duplicate_keys = broadcast_if_small(
            self._rows.join(self._labels, "digest")
            .groupBy(F.col("key").alias(key_column), F.expr("key = leader AS stays"))
            .count()
            .filter("NOT stays OR count > 1")
        )
        join_condition = self.key == F.col(key_column)
        repeated_representatives = self.documents.join(
            duplicate_keys.filter("stays").select(key_column), join_condition
        )
        unique_rows = self.documents.join(
            duplicate_keys.select(key_column), join_condition, "left_anti"
        )
        return unique_rows.union(
            repeated_representatives.dropDuplicates([key_column]).drop(key_column)
        )

    def _suffices(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for whether sets of these sizes sharing ``overlap`` shingles meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"({denominator + numerator}L * ({overlap}) >= {numerator}L * ({size} + {other_size}))"

    @cached_property
    def _rows(self) -> DataFrame:
        """Rows with words, each with its ``key``, ``serial`` id, set ``digest`` and ``shingles`` for prefiltering."""
        fraction = min(SCREEN_MARGIN * (1 - self.threshold) + Fraction(1, 256), 1)
        rows = _with_shingle_sets(self.texts, self.words_per_shingle, fraction).filter(
            "size > 0"
        )
        return scratch_table(rows.withColumn("serial", F.monotonically_increasing_id()))

    @cached_property
    def _classes(self) -> MaterializedFrame:
        """Distinct sets that have duplicates or pass the prefilter (``hopeful``), keyed by minimum serial (``set``)."""
        aggregations = F.expr("min(serial) AS set"), F.expr("count(*) AS copies")
        # A shingle is unique to a set if it occurs in no more rows than its first row's set does.
        unique_shingle_counts = (
            self._rows.selectExpr("serial", "explode(shingles) AS shingle")
            .groupBy("shingle")
            .agg(*aggregations)
            .groupBy("set", "copies")
            .count()
        )
        classes = (
            self._rows.groupBy("digest", "size")
            .agg(*aggregations, F.expr(f"{_min_key_sql('key')} AS first"))
            .join(unique_shingle_counts, ["set", "copies"], "left")
            .selectExpr("*", "size - coalesce(count, 0) AS shareable")
            .selectExpr(
                "*", f"{self._suffices('shareable', 'size', 'shareable')} AS hopeful"
            )
            .filter("hopeful OR copies > 1")
        )
        return materialize_with_metrics(
            classes.select("digest", "set", "first", "hopeful"), scratch_table
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Sets that pass the prefilter, with their shared ``shingles`` sorted by ascending frequency.

        The first shingle that a set shares with any matching set is in its ``prefix``. ``bitmap`` holds the
        shingle count parities of a few hundred hash bins. In a cluster of near-duplicates, the shingles are all
        about as frequent as the last prefix shingle. ``home`` is the first such shingle, and ``typicality`` is
        their count minus the count of rarer shingles, so it is highest for the cluster's original document.
        """
        candidate_keys = (
            self._classes.hinted().filter("hopeful").selectExpr("first AS key", "set")
        )
        texts = self.texts.join(candidate_keys, "key").select("set", "text").distinct()
        full_sets = scratch_table(
            _with_shingle_sets(texts, self.words_per_shingle).drop("digest")
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        ranked = (
            _sort_shingles_by_frequency(full_sets)
            .selectExpr(
                "*",
                f"int(twice + size(holders) - ({numerator} * size - 1) DIV {denominator}) AS prefix_size",
            )
            .filter("prefix_size > 0")
            .selectExpr(
                "*", "coalesce(get(holders, prefix_size - twice - 1), 2) AS usual"
            )
            .selectExpr(
                "*",
                "if(usual >= 4, twice, 0) + size(filter(holders, held -> 2 * held <= usual)) AS rare",
            )
            .selectExpr(
                *("set", "size", "shingles"),
                "slice(shingles, 1, prefix_size) AS prefix",
                "shingles[rare] AS home",
                """twice + size(filter(holders, held -> held < 2 * usual)) - 2 * rare - (size - size(shingles))
                AS typicality""",
            )
        )
        return scratch_table(
            with_python_columns(
                ranked, F.col("shingles"), _build_parity_bitmaps, "bitmap array<long>"
            )
        )

    def _sets_as(self, name: str) -> DataFrame:
        return self._sets.selectExpr(
            f"set AS {name}", f"size AS {name}_size", f"shingles AS {name}_shingles"
        )

    @cached_property
    def _lists(self) -> MaterializedFrame:
        """The ``length`` and most typical set (``host``) of each posting list that is a home list or exceeds a block."""
        return materialize_with_metrics(
            self._sets.selectExpr(
                "set", "home", "typicality", "explode(prefix) AS shingle"
            )
            .groupBy("shingle")
            .agg(
                F.expr("count(*) AS length"),
                F.expr("max_by(set, (typicality, set)) AS host"),
                F.expr("any(shingle = home) AS is_home"),
            )
            .filter(f"length > if(is_home, 1, {BLOCK_ENTRIES})")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Each set with its ``anchor`` and its delta from that anchor, as ``added`` and ``removed`` shingles.

        The anchor is the ``host`` of the set's home posting list if the two match, and otherwise the set itself.
        """
        return scratch_table(
            self._sets.join(
                self._lists.hinted().selectExpr("shingle AS home", "host"),
                "home",
                "left",
            )
            .selectExpr(
                "*", "coalesce(host, set) AS anchor", "size(shingles) AS shared"
            )
            .join(self._sets_as("anchor"), "anchor")
            .selectExpr("*", "array_except(shingles, anchor_shingles) AS added")
            .selectExpr(
                "*",
                f"{self._suffices('shared - size(added)', 'size', 'anchor_size')} AS follows",
            )
            .selectExpr(
                *("set", "size", "shared", "bitmap", "prefix"),
                "if(follows, anchor, set) AS anchor",
                "if(follows, added, array()) AS added",
                "if(follows, array_except(anchor_shingles, shingles), array()) AS removed",
            )
        )

    def _postings(self) -> DataFrame:
        """Return the inverted index entries, each with the count of shingles ``remaining`` from its position onwards.

        Posting lists that exceed one block are sharded, and ``resident`` flags entries anchored to the list's ``host``.
        """
        return (
            self._members.selectExpr("*", "posexplode(prefix) AS (place, shingle)")
            .join(
                self._lists.hinted().filter(f"length > {BLOCK_ENTRIES}"),
                "shingle",
                "left",
            )
            .selectExpr(
                *("shingle", "set", "size", "anchor", "bitmap"),
                "size - shared AS private",
                "shared - place AS remaining",
                "anchor = host AS resident",
                f"pmod(xxhash64(set), 1 + length DIV {BLOCK_ENTRIES}) AS shard",
            )
        )

    def _candidates(self, across_anchors_only: bool) -> DataFrame:
        """Return candidate pairs of a ``set`` and an ``other`` of equal or smaller size, whose anchor is ``family``."""
        postings = self._postings()
        blocks = (
            postings.filter(self._suffices("remaining", "size", "size"))
            .groupBy("shingle", F.expr("resident IS TRUE"), "size", "anchor", "shard")
            .agg(
                F.expr(
                    "sort_array(collect_list((remaining, set, private, bitmap)), false)"
                )
            )
            .drop("shard")
            .toDF("list", "of_residents", "block_size", "family", "entries")
        )
        # Sets flagged as resident are already connected, so an extra join key lets them skip each other's blocks.
        probe_keys = f"if(resident IS NULL OR resident AND {across_anchors_only}, array(false), array(false, true))"
        probes = postings.selectExpr("*", f"explode({probe_keys}) AS among_residents")

        def position_filter(entry: str) -> str:
            return self._suffices(
                f"least(remaining, {entry}.remaining)", "size", "block_size"
            )

        hamming_distance = " + ".join(
            f"bit_count(bitmap[{i}] ^ entry.bitmap[{i}])" for i in range(BITMAP_WORDS)
        )
        max_overlap = f"(size + block_size - private - entry.private - ({hamming_distance})) DIV 2"
        # Pairs within a block are generated in both orders, so keep only one.
        may_match = f"""(block_size < size OR family != anchor OR entry.set < set)
            AND {self._suffices(max_overlap, "size", "block_size")}"""
        # Stop scanning a block at the first entry that may match or fails the position filter (as all later ones would).
        join_condition = f"""shingle = list AND among_residents = of_residents
            AND (block_size < size OR block_size = size AND family <= anchor)
            AND NOT (family = anchor AND {across_anchors_only})
            AND {position_filter("entries[0]")} AND exists(entries, entry -> NOT {position_filter("entry")} OR {may_match})"""
        other_sets = (
            f"filter(entries, entry -> {position_filter('entry')} AND {may_match}).set"
        )
        candidates = probes.join(blocks, F.expr(join_condition)).selectExpr(
            "set", "anchor", "family", f"explode({other_sets}) AS other"
        )
        return self._sifted(scratch_table(candidates.distinct()))

    def _sifted(self, candidates: DataFrame) -> DataFrame:
        """Filter candidate pairs with bitmaps proportional to set size, since long texts saturate the coarse ones."""
        set_ids = candidates.selectExpr("explode(array(set, other)) AS set").distinct()
        sets = self._sets.join(broadcast_if_small(set_ids), "set").selectExpr(
            "set", "size", "shingles"
        )
        with_bitmaps = with_python_columns(
            sets, F.col("shingles"), _build_fine_bitmaps, "bitmap binary"
        )
        fine_bitmaps = materialize_with_metrics(
            with_bitmaps.selectExpr(
                "set", "size", "size(shingles) AS shared", "bitmap"
            ),
            scratch_table,
        )
        pairs = candidates
        for side in ("set", "other"):
            pairs = pairs.join(
                fine_bitmaps.hinted().toDF(
                    side, f"{side}_size", f"{side}_shared", f"{side}_bitmap"
                ),
                side,
            )
        with_distances = with_python_columns(
            pairs,
            F.array("set_bitmap", "other_bitmap"),
            _hamming_distances,
            "flipped long",
        )
        may_match = self._suffices(
            "(set_shared + other_shared - flipped) DIV 2", "set_size", "other_size"
        )
        return scratch_table(
            with_distances.filter(may_match).select(*candidates.columns)
        )

    def _links(self, across_anchors_only: bool) -> DataFrame:
        """Return candidates that meet the threshold. Full sets are compared once per anchor; its members use deltas."""
        candidates = self._candidates(across_anchors_only)
        anchor_diffs = (
            candidates.select("anchor", "other")
            .distinct()
            .join(self._sets_as("anchor"), "anchor")
            .join(self._sets_as("other"), "other")
            .selectExpr(
                *("anchor", "other", "other_size"),
                "size(anchor_shingles) AS anchor_shared",
                "array_except(anchor_shingles, other_shingles) AS lacking",
                "array_except(other_shingles, anchor_shingles) AS extra",
            )
        )
        overlap_gained = "size(array_intersect(added, extra))"
        overlap_lost = "size(array_except(removed, lacking))"
        return (
            candidates.join(
                self._members.select("set", "size", "added", "removed"), "set"
            )
            .join(anchor_diffs, ["anchor", "other"])
            .selectExpr(
                "*",
                f"anchor_shared - size(lacking) + {overlap_gained} - {overlap_lost} AS overlap",
            )
            .filter(self._suffices("overlap", "size", "other_size"))
            .selectExpr(
                "set",
                "anchor",
                "other",
                "family",
                "overlap / (size + other_size - overlap) AS jaccard",
            )
        )

    @cached_property
    def _labels(self) -> DataFrame:
        """Lookup from ``digest`` to the representative row keys of its class (``first``) and component (``leader``).

        Sets that have no duplicates and fail the prefilter are omitted.
        """
        anchor_edges = self._links(across_anchors_only=True).select("anchor", "family")
        classes = materialize_with_metrics(
            self._classes.frame.join(
                self._members.select("set", "anchor"), "set", "left"
            )
            .join(
                find_connected_components(anchor_edges).toDF("anchor", "component"),
                "anchor",
                "left",
            )
            .selectExpr(
                "digest", "first", "coalesce(component, anchor, set) AS component"
            )
        )
        # Representatives never outnumber classes, so they can be broadcast whenever the classes can.
        representatives = classes.frame.groupBy("component").agg(
            F.expr(f"{_min_key_sql('first')} AS leader")
        )
        representatives = (
            F.broadcast(representatives)
            if classes.broadcastable
            else scratch_table(representatives)
        )
        return broadcast_if_small(
            classes.frame.join(representatives, "component").drop("component")
        )
