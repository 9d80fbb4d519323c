"""Group spelling variants: rare words at edit distance 1 from a much more frequent word.

Similar words are found with PartEnum (Arasu, Ganti and Kaushik, 2006). A word's multiset of letters is encoded
as a binary vector with one dimension per occurrence of each letter, so one edit flips at most two bits.
The dimensions are partitioned, and a vector gets one signature for each way of omitting as many parts
as two flips can affect. Vectors within that Hamming distance are guaranteed to share a signature.

Anagrams share a vector, so the join treats them as one. Each matched vector pair determines the letter removed and
the letter added. That edit is applied to each word and verified by lookup, which avoids pairwise word comparisons.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_metrics,
    scratch_table,
    estimate_task_count,
)
from relval.llm.frames import ascii_lower, text_or_empty

# Word characters: ASCII letters, plus Latin-1 from the first accented letter onwards.
LETTER = "[A-Za-zÀ-ÿ]"
# Maximum number of bits flipped by a single insertion, deletion or substitution.
MAX_FLIPS = 2
# Target vectors per salt bucket. Signatures shared by more vectors are salted across tasks to limit skew.
BUCKET_SIZE = 256
VECTORS_PER_TASK = 20_000
WORDS_PER_TASK = 50_000


@dataclass(frozen=True)
class Partitioning:
    """Split of the dimensions into ``groups`` of ``parts`` each. More parts give more signatures and fewer false positives."""

    groups: int = 1
    parts: int = 6

    def __post_init__(self):
        if self.groups < 1 or self.parts <= MAX_FLIPS // self.groups:
            raise ValueError(f"{self} leaves no part for a signature")

    def choices(self) -> list[tuple[int, ...]]:
        """List each signature's parts, omitting ``MAX_FLIPS // groups`` as some group has at most that many flips."""
        parts_per_signature = self.parts - MAX_FLIPS // self.groups
        starts = range(0, self.groups * self.parts, self.parts)
        return [
            subset
            for start in starts
            for subset in combinations(
                range(start, start + self.parts), parts_per_signature
            )
        ]

    def projections(self, vector: str) -> Column:
        """Return a hash of the vector's set bits in each part."""
        num_parts = self.groups * self.parts
        bits_expr = f"filter({vector}, dimension -> pmod(xxhash64(dimension), {num_parts}) = part)"
        return F.expr(
            f"transform(sequence(0, {num_parts - 1}), part -> xxhash64(part, {bits_expr}))"
        )

    def signatures(self, projections: str) -> Column:
        return F.array(
            *(
                F.xxhash64(*(F.col(projections)[part] for part in subset))
                for subset in self.choices()
            )
        )


DEFAULT_PARTITIONING = Partitioning()


def extract_words(text_column: str, min_length: int = 1) -> Column:
    """Extract the maximal runs of at least ``min_length`` letters from a text, lower-casing ASCII letters only."""
    return F.regexp_extract_all(
        ascii_lower(text_or_empty(text_column)),
        F.lit(f"{LETTER}{{{max(min_length, 1)},}}+"),
        0,
    )


def count_words(
    documents: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n`` across the full texts.

    Null and empty texts contribute no words, duplicate rows are each counted, and other columns are ignored.
    """
    words = documents.select(
        F.explode_outer(extract_words(text_column, min_length)).alias("word")
    )
    return (
        words.groupBy("word")
        .agg(F.count("word").alias("n"))
        .filter(F.col("n") >= max(min_count, 1))
    )


def _build_letter_vectors(words: DataFrame) -> MaterializedFrame:
    """Return each multiset of ``letters`` with its number of ``anagrams`` and a sparse ``vector`` of named set bits.

    For example, the second "l" in a word sets the bit "l2".
    """
    letter_runs = F.regexp_extract_all("letters", F.lit(r"(?s)(.)\1*+"), 0)
    vector_expr = "flatten(transform(repeats, run -> transform(sequence(1, length(run)), nth -> left(run, 1) || nth)))"
    multisets = (
        words.groupBy("letters")
        .agg(F.count("*").alias("anagrams"))
        .withColumn("repeats", letter_runs)
    )
    return materialize_with_metrics(
        multisets.selectExpr("letters", "anagrams", f"{vector_expr} AS vector"),
        scratch_table,
    )


def _candidates(vectors: MaterializedFrame, partitioning: Partitioning) -> DataFrame:
    """Return multiset pairs that share a signature and may be one edit apart; ``letters1`` is never the shorter."""
    num_partitions = estimate_task_count(
        vectors.frame.sparkSession, vectors.rows, VECTORS_PER_TASK
    )
    # XOR-folding a vector into 64 bits can only cancel flips, so it gives a lower bound on the Hamming distance.
    fingerprint_expr = "aggregate(vector, 0L, (bits, dimension) -> bits ^ shiftleft(1L, hash(dimension) & 63)) AS bits"
    projected = scratch_table(
        vectors.frame.repartition(num_partitions, "letters").select(
            "letters",
            F.expr(fingerprint_expr),
            partitioning.projections("vector").alias("projections"),
        )
    )

    def build_join_keys(*length_offsets: int) -> DataFrame:
        signature = F.explode_outer(partitioning.signatures("projections")).alias(
            "signature"
        )
        df = projected.select("letters", "bits", signature).withColumn(
            "less", F.explode(F.lit(list(length_offsets)))
        )
        return df.select(
            "letters",
            "bits",
            F.xxhash64("signature", F.expr("length(letters) - less")).alias("key"),
        )

    salt_counts = (
        build_join_keys(0)
        .groupBy("key")
        .agg(F.ceil(F.count("*") / BUCKET_SIZE).alias("salts"))
    )
    skewed_keys = broadcast_if_small(salt_counts.filter("salts > 1"))

    def salt_join_side(side: int, df: DataFrame, salt_expr: str) -> DataFrame:
        salted = (
            df.join(skewed_keys, "key", "left")
            .fillna(1, ["salts"])
            .withColumn("salt", F.expr(salt_expr))
        )
        renamed = salted.selectExpr(
            "key", "salt", f"letters AS letters{side}", f"bits AS bits{side}"
        )
        return renamed.repartition(num_partitions, "key", "salt")

    return (
        salt_join_side(1, build_join_keys(0, 1), "explode(sequence(0L, salts - 1))")
        .join(
            salt_join_side(
                2, build_join_keys(0), "pmod(xxhash64(letters), salts)"
            ).hint("merge"),
            ["key", "salt"],
        )
        .filter(f"bit_count(bits1 ^ bits2) <= {MAX_FLIPS}")
        .filter("letters1 < letters2 OR length(letters1) > length(letters2)")
        .select("letters1", "letters2")
        .distinct()
    )


def _find_letter_edits(candidates: DataFrame, vectors: MaterializedFrame) -> DataFrame:
    """Return the source ``letters`` and the ``old`` and ``new`` letter for each pair within the Hamming threshold.

    ``new`` is empty for a deletion. A substitution uses the side with fewer anagrams to check as its source.
    """
    for side in (1, 2):
        side_vectors = vectors.hinted().selectExpr(
            *(f"{name} AS {name}{side}" for name in vectors.frame.columns)
        )
        candidates = candidates.join(side_vectors, f"letters{side}")

    def build_edit_expr(source: int, target: int) -> str:
        old, new = (
            f"coalesce(left(get(only{side}, 0), 1), '')" for side in (source, target)
        )
        return f"struct(letters{source} AS letters, {old} AS old, {new} AS new)"

    return (
        candidates.selectExpr(
            "*",
            "array_except(vector1, vector2) AS only1",
            "array_except(vector2, vector1) AS only2",
        )
        .filter(f"size(only1) + size(only2) <= {MAX_FLIPS}")
        .selectExpr(
            f"if(size(only2) = 1 AND anagrams2 < anagrams1, {build_edit_expr(2, 1)}, {build_edit_expr(1, 2)}) AS edit"
        )
        .select("edit.*")
    )


def find_single_edit_pairs(
    words: MaterializedFrame, partitioning: Partitioning = DEFAULT_PARTITIONING
) -> DataFrame:
    """Return each pair of words at Levenshtein distance 1 (in code points) exactly once, with both counts.

    ``words`` has one row per non-null ``word``, with its count ``n``. The result adds ``other`` and ``other_n``.
    """
    keyed_words = words.frame.withColumn(
        "letters", F.array_join(F.sort_array(F.split("word", "")), "")
    )
    vectors = _build_letter_vectors(keyed_words)
    edits = _find_letter_edits(_candidates(vectors, partitioning), vectors)
    num_partitions = estimate_task_count(
        keyed_words.sparkSession, words.rows, WORDS_PER_TASK
    )
    # Salt each multiset's anagrams across tasks, and replicate its edits to every salt value.
    salt_counts = vectors.hinted().select(
        "letters", F.ceil(F.col("anagrams") / BUCKET_SIZE).alias("salts")
    )
    keyed_words = keyed_words.join(salt_counts, "letters").selectExpr(
        "word", "n", "letters", "pmod(xxhash64(word), salts) AS salt"
    )
    edits = edits.join(salt_counts, "letters").selectExpr(
        "old", "new", "letters", "explode(sequence(0L, salts - 1)) AS salt"
    )
    return (
        keyed_words.repartition(num_partitions, "letters", "salt")
        .join(
            edits.repartition(num_partitions, "letters", "salt").hint("merge"),
            ["letters", "salt"],
        )
        .withColumn(
            "place", F.expr("explode_outer(sequence(instr(word, old), length(word)))")
        )
        # Deleting either of two identical adjacent letters gives the same word, so only try the first.
        .filter(
            "substr(word, place, 1) = old AND (new != '' OR place = 1 OR substr(word, place - 1, 1) != old)"
        )
        .selectExpr("word", "n", "overlay(word, new, place, 1) AS other")
        .join(words.hinted().selectExpr("word AS other", "n AS other_n"), "other")
        .select("word", "n", "other", "other_n")
    )


def _resolve_roots(canonical_forms: DataFrame, max_depth: int) -> DataFrame:
    """Follow each word's canonical forms to its ``root`` by pointer jumping: each join doubles the distance covered."""
    roots = canonical_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root"
    )
    for _ in range(max(max_depth - 1, 0).bit_length()):
        next_hops = roots.selectExpr("word AS root", "root AS further")
        roots = scratch_table(
            roots.join(next_hops, "root", "left").selectExpr(
                "word", "coalesce(further, root) AS root"
            )
        )
    return roots


def group_variants(
    counts: DataFrame,
    dominance: int = 5,
    partitioning: Partitioning = DEFAULT_PARTITIONING,
) -> DataFrame:
    """Return each word from ``count_words`` with its canonical ``form``, ``root`` and neighbour count ``n_near``.

    The form is the most frequent neighbour at edit distance 1, with ties broken by code-point order, provided
    that its count ``form_n`` is at least ``dominance`` times the word's; otherwise both are null. The root is
    the end of the chain of forms, so words that share a root make up a group. Counts of duplicate words are summed.
    Rows without a word or a positive count are ignored, as are other columns. Empty input returns no rows.
    """
    if dominance < 2:
        raise ValueError("A form must be at least twice as common as its variant")
    totals = (
        counts.filter("word != '' AND n > 0").groupBy("word").agg(F.sum("n").alias("n"))
    )
    words = materialize_with_metrics(
        totals, scratch_table, spread=F.expr("coalesce(max(n) / min(n), 1D)")
    )
    symmetric_pairs_expr = "inline(array(struct(word, other, other_n), struct(other AS word, word AS other, n AS other_n)))"
    neighbours = (
        find_single_edit_pairs(words, partitioning)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word")
        .agg(
            F.count("*").alias("n_near"),
            F.expr("min(struct(-other_n AS rank, other, other_n)) AS best"),
        )
    )
    canonical_forms = scratch_table(
        words.frame.join(neighbours, "word", "left")
        .withColumn(
            "best",
            F.when(F.col("best.other_n") >= dominance * F.col("n"), F.col("best")),
        )
        .selectExpr(
            "word",
            "best.other AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "best.other_n AS form_n",
        )
    )
    # Counts grow by a factor of at least `dominance` at each step, which bounds the chain length.
    roots = _resolve_roots(
        canonical_forms, math.ceil(math.log(words.metrics["spread"], dominance))
    )
    return canonical_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
