"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each sliding window of word n-grams, the n-gram with the minimum hash becomes a fingerprint. Two texts
that share a full window select the same n-gram, so joining on fingerprints finds every shared span of that
length while processing only a fraction of the n-grams. Each candidate match is then extended by comparing
the actual words, so the result is exact despite hash collisions. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relval.execution import broadcast_if_small, materialize_with_metrics, union_all
from relval.llm.frames import (
    ascii_lower,
    row_key,
    unique_column_name,
    text_or_empty,
    join_lookup_columns,
)

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-z\x80-\x{10FFFF}A-Z0-9]+"
_POSITION_MASK = 2**31 - 1


def _extract_words(text_column: str) -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty(text_column)), F.lit(WORD_PATTERN), 0
    )


def _winnow_fingerprints(
    texts: DataFrame, ngram_size: int, min_window: int, max_window: int
) -> DataFrame:
    """Winnow ``words`` so that every span of ``min_window`` words contains a selected n-gram.

    Each fingerprint has its position (``place``) and enough context for any surrounding span of ``max_window``
    words: ``behind`` (nearest word first) and ``ahead`` (starting with the n-gram). Spans are exploded into rows
    without a shuffle, so whole-stage codegen produces one loop, whereas array lambdas would be interpreted.
    """
    # Start hashing one word before each span, so that it can also compute the previous span's selection.
    hash_columns = [f"hash{offset}" for offset in range(min_window + 1)]
    ngram_columns = [f"mark{offset}" for offset in range(min_window - ngram_size + 2)]
    previous_min, current_min = (
        f"least({', '.join(columns)}, {2**63 - 1})"
        for columns in (ngram_columns[:-1], ngram_columns[1:])
    )
    preceding_words_sql = ", ".join(
        f"get(words, place - {offset})"
        for offset in range(1, max_window - ngram_size + 1)
    )

    def build_ngram_hash_sql(offset: int) -> str:
        """Build SQL for an n-gram's hash with its position in the low bits, so ties go to the leftmost n-gram."""
        return f"(xxhash64({', '.join(hash_columns[offset : offset + ngram_size])}) & {~_POSITION_MASK}L) | (span + {offset})"

    return (
        texts.selectExpr(
            "*", f"explode(sequence(0, size(words) - {min_window})) AS span"
        )
        .selectExpr(
            "*",
            *(
                f"xxhash64(get(words, span - 1 + {offset})) AS {name}"
                for offset, name in enumerate(hash_columns)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{build_ngram_hash_sql(offset)} AS {name}"
                for offset, name in enumerate(ngram_columns)
            ),
        )
        .selectExpr(
            "*",
            f"explode(if(span = 0 OR {current_min} != {previous_min}, array({current_min}), NULL)) AS chosen",
        )
        .selectExpr("*", f"int(chosen & {_POSITION_MASK}) - 1 AS place")
        .selectExpr(
            *(name for name in texts.columns if name != "words"),
            "place",
            f"xxhash64(slice(words, place + 1, {ngram_size})) AS fingerprint",
            f"array({preceding_words_sql}) AS behind",
            f"slice(words, place + 1, {max_window}) AS ahead",
        )
    )


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Build SQL for the length of the common prefix of two word arrays."""
    matches_sql = f"zip_with({left}, {right}, (one, other) -> (one = other) IS TRUE)"
    return f"int(array_position(array_append({matches_sql}, false), false) - 1)"


def _find_matching_spans(
    texts: DataFrame,
    items: DataFrame,
    ngram_size: int,
    min_window: int,
    max_window: int,
) -> DataFrame:
    """Find spans of ``texts`` that contain a full window of a benchmark item, for the given range of window sizes."""
    item_fingerprints = broadcast_if_small(
        _winnow_fingerprints(items, ngram_size, min_window, max_window)
        .selectExpr(
            "fingerprint",
            "item_id",
            "window",
            "behind AS item_behind",
            "ahead AS item_ahead",
        )
        .distinct()
    )
    return (
        _winnow_fingerprints(
            texts.filter(F.size("words") >= min_window),
            ngram_size,
            min_window,
            max_window,
        )
        .join(item_fingerprints, "fingerprint")
        .selectExpr(
            "*",
            f"place - {_common_prefix_length_sql('behind', 'item_behind')} AS start",
        )
        .selectExpr(
            "*", f"place + {_common_prefix_length_sql('ahead', 'item_ahead')} AS end"
        )
        # A filter would be pushed into the join condition, where its lambdas would disable codegen.
        .selectExpr(
            "key",
            "item_id",
            "inline(if(end - start >= window, array(struct(start, end)), NULL))",
        )
    )


def _find_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    ngram_size: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Find the word ranges ``start`` to ``end`` where document ``key`` matches ``item_id``. Ranges may overlap."""
    if not 0 < ngram_size <= window:
        raise ValueError(
            "A gram must have at least one word, and no more than a window"
        )
    items = materialize_with_metrics(
        benchmark.select("item_id", _extract_words("text").alias("words"))
        .withColumn("window", F.least(F.size("words"), F.lit(window)))
        .filter("window > 0"),
        windows=F.collect_set("window"),
    )
    # Use explode so the words are computed once, not re-evaluated in each filter and lambda that references them.
    texts = documents.select(
        row_key(id_column, text_column).alias("key"), F.col(text_column).alias("text")
    ).select("key", F.explode(F.array(_extract_words("text"))).alias("words"))

    # An item shorter than ngram_size is treated as a single n-gram, so each such length needs a separate pass.
    windows_by_ngram_size: dict[int, list[int]] = {}
    for length in items.metrics["windows"] or [window]:
        windows_by_ngram_size.setdefault(min(length, ngram_size), []).append(length)
    return union_all(
        _find_matching_spans(
            texts,
            items.frame.filter(F.col("window").isin(lengths)),
            size,
            min(lengths),
            max(lengths),
        )
        for size, lengths in windows_by_ngram_size.items()
    )


def _collapse_to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous ranges with exclusive ends."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("end")),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Flag the words of each document that are part of ``window`` consecutive words shared with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``; items shorter than ``window`` must match in full. The result adds
    ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word ranges with exclusive ends) and the sorted matching
    ``item_ids``. ``ngram_size`` only trades off the number of fingerprints against false-positive candidates.

    Null and empty texts in either input have no words and no matches, and long texts are not truncated. Items
    with a null id produce matches but are not listed, and duplicate items are listed once. Duplicate documents
    each get a result, with or without an id. Other columns are preserved unless an output column has the same
    name. Empty ``documents`` gives empty output, and an empty ``benchmark`` gives no matches.
    """
    matches = (
        _find_contaminated_spans(
            documents, benchmark, window, ngram_size, id_column, text_column
        )
        .select(
            "key",
            "item_id",
            F.explode(F.sequence("start", F.col("end") - 1)).alias("place"),
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("place")).alias("places"),
            F.collect_set("item_id").alias("items"),
        )
        .select(
            "key",
            F.size("places").alias("n_hit"),
            _collapse_to_ranges(F.col("places")).alias("spans"),
            "items",
        )
    )
    return join_lookup_columns(
        documents,
        row_key(id_column, text_column),
        matches,
        lambda match: {
            "n_words": F.regexp_count(
                text_or_empty(text_column), F.lit(WORD_PATTERN)
            ).cast("long"),
            "n_hit": F.coalesce(match["n_hit"], F.lit(0)).cast("long"),
            "hit_spans": F.coalesce(match["spans"], F.array()),
            "item_ids": F.coalesce(F.sort_array(match["items"]), F.array()),
        },
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    ngram_size: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which ``find_contamination`` would flag any word, and return the rest unchanged."""
    key_column = unique_column_name(documents, "contaminated")
    contaminated_keys = _find_contaminated_spans(
        documents, benchmark, window, ngram_size, id_column, text_column
    ).select(F.col("key").alias(key_column))
    return documents.join(
        broadcast_if_small(contaminated_keys.distinct()),
        row_key(id_column, text_column) == F.col(key_column),
        "left_anti",
    )
