"""Detect and redact PII: direct identifiers and the terms that could re-identify them.

Masking an address is not enough if a nearby name only ever appears with that address. Each identifier is
therefore treated as a *protected entity* c, and the disclosure risk of a term t is estimated from the corpus
as their pointwise mutual information, log p(c, t) / (p(c) p(t)). A term that discloses at least ``1 / alpha``
of the entity's information content, -log p(c), is sanitised with it (Sánchez and Batet, 2016). The term is
generalised if a safe broader term exists, and redacted otherwise. All processing runs in the JVM.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_metrics,
    scratch_table,
)
from relval.llm.frames import unique_column_name, text_or_empty, join_lookup_columns

# Regex for each identifier kind. Possessive quantifiers and lookbehinds keep matching linear on any input.
IDENTIFIER_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
KINDS = (*IDENTIFIER_PATTERNS, TERM)
REDACTION_PLACEHOLDER = "[REDACTED]"
CHUNK_CHARS = 256
# Log-likelihood ratio threshold. About one term in a million reaches it by chance.
MIN_EVIDENCE = 14
# MinHash LSH parameters: two texts are near-duplicates if all their MinHashes match in at least one band. This
# flags about 90% of pairs that share 80% of their terms, and about 5% of pairs that share 50%.
BANDS, HASHES_PER_BAND = 12, 8


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control which terms count as revealing and how they are replaced.

    A larger ``alpha`` is stricter; at 1, only terms that fully disclose an entity are sanitised.
    A term co-occurs with an entity if it appears anywhere in the same text, outside the identifiers. Rare
    words produce spurious associations, so the co-occurrence must be statistically significant and seen in
    at least ``min_support`` texts, excluding near-duplicates. Entities in fewer such texts pool their support
    by kind: a term applies to each of them if it co-occurs that often with different entities in different texts.
    ``taxonomy`` maps a lower-case ``term`` to its ``broader`` term. By default, a number is generalised
    by masking its second half, as in ``19##``.
    """

    alpha: float = 1.5
    min_support: int = 3
    taxonomy: DataFrame | None = None


@dataclass(frozen=True)
class _CorpusStats:
    """The document count, per-term document frequencies, and distinct texts containing PII (identifiers masked)."""

    documents: int
    vocabulary: DataFrame
    personal: DataFrame


def _digest(text_column: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text_column), 256))


def _passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        weighted = (F.ascii(F.substring(digits, -pos_from_right, 1)) - ord("0")) * (
            2 - pos_from_right % 2
        )
        return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit) % 10
        == 0
    )


def _normalize_identifier(kind: Column, value: Column) -> Column:
    """Return the canonical form of an identifier, or null if it fails validation for its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_valid_ip = F.forall(
        F.split(value, r"\."), lambda octet: octet.try_cast("double") <= 255
    )
    return (
        F.when(kind == "email", F.lower(value))
        .when((kind == "ip") & is_valid_ip, value)
        .when((kind == "card") & _passes_luhn(digits), digits)
        .when(
            (kind == "phone") & F.length(digits).between(8, 15),
            F.concat(F.lit("+"), digits),
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _find_pattern_matches(
    texts: DataFrame, patterns: Mapping[str, str], **extra_columns: Column
) -> DataFrame:
    """Return the regex matches in each distinct text, with the text's row count (``copies``) and ``extra_columns``.

    Extra columns may reference ``kind`` and the matched ``value``. Offsets are computed as running sums of
    lengths because Spark has no function that returns all match positions.
    """
    text = F.col("text")
    matches_by_kind = (
        F.when(
            text.rlike(pattern),
            F.struct(
                F.lit(kind).alias("kind"),
                F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"),
                F.split(text, pattern).alias("before"),
            ),
        )
        for kind, pattern in patterns.items()
    )
    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("pos"))
    return (
        texts.groupBy("key", "text")
        .agg(F.count("*").alias("copies"))
        .select("key", "copies", F.inline(F.array(*matches_by_kind)))
        .select("key", "copies", "kind", F.posexplode(F.arrays_zip("value", "before")))
        .select("key", "copies", "kind", "pos", "col.*")
        .filter("value IS NOT NULL")
        .withColumns(
            {
                "size": F.length("value"),
                "advance": F.length("before") + F.length("value"),
                **extra_columns,
            }
        )
        .select(
            "key",
            "copies",
            "kind",
            (end - F.col("size")).alias("start"),
            end.alias("end"),
            *extra_columns,
        )
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return the valid identifier matches, each with its normalised ``entity``."""
    text = F.col("text")
    candidates = texts.filter(
        text.rlike("[@0-9]") & text.rlike("|".join(IDENTIFIER_PATTERNS.values()))
    )
    matches = _find_pattern_matches(
        candidates,
        IDENTIFIER_PATTERNS,
        entity=_normalize_identifier(F.col("kind"), F.col("value")),
    )
    return scratch_table(matches.filter("entity IS NOT NULL"))


def _collect_sorted_spans(spans: DataFrame, replacement: Column) -> DataFrame:
    """Collect each text's ``spans`` sorted by start offset; ``covered`` is the maximum end of the preceding spans."""
    window = Window.partitionBy("key").orderBy("start", F.desc("end"), "kind")
    max_prev_end = F.coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    return (
        spans.withColumn("covered", max_prev_end)
        .withColumn("replacement", replacement)
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("start", "covered", "end", "kind", "replacement")
                )
            ).alias("spans")
        )
    )


def _replace_spans(
    documents: DataFrame, key: Column, sorted_spans: DataFrame, text_column: str
) -> DataFrame:
    """Join ``sorted_spans`` (from ``_collect_sorted_spans``) on ``key`` and replace those spans in each document."""
    spans_column = unique_column_name(documents, "spans")
    chunks_column = unique_column_name(documents, "chunks")
    spans = F.col(spans_column)
    chunks = F.col(chunks_column)

    def slice_text(start: Column, end: Column) -> Column:
        # Slicing from chunks is roughly linear in the slice length, whereas `substring` would scan the whole text.
        chunk_indices = F.sequence(
            (start / CHUNK_CHARS).cast("int"), (end / CHUNK_CHARS).cast("int")
        )
        joined_chunks = F.array_join(
            F.transform(chunk_indices, lambda index: F.get(chunks, index)), ""
        )
        return F.substring(
            joined_chunks,
            (start % CHUNK_CHARS + 1).cast("int"),
            (end - start).cast("int"),
        )

    def render_span(span: Column) -> Column:
        preceding_text = slice_text(span["covered"], span["start"])
        return F.when(
            span["end"] > span["covered"], F.concat(preceding_text, span["replacement"])
        )

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        text_chunks = F.regexp_extract_all(
            text_or_empty(text_column), F.lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0
        )
        return {
            spans_column: lookup_row["spans"],
            chunks_column: F.when(lookup_row.isNotNull(), text_chunks),
        }

    trailing_text = slice_text(
        F.array_max(spans["end"]), F.array_size(chunks) * CHUNK_CHARS
    )
    rewritten = F.concat_ws("", F.transform(spans, render_span), trailing_text)
    return (
        join_lookup_columns(documents, key, sorted_spans, build_columns)
        .withColumn(
            text_column, F.when(spans.isNull(), F.col(text_column)).otherwise(rewritten)
        )
        .drop(spans_column, chunks_column)
    )


def _mask_identifiers(texts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Replace identifiers with spaces so that they are not tokenised as terms. Offsets are preserved."""
    spaces = F.repeat(
        F.lit(" "), (F.col("end") - F.greatest("start", "covered")).cast("int")
    )
    return _replace_spans(
        texts, F.col("key"), _collect_sorted_spans(mentions, spaces), "text"
    )


def _generalisations(vocabulary: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Map each ``term`` to its ``broader`` term, with a lower bound on the broader term's document frequency."""
    term = F.col("term")
    half_length = F.floor(F.length("term") / 2).cast("int")
    broader = F.when(
        term.rlike("^[0-9]{3,}$"),
        F.rpad(F.left(term, half_length), F.length(term), "#"),
    )
    if taxonomy is not None:
        taxonomy_lookup = broadcast_if_small(
            taxonomy.groupBy("term").agg(F.min("broader").alias("given"))
        )
        vocabulary = vocabulary.join(taxonomy_lookup, "term", "left")
        broader = F.coalesce("given", broader)
    child_terms = vocabulary.select(
        "term", broader.alias("broader"), "term_documents"
    ).filter("broader IS NOT NULL")
    parent_terms = vocabulary.join(
        child_terms.select("broader").distinct(), term == F.lower("broader")
    )
    doc_freqs = child_terms.select("broader", "term_documents").union(
        parent_terms.select("broader", "term_documents")
    )
    lower_bounds = doc_freqs.groupBy("broader").agg(
        F.max("term_documents").alias("broader_documents")
    )
    return child_terms.join(lower_bounds, "broader").select(
        "term", "broader", "broader_documents"
    )


def _explode_distinct_terms() -> Column:
    return F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")


def _build_corpus_stats(texts: DataFrame, mentions: DataFrame) -> _CorpusStats:
    masked = _mask_identifiers(texts, mentions)
    vocabulary = (
        masked.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(F.count("*").alias("term_documents"))
    )
    pii_texts = masked.join(
        broadcast_if_small(mentions.select("key").distinct()), "key", "left_semi"
    ).distinct()
    return _CorpusStats(
        texts.count(), scratch_table(vocabulary), scratch_table(pii_texts)
    )


def _group_cooccurring_entities(mentions: DataFrame) -> MaterializedFrame:
    """Assign a shared group ID (``circle``) to entities of the same kind that occur in exactly the same texts.

    Such entities have identical counts, so a list of addresses of any length costs the same as a single address.
    """
    text_set_hashes = (F.bit_xor(F.xxhash64(F.lit(salt), "key")) for salt in range(2))
    return materialize_with_metrics(
        mentions.select("key", "copies", "kind", "entity")
        .distinct()
        .groupBy("kind", "entity")
        .agg(
            F.xxhash64("kind", *text_set_hashes).alias("circle"),
            F.expr("sum(copies) AS entity_documents"),
            F.count("*"),
        )
        .toDF("kind", "entity", "circle", "entity_documents", "texts")
    )


def _find_shared_lsh_bands(texts: DataFrame) -> DataFrame:
    """Return the ``key`` of each text that has terms, with the LSH bands it shares with other texts."""
    minhashes = [
        F.min(F.xxhash64("hash", F.lit(salt)))
        for salt in range(BANDS * HASHES_PER_BAND)
    ]
    signatures = scratch_table(
        texts.select("key", _explode_distinct_terms())
        .withColumn("hash", F.xxhash64("term"))
        .groupBy("key")
        .agg(
            F.array(
                *(F.xxhash64(*minhashes[band::BANDS]) for band in range(BANDS))
            ).alias("bands")
        )
    )
    bands = signatures.select("key", F.explode_outer("bands").alias("band"))
    shared_bands = broadcast_if_small(
        bands.groupBy("band").count().filter("count > 1").select("band")
    )
    matches = bands.join(shared_bands, "band", "left_semi").unionByName(
        signatures.select("key"), allowMissingColumns=True
    )
    return scratch_table(
        matches.groupBy("key").agg(F.collect_list("band").alias("shared"))
    )


def _drop_near_duplicates(
    corpus: _CorpusStats, members: DataFrame, *group_columns: str
) -> DataFrame:
    """Return the ``key`` of each text that is not a near-duplicate of a text with a smaller key in its group.

    A band unique to one text cannot produce a match, so only shared bands are replicated across a text's groups.
    """
    member_bands = _find_shared_lsh_bands(
        corpus.personal.join(members, "key", "left_semi")
    ).join(members, "key")
    unique_texts = (
        member_bands.filter("size(shared) = 0").select(*group_columns, "key").distinct()
    )
    first_in_all_bands = (
        member_bands.select(
            "key",
            *group_columns,
            F.size("shared").alias("size"),
            F.explode("shared").alias("band"),
        )
        .groupBy(*group_columns, "band")
        .agg(F.min("key").alias("key"), F.min_by("size", "key").alias("size"))
        .groupBy(*group_columns, "key", "size")
        .count()
        .filter("count = size")
        .select(*group_columns, "key")
    )
    return unique_texts.unionByName(first_in_all_bands).withColumn(
        "original", F.lit(True)
    )


def _build_group_memberships(
    corpus: _CorpusStats,
    mentions: DataFrame,
    entity_groups: MaterializedFrame,
    policy: RedactionPolicy,
) -> MaterializedFrame:
    """Return one row per text and entity group; ``original`` marks texts retained by near-duplicate removal.

    A group is ``rare`` if it has too few such texts to reach the minimum support on its own.
    """
    memberships = materialize_with_metrics(
        mentions.join(entity_groups.hinted(), ["kind", "entity"])
        .drop("entity", "start", "end")
        .distinct()
    )
    candidates = (
        memberships.hinted()
        .filter(F.col("texts") >= policy.min_support)
        .select("key", "circle")
    )
    flagged = scratch_table(
        memberships.frame.join(
            _drop_near_duplicates(corpus, candidates, "circle"),
            ["circle", "key"],
            "left",
        )
    )
    rare_flags = flagged.groupBy("circle").agg(
        (F.count("original") < policy.min_support).alias("rare")
    )
    return materialize_with_metrics(flagged.join(rare_flags, "circle").drop("texts"))


def _is_significant(base_rate: Column) -> Column:
    """Test whether a term's ``support`` is significantly higher than expected from the entities' ``base_rate``."""
    support = F.col("support")
    without_entity = F.col("term_documents") - F.col("together")
    log_likelihood_ratio = sum(
        F.coalesce(
            count
            * F.log(F.try_divide(count, (support + without_entity) * expected_rate)),
            F.lit(0),
        )
        for count, expected_rate in (
            (support, base_rate),
            (without_entity, 1 - base_rate),
        )
    )
    return (support > (support + without_entity) * base_rate) & (
        log_likelihood_ratio >= MIN_EVIDENCE
    )


def _find_associated_terms(
    corpus: _CorpusStats, rare_memberships: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return significantly associated ``kind`` and ``term`` pairs, pooling all rare entity groups of each kind."""
    # Represent each text by its most frequent group, so that entity lists and near-duplicates don't inflate support.
    top_group = F.max_by("circle", F.struct("entity_documents", "circle")).alias(
        "circle"
    )
    pooled = materialize_with_metrics(
        rare_memberships.groupBy("key", "copies", "kind").agg(top_group)
    )
    base_rates = pooled.frame.groupBy("kind").agg(
        (F.sum("copies") / corpus.documents).alias("rate")
    )
    pooled_terms = corpus.personal.select("key", _explode_distinct_terms()).join(
        pooled.hinted(), "key"
    )
    support = F.count_distinct("circle").alias("support")
    is_associated = (F.col("support") >= policy.min_support) & _is_significant(
        F.col("rate")
    )
    candidates = materialize_with_metrics(
        pooled_terms.groupBy("kind", "term")
        .agg(F.sum("copies").alias("together"), support)
        .join(corpus.vocabulary, "term")
        .join(F.broadcast(base_rates), "kind")
        .filter(is_associated)
        .drop("support")
    )
    if not candidates.rows:
        return candidates.frame.select("kind", "term")
    # Retest the few remaining terms after dropping near-duplicates, such as messages generated from one template.
    supporting_texts = broadcast_if_small(
        pooled_terms.join(candidates.hinted(), ["kind", "term"], "left_semi")
    )
    deduplicated = _drop_near_duplicates(corpus, supporting_texts, "kind", "term").join(
        pooled.hinted(), ["key", "kind"]
    )
    recounted = (
        deduplicated.groupBy("kind", "term")
        .agg(support)
        .join(candidates.hinted(), ["kind", "term"])
    )
    return recounted.filter(is_associated).select("kind", "term")


def _pairs(
    corpus: _CorpusStats, holdings: MaterializedFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return (entity group, term) pairs with enough support, with their individual and joint document counts."""
    terms = corpus.personal.select("key", _explode_distinct_terms())
    associated_terms = broadcast_if_small(
        _find_associated_terms(corpus, holdings.frame.filter("rare"), policy)
    )
    frequent_pairs = terms.join(holdings.hinted(), "key").filter("NOT rare")
    rare_pairs = (
        terms.join(associated_terms, "term")
        .join(holdings.hinted(), ["key", "kind"])
        .filter("rare")
    )
    return (
        frequent_pairs.unionByName(rare_pairs)
        .groupBy("circle", "entity_documents", "rare", "term")
        .agg(F.sum("copies").alias("together"), F.count_if("original").alias("support"))
        .filter(F.col("rare") | (F.col("support") >= policy.min_support))
        .join(corpus.vocabulary, "term")
        .filter(
            F.col("rare")
            | _is_significant(F.col("entity_documents") / corpus.documents)
        )
    )


def _find_disclosures(
    corpus: _CorpusStats, holdings: MaterializedFrame, policy: RedactionPolicy
) -> DataFrame:
    num_documents = corpus.documents
    vocabulary = corpus.vocabulary
    pairs = _pairs(corpus, holdings, policy)

    def information_content(count_column: str) -> Column:
        return F.log2(F.lit(num_documents) / F.col(count_column))

    pmi = (
        information_content("entity_documents")
        + information_content("term_documents")
        - information_content("together")
    )
    # A term's information content is an upper bound on what it can disclose.
    is_safe = information_content("broader_documents") < F.col("threshold")
    return (
        pairs.withColumns(
            {
                "disclosure": pmi,
                "threshold": information_content("entity_documents") / policy.alpha,
            }
        )
        .filter("disclosure > 1e-9 AND disclosure >= threshold - 1e-9")
        .join(_generalisations(vocabulary, policy.taxonomy), "term", "left")
        .select(
            "circle",
            "term",
            "disclosure",
            "threshold",
            F.when(is_safe, F.col("broader")).alias("broader"),
        )
    )


def _select_keyed_texts(documents: DataFrame, text_column: str) -> DataFrame:
    return documents.select(
        _digest(text_column).alias("key"), text_or_empty(text_column).alias("text")
    )


def find_revealing_terms(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return (entity, term) pairs whose ``disclosure`` reaches the ``threshold``, with any safe ``broader`` term."""
    texts = _select_keyed_texts(documents, text_column)
    mentions = _find_mentions(texts)
    corpus = _build_corpus_stats(texts, mentions)
    entity_groups = _group_cooccurring_entities(mentions)
    disclosures = _find_disclosures(
        corpus,
        _build_group_memberships(corpus, mentions, entity_groups, policy),
        policy,
    )
    return (
        entity_groups.frame.select("circle", "entity")
        .join(disclosures, "circle")
        .drop("circle")
    )


def _find_term_spans(
    corpus: _CorpusStats, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return a span for each occurrence of a revealing term in a text that mentions the entity it reveals."""
    memberships = _build_group_memberships(
        corpus, mentions, _group_cooccurring_entities(mentions), policy
    )
    revealing_terms = materialize_with_metrics(
        _find_disclosures(corpus, memberships, policy).select(
            "circle", "term", "broader"
        )
    )
    affected_memberships = broadcast_if_small(
        memberships.frame.select("key", "circle").join(
            revealing_terms.hinted(), "circle", "left_semi"
        )
    )
    affected_texts = corpus.personal.join(affected_memberships, "key", "left_semi")
    all_safe = F.count("broader") == F.count("*")
    replacements = (
        affected_texts.select("key", _explode_distinct_terms())
        .join(revealing_terms.hinted(), "term", "left_semi")
        .join(affected_memberships, "key")
        .join(revealing_terms.hinted(), ["circle", "term"])
        .groupBy("key", "term")
        .agg(
            F.when(all_safe, F.min("broader"))
            .otherwise(REDACTION_PLACEHOLDER)
            .alias("replacement")
        )
    )
    occurrences = _find_pattern_matches(
        affected_texts, {TERM: TERM_PATTERN}, term=F.lower("value")
    )
    return occurrences.join(replacements, ["key", "term"]).select(
        "key", "kind", "start", "end", "replacement"
    )


def _find_pii_spans(
    documents: DataFrame, policy: RedactionPolicy, text_column: str
) -> DataFrame:
    """Return the ``spans`` of the identifiers and revealing terms in each text."""
    texts = _select_keyed_texts(documents, text_column)
    mentions = _find_mentions(texts)
    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]")).alias("replacement")
    identifier_spans = mentions.select("key", "kind", "start", "end", placeholder)
    term_spans = _find_term_spans(
        _build_corpus_stats(texts, mentions), mentions, policy
    )
    return _collect_sorted_spans(
        identifier_spans.unionByName(term_spans), F.col("replacement")
    )


def find_personal_data(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, ``end`` and ``replacement`` of each match, sorted by start offset.

    Offsets are in code points, and ends are exclusive. Identifiers of different kinds may overlap.
    Terms are flagged only in texts that contain the entity they reveal, so texts without identifiers,
    including null and empty ones, have no spans. Long texts are not truncated. The cost per text is its distinct
    term count times its number of entities supported by other texts; entities in the same texts count as one.
    Duplicate rows each get spans and count as documents, but count only once towards support. An existing
    ``pii_spans`` column is replaced and other columns are preserved. Empty input returns no rows.
    """

    def build_columns(lookup_row: Column) -> dict[str, Column]:
        fields = ("kind", "start", "end", "replacement")
        spans = F.transform(
            lookup_row["spans"],
            lambda span: F.struct(*(span[name].alias(name) for name in fields)),
        )
        return {"pii_spans": F.coalesce(spans, F.array())}

    return join_lookup_columns(
        documents,
        _digest(text_column),
        _find_pii_spans(documents, policy, text_column),
        build_columns,
    )


def sanitise(
    documents: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in each text, leaving everything else unchanged.

    A nested span is removed with its enclosing span, and null texts stay null.
    """
    return _replace_spans(
        documents,
        _digest(text_column),
        _find_pii_spans(documents, policy, text_column),
        text_column,
    )
