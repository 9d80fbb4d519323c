"""Jobs that apply the corpus operators to a directory of tables and return row-level reports.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id,
turn, role, text), each stored as ``<name>.parquet``.
Reports replace large values with hashes, so results are cheap to store and compare across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import new_scratch_dir
from relval.llm import bpe, pii, sentence_pieces, warc
from relval.llm.conversations import DEFAULT_COSTS, Costs, repair_report
from relval.llm.decontamination import find_contamination
from relval.llm.html_text import extract_text
from relval.llm.jaccard import JaccardJoin
from relval.llm.languages import fit_language_model, identify_languages
from relval.llm.spelling import count_words, group_variants
from relval.llm.token_counts import count_tokens
from relval.llm.toxicity import fit_toxicity, score_toxicity
from relval.llm.vector_search import nearest_neighbours

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str) -> str:
    """Resolve a vocabulary file name against ``TOKENIZER_DIR``. Absolute paths are returned unchanged."""
    if not os.path.isabs(name) and "TOKENIZER_DIR" not in os.environ:
        raise LookupError(
            f"Set TOKENIZER_DIR to the folder that holds {name}, or give the file's absolute path"
        )
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def token_counts(
    spark: SparkSession,
    source_dir: str,
    tokenizer_file: str = TOKENIZER_FILE,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context limit."""
    counts_df = count_tokens(
        read_table(spark, source_dir, "documents"), vocabulary_path(tokenizer_file)
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def embedding_neighbours(
    spark: SparkSession, source_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours, excluding self-matches, for ids that are multiples of ``query_every``."""
    return nearest_neighbours(
        read_table(spark, source_dir, "embeddings"),
        F.col("vec_id") % query_every == 0,
        k,
    )


def toxicity_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Predict each document's toxicity probability, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_toxicity(
        documents, read_table(spark, source_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def archive_round_trip(
    spark: SparkSession,
    source_dir: str,
    archive_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read them back and list the records."""
    archive_dir = archive_dir or new_scratch_dir(spark, "archives")
    warc.write_archives(
        read_table(spark, source_dir, "pages"), archive_dir, min_revisit_bytes
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, archive_dir, payloads=False).drop("file", "url")
    )
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, removing menus, ads and comments."""
    return extract_text(read_table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_overlap(
    spark: SparkSession, source_dir: str, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the matching item ids."""
    documents, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's PII identifiers by kind, and list their spans and those of terms that reveal them."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("pii_spans", lambda span: span["kind"] == kind)
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return pii.find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.IDENTIFIER_PATTERNS
        ),
        F.sha2(
            F.concat_ws(",", *map(format_spans, pii.IDENTIFIER_PATTERNS)), 256
        ).alias("base_sha256"),
        F.concat_ws(",", *map(format_spans, pii.KINDS)).alias("spans"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    source_dir: str,
    words_per_shingle: int = 4,
    threshold: float = 0.85,
) -> DataFrame:
    """Group exact and near-duplicate documents, identifying each group by its first document."""
    jaccard_join = JaccardJoin(
        read_table(spark, source_dir, "documents"), words_per_shingle, threshold
    )
    return jaccard_join.groups().select(
        "doc_id", "n_shingles", "component_id", "class_id"
    )


def language_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the labels for evaluation."""
    documents = read_table(spark, source_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, rank_file: str = RANK_FILE
) -> DataFrame:
    """Encode and decode each document, and hash the token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, source_dir, "documents"), vocabulary_path(rank_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def spelling_variants(
    spark: SparkSession,
    source_dir: str,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
) -> DataFrame:
    """List frequent words, mapping likely misspellings to a much more common spelling."""
    return group_variants(
        count_words(read_table(spark, source_dir, "documents"), min_length, min_count),
        dominance,
    )


def conversation_repairs(
    spark: SparkSession, source_dir: str, costs: Costs = DEFAULT_COSTS
) -> DataFrame:
    """Report each conversation's errors and the minimum-cost edits that make its roles alternate."""
    return repair_report(read_table(spark, source_dir, "conversations"), costs)


def piece_round_trip(
    spark: SparkSession, source_dir: str, model_file: str = PIECE_MODEL_FILE
) -> DataFrame:
    """Encode and decode each document with a SentencePiece model, and hash the token ids and decoded text."""
    return sentence_pieces.round_trip(
        read_table(spark, source_dir, "documents"), vocabulary_path(model_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
