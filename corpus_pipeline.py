"""Preprocessing pipeline that turns raw documents into token IDs for training.

Each stage reads the previous stage's output and is written to Parquet before the next one starts, so
losing an executor costs at most part of one stage, and intermediate outputs can be inspected later.
All stages accept nulls in any column, empty and very long texts, duplicate rows, extra columns and an
empty table. These are passed through unless the stage's docstring says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relval.execution import scratch_table
from relval.llm import bpe, pii
from relval.llm.decontamination import drop_contaminated
from relval.llm.frames import text_or_empty
from relval.llm.jaccard import JaccardJoin
from relval.llm.jobs import RANK_FILE, read_table, vocabulary_path
from relval.llm.languages import fit_language_model, filter_by_language


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain no letters (including null and empty texts) or match no labelled language.

    A document does not need its own ``lang`` label. If no document is labelled, all texts with letters are kept.
    """
    model = fit_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.within
        else docs.filter(text_or_empty("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on five-word shingles at a Jaccard threshold of 0.8, keeping the smallest ID in each cluster."""
    return JaccardJoin(docs, words_per_shingle=5, threshold=0.8).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that reveal it, then recompute ``n_chars``. No rows are dropped."""
    return pii.sanitise(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded`` (whether the text round-trips). Null text has no tokens."""
    encoded_df = bpe.round_trip(docs, vocabulary_path(RANK_FILE))
    return encoded_df.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "decoded": F.col("decoded") == text_or_empty("text").cast("binary"),
        }
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``benchmark``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
