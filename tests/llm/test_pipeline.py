"""Tests for the corpus pipeline. The texts and the email address are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from relval.llm.jobs import RANK_FILE
from tests.llm.brute_force import merging_encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)

CLEAN_ROWS = [
    (seed, generate_text(80, seed, language), language)
    for seed, language in enumerate([*SYLLABLES] * 10, 100)
]
BENCHMARK_ITEM = generate_text(20, 1)


def make_full_documents(spark, rows):
    documents = make_documents(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )
    return with_colliding_columns(
        documents, "score", "lang_pred", "component_id", "n_hit", "pii_spans"
    )


@pytest.fixture
def corpus_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_drops_or_masks_dirty_rows_and_preserves_clean_rows(spark, corpus_dir):
    dirty_rows = [
        (1, "12 34 !!", "en"),
        (2, None, None),
        (201, CLEAN_ROWS[0][1], "en"),
        (202, f"{CLEAN_ROWS[1][1]} thung", "de"),
        (203, f"{generate_text(50, 2)} {BENCHMARK_ITEM}", "en"),
        (204, f"{generate_text(50, 3)} a.b@mail.example", None),
    ]
    make_full_documents(spark, [*CLEAN_ROWS, CLEAN_ROWS[2], *dirty_rows]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    rows = corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row[:3] for row in rows] == [
        *CLEAN_ROWS,
        (204, f"{generate_text(50, 3)} [EMAIL]", None),
    ]
    assert_colliding_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == merging_encoder(RANK_FILE).encode_ordinary(row.text)
        assert (row.n_chars, row.n_tokens, row.decoded) == (
            len(row.text),
            len(row.token_ids),
            True,
        )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_preserves_clean_rows(
    spark, corpus_dir, name
):
    documents = make_full_documents(spark, CLEAN_ROWS + EDGE_CASE_ROWS)
    result = dict(corpus_pipeline.STAGES)[name](spark, documents, corpus_dir)
    added_columns = (
        ["token_ids", "decoded", "n_tokens"] if name == "byte_pair_encoding" else []
    )
    assert result.columns == documents.columns + added_columns
    assert set(documents.filter("doc_id >= 100").collect()) <= set(
        result.select(*documents.columns).collect()
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_language_filter_without_labels_keeps_all_texts_with_letters(spark, corpus_dir):
    filtered = corpus_pipeline.keep_known_languages(
        spark, make_documents(spark, [(1, "word"), (2, "123")]), corpus_dir
    )
    assert [row.doc_id for row in filtered.collect()] == [1]


def test_encode_tokens_overwrites_existing_output_columns(spark, corpus_dir):
    documents = with_colliding_columns(
        make_documents(spark, [(1, "the end")]), "token_ids", "n_tokens", "decoded"
    )
    [row] = corpus_pipeline.encode_tokens(spark, documents, corpus_dir).collect()
    assert row.token_ids == merging_encoder(RANK_FILE).encode_ordinary("the end")
    assert (row.n_tokens, row.decoded) == (2, True)
    assert len(row) == len(documents.columns)
