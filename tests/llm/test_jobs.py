"""Validate every corpus job on the sample tables against brute-force results or held-out labels."""

import base64
import hashlib
import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from relval.llm import jobs
from tests.llm import brute_force
from tests.llm.test_vector_search import compute_recall
from tests.support import collect_sorted_rows


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return sorted(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents(market_dir) -> list[tuple]:
    return [
        (doc_id, text or "")
        for doc_id, text in table(market_dir, "documents", "doc_id", "text")
    ]


def test_token_counts(spark, market_dir, documents):
    count_tokens = brute_force.token_counter(jobs.TOKENIZER_FILE)
    expected = [
        (doc_id, len(text.encode()), tokens := count_tokens(text), tokens > 1024)
        for doc_id, text in documents
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, market_dir)) == expected


def test_token_round_trip(spark, market_dir, documents):
    encode = brute_force.merging_encoder(jobs.RANK_FILE).encode_ordinary
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            sha256(" ".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in documents
    ]
    assert collect_sorted_rows(jobs.token_round_trip(spark, market_dir)) == expected


def test_embedding_neighbours(spark, market_dir):
    vectors = np.array(
        [vector for _, vector in table(market_dir, "embeddings", "vec_id", "embedding")]
    )
    neighbours = jobs.embedding_neighbours(spark, market_dir).collect()
    assert compute_recall(neighbours, vectors, range(0, len(vectors), 100)) >= 0.9


def test_toxicity_scores(spark, market_dir):
    labels = dict(table(market_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, market_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    eval_pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    f1 = 2 * eval_pairs.count((1, 1)) / sum(map(sum, eval_pairs))
    assert f1 >= 0.8


def test_language_labels(spark, market_dir):
    labels = dict(table(market_dir, "documents", "doc_id", "lang"))
    rows = jobs.language_labels(spark, market_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_archive_round_trip(spark, market_dir):
    pages = [
        (page_id, (markup or "").encode())
        for page_id, markup in table(market_dir, "pages", "page_id", "html")
    ]
    last_id_by_payload = {payload: page_id for page_id, payload in pages}
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if last_id_by_payload[payload] == page_id
            else ("revisit", last_id_by_payload[payload])
        )
        for page_id, payload in pages
    ]
    assert (
        collect_sorted_rows(jobs.archive_round_trip(spark, market_dir).drop("problem"))
        == expected
    )


def test_page_texts(spark, market_dir):
    def extract_article(markup: str | None) -> str:
        blocks = re.split(
            "</?(?:p|h1)>",
            "".join(re.findall("<article>(.*)</article>", markup or "", re.DOTALL)),
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = table(market_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, text := extract_article(markup), len(text))
        for page_id, url, markup in pages
    ]
    assert collect_sorted_rows(jobs.page_texts(spark, market_dir)) == expected


def test_benchmark_overlap(spark, market_dir, documents):
    find_matches = brute_force.make_contamination_finder(
        table(market_dir, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, text in documents:
        n_words, positions, matched_ids = find_matches(text)
        serialized_ids = ",".join(sorted(map(str, matched_ids)))
        expected.append(
            (
                doc_id,
                n_words,
                len(positions),
                len(matched_ids),
                sha256(serialized_ids),
                bool(positions),
            )
        )
    assert collect_sorted_rows(jobs.benchmark_overlap(spark, market_dir)) == expected


def test_personal_data(spark, market_dir, documents):
    for row, (doc_id, text) in zip(
        collect_sorted_rows(jobs.personal_data(spark, market_dir)),
        documents,
        strict=True,
    ):
        pii_spans = brute_force.find_pii_identifiers(text)
        counts = [
            sum(span[0] == kind for span in pii_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in pii_spans)
        assert row[:-1] == (doc_id, *counts, sha256(serialized_spans))
        assert row[-1].split(",term:")[0] == serialized_spans


def test_near_duplicate_groups(spark, market_dir, documents):
    groups = jobs.near_duplicate_groups(spark, market_dir).drop("class_id")
    assert collect_sorted_rows(groups) == brute_force.find_duplicate_groups(
        documents, 4, "0.85"
    )


def test_spelling_variants(spark, market_dir, documents):
    counts = brute_force.word_counts((text for _, text in documents), min_count=5)
    assert collect_sorted_rows(
        jobs.spelling_variants(spark, market_dir)
    ) == brute_force.find_spelling_groups(counts)


def test_conversation_repairs(spark, market_dir):
    turns = table(market_dir, "conversations", "conv_id", "turn", "role", "text")
    assert collect_sorted_rows(
        jobs.conversation_repairs(spark, market_dir)
    ) == brute_force.build_conversation_reports(turns)


def test_piece_round_trip(spark, market_dir, documents):
    processor = SentencePieceProcessor(
        model_file=jobs.vocabulary_path(jobs.PIECE_MODEL_FILE)
    )
    expected = [
        (
            doc_id,
            len(ids := processor.encode(text)),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, text in documents
    ]
    assert collect_sorted_rows(jobs.piece_round_trip(spark, market_dir)) == expected


@pytest.mark.parametrize(
    "job",
    [
        jobs.token_counts,
        jobs.embedding_neighbours,
        jobs.toxicity_scores,
        jobs.archive_round_trip,
        jobs.page_texts,
        jobs.benchmark_overlap,
        jobs.personal_data,
        jobs.near_duplicate_groups,
        jobs.language_labels,
        jobs.token_round_trip,
        jobs.spelling_variants,
        jobs.conversation_repairs,
        jobs.piece_round_trip,
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []
