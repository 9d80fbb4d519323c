"""Tests for PII detection and redaction. All names, addresses, phone numbers and card numbers are synthetic."""

import math
import random

import pytest

from relval.llm import pii
from tests.builders import frame
from tests.llm.brute_force import find_pii_identifiers, find_sensitive_term_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_sorted_rows

CARD_NUMBER = "4111 1111 1111 1111"


def make_unique_words(doc_id: int) -> str:
    """Return filler words unique to a document so that it is not treated as a near-duplicate."""
    return " ".join(f"own{doc_id}x{i}" for i in range(20))


def test_identifiers_are_leftmost_matches_that_pass_validation(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()_😀",
        "a",
        "b@c.d",
        "1",
        "007",
        "256",
        "1.2.3.4",
        "10.0",
        CARD_NUMBER,
        "+49 30",
        "4111-1111",
        "00000000",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 25))))
        for doc_id in range(100, 2100)
    ]
    rows += [
        (50, "a@b" + ".c" * 30_000),
        (51, "z@mail.example, " * 20_000),
        (52, "+1" + "." * 50_000),
        *EDGE_CASE_ROWS,
    ]
    actual = pii.find_personal_data(
        with_colliding_columns(make_documents(spark, rows), "pii_spans")
    ).collect()
    assert len(actual) == len(rows)
    assert_colliding_columns_preserved(actual)
    for row in actual:
        assert sorted(
            span[:3] for span in row.pii_spans if span.kind != pii.TERM
        ) == sorted(find_pii_identifiers(row.text))


@pytest.fixture(scope="module")
def letters(spark):
    """Build a corpus of common words in which a name, a village and a year co-occur with one email address."""
    filler = "and so on " * 10
    rows = [
        (
            n,
            f"Zorblat of Quimby, born 1987, wrote note: z@mail.example {make_unique_words(n)}",
        )
        for n in range(4)
    ]
    rows += [
        (4, f"😀 Z@mail.example {filler}ZORBLAT"),
        (5, "Zorblat alone"),
        (6, None),
        (7, f"+{CARD_NUMBER}@x.example 1.2.3.4"),
    ]
    rows += [(doc_id, "Onlyonce 10.0.0.1") for doc_id in range(10, 15)]
    rows += [
        (doc_id, f"born of the town, wrote a note {filler}")
        for doc_id in range(20, 1007)
    ]
    return make_documents(spark, rows)


def test_disclosure_is_pointwise_mutual_information(letters):
    rows_by_term = {
        row.term: row for row in pii.find_revealing_terms(letters).collect()
    }
    assert set(rows_by_term) == {"zorblat", "quimby", "1987"}
    assert rows_by_term["zorblat"].disclosure == pytest.approx(
        math.log2(0.005 / (0.005 * 0.006))
    )
    assert rows_by_term["zorblat"].threshold == pytest.approx(-math.log2(0.005) / 1.5)
    assert collect_sorted_rows(
        pii.find_revealing_terms(letters, pii.RedactionPolicy(alpha=1)), "term"
    ) == [("1987",), ("quimby",)]


def test_terms_are_generalised_when_safe_and_redacted_otherwise(
    spark, letters, nothing_broadcastable
):
    taxonomy = frame(
        spark,
        "term string, broader string",
        [("quimby", "town"), ("zorblat", "zorblats")],
    )
    texts = dict(
        collect_sorted_rows(
            pii.sanitise(letters, pii.RedactionPolicy(taxonomy=taxonomy)),
            "doc_id",
            "text",
        )
    )
    assert (
        texts[0]
        == f"[REDACTED] of town, born [REDACTED], wrote note: [EMAIL] {make_unique_words(0)}"
    )
    assert texts[4] == f"😀 [EMAIL] {'and so on ' * 10}[REDACTED]"
    assert (texts[5], texts[6]) == ("Zorblat alone", None)
    assert (texts[7], texts[10]) == ("+[CARD][EMAIL] [IP]", "Onlyonce [IP]")


def test_masked_number_keeps_common_prefix(spark):
    rows = [(n, f"1987 z@mail.example {make_unique_words(n)}") for n in range(3)] + [
        (9, "the year 1950")
    ] * 500
    assert (
        pii.sanitise(make_documents(spark, rows)).filter("doc_id = 0").first().text
        == f"19## [EMAIL] {make_unique_words(0)}"
    )


def test_long_email_list_is_fully_masked(spark):
    masked = pii.sanitise(
        make_documents(spark, [(1, "\ufeff😀z@mail.example" * 50_000)])
    )
    assert masked.first().text == "\ufeff😀[EMAIL]" * 50_000


def test_term_cooccurrence_ignores_position_in_text(spark):
    rows = [
        (n, f"Zorblat {'and so on ' * (50 + n)}z@mail.example {make_unique_words(n)}")
        for n in range(3)
    ]
    rows += [
        (10 + n, f"Quimby a@x.example b@y.example {make_unique_words(10 + n)}")
        for n in range(3)
    ]
    rows += [
        (20 + n, f"Vexley 999.999.999.999 10.0.0.1 {make_unique_words(20 + n)}")
        for n in range(3)
    ]
    documents = make_documents(spark, rows + [(99, "and so on")] * 500)
    assert collect_sorted_rows(
        pii.find_revealing_terms(documents), "entity", "term"
    ) == [
        ("10.0.0.1", "999"),
        ("10.0.0.1", "vexley"),
        ("a@x.example", "quimby"),
        ("b@y.example", "quimby"),
        ("z@mail.example", "zorblat"),
    ]


def test_term_frequency_excludes_occurrences_inside_email_addresses(spark):
    rows = [
        (n, f"{'Zorblat ' * (n < 3)}so zorblat@mail.example {make_unique_words(n)}")
        for n in range(20)
    ]
    masked = pii.sanitise(make_documents(spark, rows + [(99, "so")] * 3000))
    assert collect_sorted_rows(masked.filter("doc_id = 1"), "text") == [
        (f"[REDACTED] so [EMAIL] {make_unique_words(1)}",)
    ]


def test_support_for_rare_identifiers_is_pooled_by_kind(spark, nothing_broadcastable):
    rows = [
        (n, f"Zorblat wrote word{n} {'perhaps ' * (n < 3)}box{n}@mail.example")
        for n in range(5)
    ]
    rows += [(10, "Quimby wrote q@mail.example"), (11, "Zorblat alone")]
    rows += (
        [(n, f"wrote box{n}@mail.example") for n in range(20, 34)]
        + [(50, "perhaps")] * 4
        + [(99, "wrote")] * 975
    )
    texts = dict(
        collect_sorted_rows(pii.sanitise(make_documents(spark, rows)), "doc_id", "text")
    )
    assert texts[0] == "[REDACTED] wrote word0 perhaps [EMAIL]"
    assert (texts[10], texts[11]) == ("Quimby wrote [EMAIL]", "Zorblat alone")


def test_term_spans_match_brute_force_and_ignore_near_duplicates(spark):
    rng, texts = random.Random(0), []
    for doc_id in range(600):
        person_ids = rng.sample(range(40), rng.choice([0, 0, 0, 1, 2]))
        words = [f"box{person_id}@mail.example" for person_id in person_ids] + [
            f"Name{n}" for n in person_ids if rng.random() < 0.6
        ]
        words += [f"name{rng.randrange(20)}", "the", *make_unique_words(doc_id).split()]
        texts.append(" ".join(rng.sample(words, len(words))))
    near_duplicates = [
        f"{generate_text(300, 1)} {generate_text(1, i)} z@mail.example{'.' * i}"
        for i in range(5)
    ]
    near_duplicates += [f"{generate_text(300, 2)} 10.0.0.{i}" for i in range(5)]
    actual = (
        pii.find_personal_data(
            make_documents(spark, enumerate(texts + near_duplicates))
        )
        .orderBy("doc_id")
        .collect()
    )
    expected = find_sensitive_term_spans(texts + [""] * len(near_duplicates))
    assert [
        [span[1:3] for span in row.pii_spans if span.kind == pii.TERM] for row in actual
    ] == expected
    assert 50 < sum(map(len, expected)) < sum(text.count("Name") for text in texts)


def test_repeated_email_lists_produce_one_pair_per_term(spark, monkeypatch):
    def make_email_list(doc_id: int) -> str:
        return " ".join(
            f"name{n} a{doc_id}x{n} b{doc_id}x{n} c{doc_id}x{n} box{n}@mail.example"
            for n in range(5000)
        )

    original_pairs, captured_pairs = pii._pairs, []
    monkeypatch.setattr(
        pii,
        "_pairs",
        lambda *args: captured_pairs.append(original_pairs(*args)) or captured_pairs[0],
    )
    documents = make_documents(
        spark,
        [(doc_id, make_email_list(doc_id)) for doc_id in range(3)]
        + [(9, "the end")] * 500,
    )
    masked = pii.sanitise(documents).filter("doc_id = 0").first().text
    assert (
        captured_pairs[0].count()
        == masked.count("[REDACTED]")
        == masked.count("[EMAIL]")
        == 5000
    )


def test_deduplication_compares_only_shared_lsh_bands_within_each_group(spark):
    rows = [
        (1, make_unique_words(1)),
        (2, make_unique_words(1) + "."),
        (3, make_unique_words(3)),
        (4, "..."),
    ]
    texts = frame(spark, "key bigint, text string", rows)
    assert collect_sorted_rows(
        pii._find_shared_lsh_bands(texts).selectExpr("key", "size(shared)")
    ) == [(1, 12), (2, 12), (3, 0)]
    members = frame(
        spark,
        "term string, key bigint",
        [("a", key) for key in (1, 2, 3, 4)] + [("b", 2), ("b", 3)],
    )
    deduplicated = pii._drop_near_duplicates(
        pii._CorpusStats(len(rows), None, texts), members, "term"
    )
    assert collect_sorted_rows(deduplicated, "term", "key") == [
        ("a", 1),
        ("a", 3),
        ("b", 2),
        ("b", 3),
    ]
