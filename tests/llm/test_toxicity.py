"""Tests for toxicity scoring. The abusive texts and slang are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from relval.execution import materialize_with_metrics
from relval.llm import toxicity
from relval.llm.label_model import fit_label_model
from relval.llm.toxicity import fit_toxicity, score_toxicity
from relval.llm.voters import DEFAULT_VOTERS, VoterEnsemble, TermMatcher
from tests.builders import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_text,
    with_colliding_columns,
)


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    rates = np.array([[0.02, 0.05, 0.1, 0.01, 0.2], [0.8, 0.7, 0.9, 0.5, 0.6]])
    true_labels = (rng.random(50_000) < 0.2).astype(int)
    votes = (rng.random((len(true_labels), 5)) < rates[true_labels]).astype(int)
    # Add three copies of the least accurate voter; they would outvote the rest if treated as independent.
    votes = votes[:, [0, 1, 2, 3, 4, 4, 4, 4]]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.rates[:, :5] == pytest.approx(rates, abs=0.04)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    assert model.correlations[4, 7] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.96


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("What an IDIOT,really", {"insult"}),
        ("stupid scum", {"contempt", "dehumanising", "sustained abuse"}),
        ("Shut up or I will hurt you", {"dismissal", "threat"}),
        ("An oxymoron, a scrap of jerky, foolproof", set()),
    ],
)
def test_voters_match_whole_words(text, expected):
    [vote_mask] = VoterEnsemble(DEFAULT_VOTERS).vote(pa.array([text]))
    assert {
        voter.name for bit, voter in enumerate(DEFAULT_VOTERS) if vote_mask >> bit & 1
    } == expected


def generate_slang(seed: int) -> str:
    return " ".join(f"grok{generate_text(1, 10 * seed + i)}" for i in range(3))


def test_classifier_learns_slang_not_covered_by_voters(spark):
    insults = ["idiot", "stupid", "scum", "loser", "pathetic", "trash"]
    rows = [(seed, generate_text(40, seed)) for seed in range(300)]
    rows += [
        (
            s,
            f"{generate_text(40, s)} {' '.join(random.Random(s).sample(insults, 3))} {generate_slang(s)}",
        )
        for s in range(300, 360)
    ]
    model = fit_toxicity(make_documents(spark, rows))
    texts = [
        generate_text(40, 900),
        f"{generate_text(40, 901)} {generate_slang(901)} {generate_slang(902)}",
        "I will kill you",
        "Shut up, I hate you",
    ]
    scored = (
        score_toxicity(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    clean_score, abusive_score, threat_score, two_pattern_score = (
        row.score for row in scored
    )
    assert clean_score < 0.05 and abusive_score > 0.7
    # Neither case appears in the training corpus, so these scores rely on the voters' prior.
    assert 0.3 < threat_score < two_pattern_score


def test_classifier_matches_reference_logistic_regression_on_soft_labels(spark):
    rng = random.Random(0)
    terms = frozenset({"idiot", "scum", "grok+"})
    patterns = ["shut up"]
    toxic_phrases = ["idiot", "scum", "groks", "shut up"]
    texts = [
        " ".join(rng.sample([*toxic_phrases, *generate_text(12, seed).split()], 4))
        for seed in range(200)
    ]
    features = np.c_[
        toxicity.extract_features(pa.array(texts), TermMatcher(terms), patterns),
        np.ones(len(texts)),
    ]
    soft_labels = 0.1 + 0.5 * features[:, 0] + 0.3 * features[:, -2]
    weights = np.linspace(1, 3, len(texts))
    sample = materialize_with_metrics(
        frame(
            spark,
            "text string, toxic double, weight double",
            zip(texts, soft_labels, weights),
        )
    )
    fitted_coefs = np.r_[toxicity._fit_classifier(sample, terms, patterns)]

    active_features = features[:, features.any(axis=0)]
    l2_penalty = 0.1 * weights.mean() * np.r_[np.ones(active_features.shape[1] - 1), 0]
    reference_coefs = np.zeros(active_features.shape[1])
    for _ in range(20):
        scores = 1 / (1 + np.exp(-active_features @ reference_coefs))
        hessian = active_features.T * weights * scores * (
            1 - scores
        ) @ active_features + np.diag(l2_penalty)
        reference_coefs -= np.linalg.solve(
            hessian,
            active_features.T @ (weights * (scores - soft_labels))
            + l2_penalty * reference_coefs,
        )
    assert 1 / (1 + np.exp(-features @ fitted_coefs)) == pytest.approx(scores, abs=0.01)


def test_learns_new_lexicon_from_partial_noisy_labels(spark):
    rows = [
        (seed, f"{generate_text(40, seed)} {generate_slang(seed) * (seed % 8 == 0)}")
        for seed in range(100, 700)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (800, f"{generate_text(60_000, 8)} {generate_slang(1)} {generate_slang(2)}"),
    ]
    label_rows = [(seed, int(seed % 8 == 0)) for seed in range(100, 300)] + [
        (104, 0),
        (301, None),
        (None, 1),
        (9999, 1),
    ]
    documents = with_colliding_columns(make_documents(spark, rows), "score")
    scored = score_toxicity(
        documents,
        fit_toxicity(documents, frame(spark, "doc_id long, toxic int", label_rows)),
    ).collect()
    assert len(scored) == len(rows)
    assert_colliding_columns_preserved(scored)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.3) == ("grok" in (row.text or ""))
        for row in scored
    )


def test_learns_every_term_in_large_toxic_vocabulary(spark):
    words = ["".join(letters) for letters in product("bcdfjklmopquvxyzäöüé", repeat=3)]
    rows = [(seed, generate_text(3000, seed)) for seed in range(200)]
    rows += [
        (seed, " ".join(random.Random(seed).sample(words, len(words))))
        for seed in range(200, 240)
    ]
    labels = frame(
        spark, "doc_id long, toxic int", [(seed, int(seed >= 200)) for seed, _ in rows]
    )
    assert len(
        fit_toxicity(make_documents(spark, rows), labels).terms.intersection(words)
    ) == len(words)
