"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Lexicon and regex voters (labelling functions) run on every document. A generative label model estimates
their accuracies and correlations from the vote counts, and converts each document's votes into a toxicity
probability. A logistic regression is trained on these soft labels, using the patterns and the terms mined
from those labels as features, so it generalizes to words outside the voters' lexicons.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import (
    MaterializedFrame,
    broadcast_if_small,
    materialize_with_metrics,
    scratch_table,
    estimate_task_count,
)
from relval.llm.frames import sample_texts, text_or_empty, with_python_columns
from relval.llm.label_model import LabelModel, fit_label_model
from relval.llm.voters import (
    DEFAULT_VOTERS,
    VoterEnsemble,
    TermMatcher,
    Voter,
    matches_pattern,
    mine_terms_iteratively,
    mine_terms,
    build_mined_voters,
    build_mining_examples,
    get_voter_terms,
)

# Vote counts are collected to the driver with a row per vote combination, so the number of voters must stay small.
MAX_VOTERS = 18
FEATURES = 512
POOLED_FEATURES = 4
EXAMPLES_PER_TASK = 2000
# Patterns with fewer training matches are padded to this count with pseudo-examples of this toxicity probability.
PRIOR_EXAMPLES = 3
PRIOR_CHANCE = 0.7


def extract_features(
    texts: pa.Array, matcher: TermMatcher, patterns: Sequence[str]
) -> np.ndarray:
    """Build a feature row per text: matched word count, text length (only if a word matched), and hashed terms.

    Each of the ``patterns`` adds a binary column indicating whether it matches.
    """
    features = np.zeros((len(texts), FEATURES + len(patterns)), np.float32)
    for row, text in zip(features, texts.to_pylist()):
        if matches := matcher.find(text):
            word_count = len({word for _, word in matches})
            row[:POOLED_FEATURES] = (
                1,
                word_count > 1,
                np.log1p(word_count),
                np.log(len(text) / 1000),
            )
            for term, _ in matches:
                row[
                    POOLED_FEATURES
                    + xxhash.xxh3_64_intdigest(term.encode())
                    % (FEATURES - POOLED_FEATURES)
                ] = 1
    for column, pattern in enumerate(patterns, FEATURES):
        features[:, column] = matches_pattern(texts, pattern)
    return features


def _get_voter_patterns(voters: Sequence[Voter]) -> list[str]:
    return [voter.pattern for voter in voters if voter.pattern]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the ``voters`` and ``label_model`` that produced its training labels."""

    voters: list[Voter]
    label_model: LabelModel
    terms: frozenset[str]
    weights: np.ndarray
    intercept: float


def _compute_votes(texts: DataFrame, voters: Sequence[Voter]) -> DataFrame:
    """Add the vote bitmask ``ballot``, keep any known ``toxic`` label, and replace ``text`` with its hash."""

    def vote_on_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        ensemble = VoterEnsemble(voters)
        return ([ensemble.vote(batch)] for batch in batches)

    return scratch_table(
        with_python_columns(
            texts, F.col("text"), vote_on_batches, "ballot int"
        ).withColumn("text", F.xxhash64("text"))
    )


def _posterior_labels(
    votes: DataFrame, num_voters: int
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model on all votes. Return it and the rows with null ``toxic`` labels filled by its posterior."""
    vote_counts = (
        votes.groupBy("ballot", "toxic")
        .count()
        .toPandas()
        .sort_values(["ballot", "toxic"])
    )
    bitmasks, labels, counts = (
        vote_counts[name].to_numpy() for name in ("ballot", "toxic", "count")
    )
    vote_matrix = bitmasks[:, None] >> np.arange(num_voters) & 1
    model = fit_label_model(vote_matrix, counts, labels)
    unique_bitmasks, first_indices = np.unique(bitmasks, return_index=True)
    posteriors = pa.table(
        {
            "ballot": unique_bitmasks,
            "posterior": model.posterior(vote_matrix[first_indices]),
        }
    )
    labelled = votes.join(
        F.broadcast(votes.sparkSession.createDataFrame(posteriors)), "ballot"
    )
    return model, labelled.select(
        "text", F.coalesce("toxic", "posterior").alias("toxic")
    )


def _sample_per_class(df: DataFrame, rows_per_class: int) -> DataFrame:
    return sample_texts(
        df.withColumn("likely", F.col("toxic") >= 0.5), "likely", rows_per_class
    ).drop("likely")


def _build_pseudo_examples(examples: MaterializedFrame, num_patterns: int) -> DataFrame:
    """Build a one-hot example per pattern, weighted by the mean weight times its shortfall from ``PRIOR_EXAMPLES``.

    Without this prior, a model trained on a corpus with no threats would score threats as harmless.
    """
    mean_weight = examples.metrics["weight"]
    match_counts = np.array(examples.metrics["hits"], float)
    pseudo_examples = {
        "features": pa.array(
            list(np.eye(num_patterns, FEATURES + num_patterns, FEATURES)),
            pa.list_(pa.float32()),
        ),
        "toxic": np.full(num_patterns, PRIOR_CHANCE),
        "weight": mean_weight * np.maximum(PRIOR_EXAMPLES - match_counts, 0),
    }
    return examples.frame.sparkSession.createDataFrame(
        pa.table(pseudo_examples)
    ).coalesce(1)


def _fit_classifier(
    sample: MaterializedFrame, terms: frozenset[str], patterns: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression on soft labels: each text appears once per class, weighted by the class probability."""
    if not sample.rows:
        return np.zeros(FEATURES + len(patterns)), -np.inf

    def featurize_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = TermMatcher(terms)
        return ([list(extract_features(texts, matcher, patterns))] for texts in batches)

    texts = sample.frame.coalesce(
        estimate_task_count(sample.frame.sparkSession, sample.rows, EXAMPLES_PER_TASK)
    )
    observed = materialize_with_metrics(
        with_python_columns(
            texts, F.col("text"), featurize_batches, "features array<float>"
        ).select("features", "toxic", "weight"),
        scratch_table,
        weight=F.avg("weight"),
        hits=F.array(
            *(
                F.sum(F.col("features")[FEATURES + index])
                for index in range(len(patterns))
            )
        ),
    )
    examples = (
        observed.frame.unionByName(_build_pseudo_examples(observed, len(patterns)))
        .select("*", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"))
        .withColumn("weight", F.expr("weight * greatest(1 - abs(label - toxic), 1e-4)"))
        .withColumn("features", array_to_vector("features"))
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=0.1 / sample.rows,
        standardization=False,
        maxIter=40,
    )
    model = regression.fit(examples)
    return model.coefficients.toArray(), model.intercept


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    rows_per_class: int = 4000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a classifier from the ``voters`` and optional ``labels`` (the id column and a 0/1 ``toxic`` column).

    Labels are used to mine terms for additional voters and to anchor the label model, which is fitted on
    all documents. Term mining and the regression use at most ``rows_per_class`` distinct full texts per
    class, and every term found to predict toxicity in them is kept. Null labels and labels for
    unknown ids are ignored, and an id with conflicting labels is treated as toxic.
    A model trained on no documents scores everything 0.
    """
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    if labels is None:
        texts = texts.select("text", F.lit(None).cast("double").alias("toxic"))
    else:
        is_toxic = (F.col("toxic").cast("int") > 0).cast("double")
        known_labels = labels.groupBy(F.col(id_column).alias("id")).agg(
            F.max(is_toxic).alias("toxic")
        )
        texts = texts.join(broadcast_if_small(known_labels), "id", "left").drop("id")
        examples = build_mining_examples(
            _sample_per_class(texts.where("toxic IS NOT NULL"), rows_per_class)
        )
        voters = [
            *voters,
            *build_mined_voters(
                mine_terms_iteratively(examples, get_voter_terms(voters))
            ),
        ]
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(
            f"There must be from 1 to {MAX_VOTERS} voters, the mined ones included"
        )

    label_model, posteriors = _posterior_labels(
        _compute_votes(texts, voters), len(voters)
    )
    sampled_labels = broadcast_if_small(
        _sample_per_class(posteriors, rows_per_class).withColumnRenamed(
            "text", "text_hash"
        )
    )
    sample = materialize_with_metrics(
        texts.select("text")
        .join(sampled_labels, F.xxhash64("text") == F.col("text_hash"))
        .distinct()
    )
    terms = get_voter_terms(voters).union(
        mine_terms(build_mining_examples(sample.frame))
    )
    return ToxicityModel(
        list(voters),
        label_model,
        terms,
        *_fit_classifier(sample, terms, _get_voter_patterns(voters)),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a text is toxic.

    The score depends only on the text, which is never truncated. Null and empty texts score the same as a
    text with no term or pattern matches. Duplicate rows are each scored, other columns pass through unless
    named ``score``, and empty input gives empty output. No shuffle is required.
    """
    terms = model.terms
    patterns = _get_voter_patterns(model.voters)
    weights = model.weights
    intercept = model.intercept

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[list]:
        matcher = TermMatcher(terms)
        for texts in batches:
            yield [
                (
                    1
                    + np.tanh(
                        (
                            (extract_features(texts, matcher, patterns) * weights).sum(
                                axis=1
                            )
                            + intercept
                        )
                        / 2
                    )
                )
                / 2
            ]

    return with_python_columns(
        documents, text_or_empty(text_column), score_batches, "score double"
    )
