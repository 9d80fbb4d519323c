"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) on hashed character n-grams.
An SVM for two similar languages can therefore focus on the features that distinguish them, and the
number of SVMs grows with the family sizes rather than quadratically with the total number of languages.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relval.execution import materialize_with_metrics
from relval.llm.frames import (
    sample_texts,
    unique_column_name,
    text_or_empty,
    with_python_columns,
)

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted labels are grouped into a single "other" family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-iranian": "bn fa gu hi ku mr ne pa ps ur",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
FEATURE_BITS = 13
MAX_NGRAM_LENGTH = 3
# Process long texts in chunks of this many characters to bound memory usage.
CHUNK_CHARS = 2**20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def profile(text: str) -> np.ndarray:
    """Return the square roots of hashed n-gram relative frequencies: a unit vector, or zeros if there are no letters."""
    counts = np.zeros(2**FEATURE_BITS, np.float32)
    for start in range(0, len(text), CHUNK_CHARS):
        code_points = np.frombuffer(
            f" {text[start : start + CHUNK_CHARS].lower()} ".encode("utf-32-le"), "<u4"
        )
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        if not is_letter.any():
            continue
        # Collapse each run of non-letters into a single space.
        code_points = np.where(is_letter, code_points, ord(" "))[
            is_letter | np.append(True, is_letter[:-1])
        ]
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_MULTIPLIER
            counts += np.bincount(hashes >> (32 - FEATURE_BITS), minlength=len(counts))
    return np.sqrt(counts / max(counts.sum(), 1))


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float
) -> np.ndarray:
    """Fit linear SVM weights to sparse unit vectors using dual coordinate descent (Hsieh et al., 2008).

    Uses squared hinge loss with balanced class weights.
    """
    weights = np.zeros(2**FEATURE_BITS)
    dual_coefs = np.zeros(len(signs))
    ridge_terms = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0)) / cost
    rng = np.random.default_rng(0)
    for _ in range(100):
        max_step = 0.0
        for row in rng.permutation(len(signs)):
            indices, values = examples[row]
            gradient = (
                signs[row] * (weights[indices] @ values)
                - 1
                + ridge_terms[row] * dual_coefs[row]
            )
            if step := max(-gradient / (1 + ridge_terms[row]), -dual_coefs[row]):
                dual_coefs[row] += step
                weights[indices] += step * signs[row] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes in ``entrants``, in ``combinations`` order. A positive margin favours the first."""

    entrants: list[str]
    weights: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and its minimum margin. Ties go to the larger minimum margin."""
        num_classes = len(self.entrants)
        margins = np.ones((len(profiles), num_classes, num_classes), np.float32)
        first, second = np.triu_indices(num_classes, 1)
        # Unlike a BLAS product, einsum gives the same result for a row regardless of batching.
        margins[:, first, second] = np.einsum("rf,mf->rm", profiles, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        best_indices = ((margins > 0).sum(axis=2) + np.tanh(min_margins) / 2).argmax(
            axis=1
        )
        return (
            np.array(self.entrants, object)[best_indices],
            min_margins[np.arange(len(profiles)), best_indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical classifier: ``families`` predicts the family and ``within`` maps it to a language classifier."""

    families: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.within:
            profiles = np.stack([profile(text) for text in texts])
            has_letters = profiles.any(axis=1)
            families, family_margins = self.families.decide(profiles)
            for family, classifier in self.within.items():
                mask = has_letters & (families == family)
                languages[mask], margins = classifier.decide(profiles[mask])
                scores[mask] = np.minimum(family_margins[mask], margins).clip(0, 1)
        return languages, scores


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 1000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 4.0,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train on up to ``rows_per_language`` distinct, untruncated texts per label, fitting one SVM per task.

    Rows with no label or no letters are ignored, and texts are deduplicated. If no training rows
    remain, the model is empty.
    """
    valid_df = labelled_df.select(
        F.col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    )
    valid_df = valid_df.where(
        (F.col("label") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )

    def compute_sparse_profiles(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in batches:
            profiles = [profile(text) for text in texts.to_pylist()]
            yield [
                [np.flatnonzero(row).astype(np.int16) for row in profiles],
                [row[row > 0] for row in profiles],
            ]

    sample = sample_texts(valid_df, "label", rows_per_language)
    sample = with_python_columns(
        sample,
        F.col("text"),
        compute_sparse_profiles,
        "features array<short>, shares array<float>",
    )
    sample = materialize_with_metrics(
        sample.withColumn("text", F.xxhash64("text")), labels=F.collect_set("label")
    )

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    family_labels: dict[str, list[str]] = {}
    for label in sorted(sample.metrics["labels"]):
        family_labels.setdefault(family_by_code.get(label, "other"), []).append(label)
    # Each pair holds the positive and negative label lists for one binary SVM.
    class_pairs = [*combinations(family_labels.values(), 2)]
    class_pairs += [
        ([first], [second])
        for labels in family_labels.values()
        for first, second in combinations(labels, 2)
    ]
    svm_weights = iter(_train_pairwise_svms(sample.frame, class_pairs, cost))

    def build_classifier(classes: list[str]) -> OneVsOneClassifier:
        weights = [next(svm_weights) for _ in combinations(classes, 2)]
        return OneVsOneClassifier(
            classes, np.array(weights, np.float32).reshape(-1, 2**FEATURE_BITS)
        )

    return LanguageModel(
        build_classifier(list(family_labels)),
        {family: build_classifier(labels) for family, labels in family_labels.items()},
    )


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: list[tuple[list[str], list[str]]], cost: float
) -> list[np.ndarray]:
    """Train one SVM per class pair and return the weights in input order."""
    if not class_pairs:
        return []
    label_signs = [
        {"duel": np.int32(pair_id), "label": label, "sign": sign}
        for pair_id, pair in enumerate(class_pairs)
        for sign, labels in zip((1.0, -1.0), pair)
        for label in labels
    ]

    def train(examples: pd.DataFrame) -> pd.DataFrame:
        examples = examples.sort_values(["text", "label"])
        weights = fit_svm(
            [*zip(examples["features"], examples["shares"])],
            examples["sign"].to_numpy(),
            cost,
        )
        return pd.DataFrame({"duel": [examples["duel"].iloc[0]], "weights": [weights]})

    training_df = sample.join(
        F.broadcast(
            sample.sparkSession.createDataFrame(pa.Table.from_pylist(label_signs))
        ),
        "label",
    )
    grouped_by_pair = training_df.repartitionById(len(class_pairs), "duel").groupBy(
        "duel"
    )
    weights = (
        grouped_by_pair.applyInPandas(train, "duel int, weights array<double>")
        .toArrow()
        .sort_by("duel")["weights"]
    )
    return list(weights.to_numpy())


def _with_predictions(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str,
    lang_column: str,
    score_column: str,
) -> DataFrame:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        return (broadcast_model.value.predict(texts.to_pylist()) for texts in batches)

    return with_python_columns(
        documents,
        text_or_empty(text_column),
        predict,
        f"{lang_column} string, {score_column} double",
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the prediction's minimum pairwise margin from 0 (tie) to 1 (full margin).

    Texts are never truncated. Null texts and texts with no letters get ``und`` with a score of 0,
    as do all texts if the model is empty. Exact ties go to the first label.
    Duplicate rows are preserved, other columns pass through unless they share a name with an output
    column, and empty input returns empty output. No shuffle is required.
    """
    return _with_predictions(documents, model, text_column, "lang_pred", "score")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.1,
    languages: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    Null or empty texts, texts with no letters and exact ties score 0, so any positive ``min_score`` drops
    them. Texts are never truncated, duplicate rows are kept or dropped together, all columns pass through
    unchanged regardless of name, and empty input returns empty output.
    """
    lang_column = unique_column_name(documents, "lang_pred")
    score_column = unique_column_name(documents, "score")
    language_filter = (
        F.col(lang_column) != UNDETERMINED
        if languages is None
        else F.col(lang_column).isin(*languages)
    )
    predictions_df = _with_predictions(
        documents, model, text_column, lang_column, score_column
    )
    return predictions_df.where(
        language_filter & (F.col(score_column) >= min_score)
    ).drop(lang_column, score_column)
