"""Generative model that infers a latent binary label from noisy, correlated voters.

Given the label, each voter depends on one other voter, following the tree that maximises mutual
information (Chow and Liu, 1968). Highly correlated voters therefore carry little more weight than one.
Expectation maximisation (EM) estimates the tree and its probabilities using only the count of each
vote pattern in the corpus. Any known labels are held fixed during fitting.
"""

from dataclasses import dataclass

import numpy as np

# Smoothing pseudocount that gives unseen vote combinations a nonzero probability.
PRIOR_ROWS = 1.0
MAX_ROUNDS = 200
# EM converges when the total posterior change is below this fraction of the row count, or half the pseudocount.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """``joint[y, i, j, a, b]`` is the probability, given label y, that voter i votes a and voter j votes b.

    ``parents`` holds each voter's parent index in the dependency tree. The root is its own parent.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @property
    def rates(self) -> np.ndarray:
        """Each voter's false positive rate (first row) and true positive rate (second row)."""
        return np.einsum("yiib->yi", self.joint[:, :, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        return (1 - self.prior) * (1 - self.rates[0]) + self.prior * self.rates[1]

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise voter correlations after controlling for the label."""
        rates = self.rates
        class_priors = np.array([1 - self.prior, self.prior])
        covariance = np.tensordot(
            class_priors,
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :],
            1,
        )
        stddev = np.sqrt(class_priors @ (rates * (1 - rates)))
        return covariance / np.outer(stddev, stddev)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for voter, parent in enumerate(self.parents):
            pair_probs = self.joint[:, parent, voter]
            if parent == voter:
                likelihoods = pair_probs.sum(axis=1)[:, votes[:, voter]]
            else:
                likelihoods = (pair_probs / pair_probs.sum(axis=2, keepdims=True))[
                    :, votes[:, parent], votes[:, voter]
                ]
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return (1 + np.tanh(log_odds / 2)) / 2


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    parents = np.zeros(len(edge_weights), int)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        candidate_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(
            candidate_weights.argmax(), candidate_weights.shape
        )
        parents[child], visited[child] = parent, True
    return parents


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> LabelModel:
    num_voters = votes.shape[1]
    weights = np.stack([counts * (1 - posteriors), counts * posteriors])
    one_hot_votes = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_voters)
        .astype(float)
    )
    pair_counts = np.stack(
        [(one_hot_votes.T * weight) @ one_hot_votes for weight in weights]
    )
    pair_counts = (
        pair_counts.reshape(2, num_voters, 2, num_voters, 2).transpose(0, 1, 3, 2, 4)
        + PRIOR_ROWS / 4
    )
    joint = pair_counts / pair_counts.sum(axis=(3, 4), keepdims=True)
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_information = (pair_counts * np.log(joint / marginal_product)).sum(
        axis=(0, 3, 4)
    )
    prior = (weights[1].sum() + PRIOR_ROWS / 10) / (counts.sum() + PRIOR_ROWS)
    return LabelModel(prior, joint, _maximum_spanning_tree(mutual_information))


def _initial_posteriors(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Initialise posteriors to 0.5 for one positive vote and about 0.99 for two. Near-identical voters share a vote."""
    intersection = (votes.T * counts) @ votes
    union = intersection.diagonal()[:, None] + intersection.diagonal() - intersection
    return 1 / (
        1 + 100.0 ** (1 - votes @ (1 / (intersection >= 0.95 * union).sum(axis=0)))
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to binary vote patterns weighted by ``counts``. ``labels`` holds 0, 1 or NaN for unlabelled."""
    is_unlabelled = np.isnan(labels)
    posteriors = np.where(is_unlabelled, _initial_posteriors(votes, counts), labels)
    for _ in range(MAX_ROUNDS):
        model = _estimate_parameters(votes, counts, posteriors)
        prev_posteriors = posteriors
        posteriors = np.where(is_unlabelled, model.posterior(votes), labels)
        if counts @ np.abs(posteriors - prev_posteriors) < max(
            TOLERANCE * counts.sum(), PRIOR_ROWS / 2
        ):
            break
    return model
