"""Generative label model that combines noisy labeling functions (LFs) into probabilistic labels.

See Ratner et al. (2016), "Data Programming". Each LF either fires or abstains. Given the latent
class, its firing rate may depend on one other LF. These dependencies form the forest that
maximizes conditional mutual information (Chow and Liu, 1968), so correlated LFs are not
double-counted. The rates and the forest are estimated by expectation maximization.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np

from trailvec.llm.additive_model import sigmoid

UNLABELLED = -1

# Prior LF firing rates for classes 0 and 1, the prior probability of class 1, and the strength of
# these priors as an equivalent number of rows.
PRIOR_RATES = np.array([0.01, 0.2])
CLASS_PRIOR = 0.1
PRIOR_PSEUDOCOUNT = 2.0

# LFs whose marginal correlation reaches this threshold count as redundant from the first iteration.
REDUNDANT_CORRELATION = 0.9


class LabelModel(NamedTuple):
    """Model parameters. `rates[lf, class, parent fired]` is a firing rate; roots have parent -1."""

    share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.share / (1 - self.share)))
        for lf, parent in enumerate(self.parents):
            rates = self.rates[lf][:, _parent_votes(votes, parent)]
            likelihoods = np.where(votes[:, lf], rates, 1 - rates)
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, iterations: int = 30
) -> LabelModel:
    """Fit the model to distinct vote patterns weighted by their `counts`.

    `labels` are 0, 1 or `UNLABELLED`; a known label only fixes the class of its own row. In the
    result, `accuracies` is each LF's precision and `correlations` is conditional on the class.
    """
    n_lfs = votes.shape[1]
    rates = np.broadcast_to(PRIOR_RATES[:, None], (n_lfs, 2, 2))
    model = LabelModel(CLASS_PRIOR, np.full(n_lfs, -1), rates, np.empty(0), np.empty(0))
    has_label = labels != UNLABELLED
    for iteration in range(iterations):
        posteriors = np.where(has_label, labels, model.posteriors(votes))
        effective_counts = counts * has_label if iteration == 0 else counts
        weights = np.stack([1 - posteriors, posteriors]) * effective_counts
        joint = np.stack(
            [_joint_counts(votes, class_weights) for class_weights in weights]
        )
        # Allow only redundant pairs until the classes separate; otherwise the dependencies would
        # explain away all agreement.
        is_redundant = (
            _correlations(joint.sum(axis=0, keepdims=True)) >= REDUNDANT_CORRELATION
        )
        parents = _fit_dependency_forest(
            joint, is_redundant | (3 * iteration >= iterations)
        )
        fired = weights @ votes
        model = LabelModel(
            share=(weights[1].sum() + PRIOR_PSEUDOCOUNT * CLASS_PRIOR)
            / (weights.sum() + PRIOR_PSEUDOCOUNT),
            parents=parents,
            rates=np.stack(
                [_estimate_firing_rates(joint, *edge) for edge in enumerate(parents)]
            ),
            accuracies=(fired[1] + 0.5) / (fired.sum(axis=0) + 1),
            correlations=_correlations(joint),
        )
    return model


def _parent_votes(votes: np.ndarray, parent: int) -> np.ndarray:
    return votes[:, parent].astype(int) if parent >= 0 else np.zeros(len(votes), int)


def _joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted counts, where `[a, b, i, j]` covers rows in which LFs i, j vote a, b."""
    both = (votes.T * weights) @ votes
    fired = np.diag(both)
    only_first = fired[:, None] - both
    only_second = fired[None, :] - both
    neither = weights.sum() - both - only_first - only_second
    return np.maximum([[neither, only_second], [only_first, both]], 0)


def _estimate_firing_rates(joint: np.ndarray, lf: int, parent: int) -> np.ndarray:
    counts = joint[:, :, :, lf, lf].sum(axis=2)
    base_rates = (
        (counts[:, 1] + PRIOR_PSEUDOCOUNT * PRIOR_RATES)
        / (counts.sum(axis=1) + PRIOR_PSEUDOCOUNT)
    )[:, None]
    if parent < 0:
        return np.repeat(base_rates, 2, axis=1)
    table = joint[:, :, :, lf, parent]
    return (table[:, 1] + PRIOR_PSEUDOCOUNT * base_rates) / (
        table.sum(axis=1) + PRIOR_PSEUDOCOUNT
    )


def _correlations(joint: np.ndarray) -> np.ndarray:
    determinants = joint[:, 0, 0] * joint[:, 1, 1] - joint[:, 0, 1] * joint[:, 1, 0]
    covariances = (determinants / (joint.sum(axis=(1, 2)) + 1e-12)).sum(axis=0)
    std_devs = np.sqrt(np.diag(covariances) + 1e-12)
    return covariances / np.outer(std_devs, std_devs)


def _fit_dependency_forest(joint: np.ndarray, is_allowed: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the Chow-Liu forest of allowed edges that improve the BIC."""
    joint = joint + 1e-9
    expected = joint.sum(axis=1, keepdims=True) * joint.sum(axis=2, keepdims=True)
    expected /= joint.sum(axis=(1, 2), keepdims=True)
    gains = (joint * np.log(joint / expected)).sum(axis=(0, 1, 2)) * is_allowed
    bic_penalty = np.log(joint[..., 0, 0].sum() + 2)
    parents = np.full(len(gains), -1)
    tree_ids = np.arange(len(gains))
    for child, parent in sorted(
        combinations(range(len(gains)), 2), key=lambda pair: -gains[pair]
    ):
        if gains[child, parent] > bic_penalty and tree_ids[child] != tree_ids[parent]:
            tree_ids[tree_ids == tree_ids[child]] = tree_ids[parent]
            # Re-root the child's tree at the child by reversing the path to its old root.
            while child >= 0:
                parents[child], child, parent = parent, parents[child], child
    return parents
