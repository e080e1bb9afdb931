"""A generative label model that estimates the accuracy of noisy labelling functions (LFs) without labels.

Each LF either fires or abstains. Given the latent class, the votes form a forest-structured Bayesian
network (Chow and Liu, 1968): an LF depends on the one it is most correlated with, if that
correlation is strong, so redundant LFs are not double-counted. The firing rates and the forest are
fitted by expectation-maximization.

The network is only an approximation: for example, abuse in one language makes the LFs for all other
languages abstain. When a vote pattern has labelled rows, they are used to correct its posterior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from rollbook.llm.logistic import softmax

_MOST_ITERATIONS, _TOLERANCE = 500, 1e-5
_MIN_CORRELATION = 0.3
# Prior firing rates: an LF is assumed to fire rarely on negatives and often on positives.
_PRIOR_RATES = np.array([0.001, 0.2])
_PRIOR_ROWS = 2.0
# The network's posterior for a pattern has the same weight as this many labelled rows.
_NETWORK_PSEUDOCOUNT = 1.0
_NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    """A fitted Bayesian network over labelling function (LF) votes.

    Attributes:
        prior: Prior probabilities of the negative and positive classes.
        parents: Index of each LF's parent, or -1 if it has none.
        rates: Firing probabilities, indexed by class, parent vote and LF.
        accuracies: For each LF, the probability that a row is positive given that the LF fires.
        correlations: Pairwise LF correlations after controlling for the class.
        labelled: Negative and positive label counts, indexed by vote pattern bitmask.
    """

    prior: np.ndarray
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    labelled: pd.DataFrame

    @classmethod
    def fit(
        cls, votes: np.ndarray, unlabelled: np.ndarray, labelled: np.ndarray
    ) -> LabelModel:
        """Fit the model to the row counts of the distinct vote patterns.

        Args:
            votes: Boolean matrix with one row per pattern and one column per LF.
            unlabelled: Number of unlabelled rows per pattern.
            labelled: Negative and positive label counts per pattern; may be all 0.
        """
        label_counts = pd.DataFrame(labelled, to_bitmask(votes))
        positive_probs = 1 - 0.5 ** votes.sum(axis=1)
        for _ in range(_MOST_ITERATIONS):
            expected_counts = labelled + unlabelled[:, None] * np.column_stack(
                [1 - positive_probs, positive_probs]
            )
            model = cls(*_estimate_parameters(votes, expected_counts), label_counts)
            prev_probs = positive_probs
            positive_probs = model.posterior(votes)
            if np.allclose(prev_probs, positive_probs, atol=_TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        rates = self.rates[
            :,
            _get_parent_votes(votes, self.parents).astype(int),
            np.arange(votes.shape[1]),
        ]
        log_likelihoods = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        network_posterior = softmax(log_likelihoods.T + np.log(self.prior))[:, 1]
        label_counts = self.labelled.reindex(to_bitmask(votes), fill_value=0).to_numpy()
        return (label_counts[:, 1] + _NETWORK_PSEUDOCOUNT * network_posterior) / (
            label_counts.sum(axis=1) + _NETWORK_PSEUDOCOUNT
        )


def _estimate_parameters(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the M-step on the expected ``counts`` per pattern and class, returning parameters in model field order."""
    class_totals = counts.sum(axis=0) + 1e-9
    fire_counts = counts.T @ votes
    covariance = (votes.T * counts.sum(axis=1)) @ votes - (
        fire_counts.T / class_totals
    ) @ fire_counts
    std_devs = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    correlations = covariance / np.outer(std_devs, std_devs)
    parents = _build_max_spanning_forest(correlations)

    parent_votes = _get_parent_votes(votes, parents)
    conditional_totals = np.stack(
        [counts.T @ ~parent_votes, counts.T @ parent_votes], axis=1
    )
    conditional_fire_counts = np.stack(
        [counts.T @ (votes & ~parent_votes), counts.T @ (votes & parent_votes)], axis=1
    )
    rates = (conditional_fire_counts + _PRIOR_ROWS * _PRIOR_RATES[:, None, None]) / (
        conditional_totals + _PRIOR_ROWS
    )
    accuracies = (fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1)
    return class_totals / class_totals.sum(), parents, rates, accuracies, correlations


def to_bitmask(votes: np.ndarray) -> np.ndarray:
    """Encode each row of votes as an integer, with the first LF in the least significant bit."""
    return votes @ (1 << np.arange(votes.shape[1]))


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents != _NO_PARENT)


def _build_max_spanning_forest(correlations: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, with weak edges pruned."""
    parents = np.full(len(correlations), _NO_PARENT)
    visited = np.arange(len(correlations)) == 0
    while not visited.all():
        parent, child = divmod(
            np.where(visited[:, None] & ~visited, correlations, -np.inf).argmax(),
            len(parents),
        )
        visited[child] = True
        if correlations[parent, child] >= _MIN_CORRELATION:
            parents[child] = parent
    return parents
