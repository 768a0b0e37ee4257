"""Estimate the accuracy of heuristic labelling functions without ground-truth labels.

This is the latent class model of Dawid and Skene (1979), fitted by expectation-maximisation (EM).
Each type of junk is a separate class, because a labelling function that detects one type can miss
another. With a single junk class, the functions that detect the most common type would outvote the
rest. Fitting needs only the count of each vote pattern, so its cost is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Prior pseudo-counts, and the labelling functions' assumed accuracy on them.
# They keep the classes stable when the corpus is tiny or contains only one class.
_PRIOR_GOOD, _PRIOR_JUNK = 8, 2
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_JUNK = 0.4

# EM stops when an iteration changes the total log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 5000


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`shares`) and the per-class `accuracies` of each labelling function.

    Class 0 is good documents, and the remaining classes are the junk types.
    """

    shares: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, junk_kinds: int
    ) -> "LabelModel":
        """Fit the model to vote patterns, weighted by their `counts`.

        `votes` has one row per pattern and one column per labelling function. A pattern with at
        least two junk votes is initialised as junk, and the first of those votes sets its type.
        """
        junk_votes = votes == JUNK
        initial_classes = np.where(
            junk_votes.sum(axis=1) > 1, 1 + junk_votes.argmax(axis=1) % junk_kinds, 0
        )
        posteriors = np.eye(1 + junk_kinds)[initial_classes]
        log_likelihood = -np.inf
        for _ in range(_MAX_ITERATIONS):
            model = cls._most_likely(votes, counts * posteriors.T)
            joint = model._joint(votes)
            posteriors = joint / joint.sum(axis=1, keepdims=True)
            log_likelihood, prev_log_likelihood = (
                counts @ np.log(joint.sum(axis=1)),
                log_likelihood,
            )
            if abs(log_likelihood - prev_log_likelihood) < _CONVERGENCE_TOLERANCE:
                break
        return model

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, expected_counts: np.ndarray
    ) -> "LabelModel":
        """Run the M-step. `expected_counts[class, pattern]` is the expected number of documents."""
        junk_kinds = len(expected_counts) - 1
        pseudo_counts = np.array(
            [_PRIOR_GOOD, *[_PRIOR_JUNK / junk_kinds] * junk_kinds]
        )
        prior_accuracies = np.array(
            [_PRIOR_ACCURACY_ON_GOOD, *[_PRIOR_ACCURACY_ON_JUNK] * junk_kinds]
        )
        class_counts = expected_counts.sum(axis=1) + pseudo_counts
        correct_votes = np.vstack(
            [
                expected_counts[:1] @ (votes == GOOD),
                expected_counts[1:] @ (votes == JUNK),
            ]
        )
        total_votes = expected_counts @ (votes != ABSTAIN) + pseudo_counts[:, None]
        return cls(
            class_counts / class_counts.sum(),
            (correct_votes + (pseudo_counts * prior_accuracies)[:, None]) / total_votes,
        )

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each vote pattern and each class."""
        p_junk_vote = np.vstack([1 - self.accuracies[:1], self.accuracies[1:]]).T
        log_likelihoods = (votes == JUNK) @ np.log(p_junk_vote) + (
            votes == GOOD
        ) @ np.log1p(-p_junk_vote)
        return self.shares * np.exp(log_likelihoods)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each vote pattern."""
        joint = self._joint(votes)
        return joint[:, 0] / joint.sum(axis=1)
