"""A generative label model for weak supervision, which combines noisy votes into probabilistic labels.

Each voter (labelling function) either abstains or casts a fixed positive or negative vote. Given the latent label,
dependencies between voters are modelled as a Chow-Liu tree (Chow and Liu, 1968), so redundant voters count roughly
once. The tree and its probabilities are learnt by expectation-maximisation (EM), which needs only the row count of
each vote pattern.
"""

from dataclasses import dataclass

import numpy as np

from wattloom.llm.limits import warn_limit_reached
from wattloom.llm.logistic import sigmoid

_MAX_STEPS, _TOLERANCE = 5000, 1e-6
_PSEUDO_COUNT = 0.1

# Sample weight of labelled rows, so that a few known labels are enough to anchor the meaning of the latent label.
_KNOWN_LABEL_WEIGHT = 10


@dataclass(frozen=True)
class LabelModel:
    """A Chow-Liu tree over voters, conditioned on the latent label.

    ``joint[label, i, j, a, b]`` is the probability, given the label, that voter i is in state a and voter j in state b.
    State 1 means the voter casts its vote ``votes[i]``: 1 for positive or -1 for negative. Voter 0 is the root of the
    tree, and every other voter depends on its entry in ``parents``.
    """

    votes: np.ndarray
    prior: float
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        voted: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
    ) -> "LabelModel":
        """Fit by EM to row ``counts`` grouped by ``voted`` (one flag per voter) and ``labels`` (0, 1 or NaN)."""
        is_labelled = ~np.isnan(labels)
        weights = counts * np.where(is_labelled, _KNOWN_LABEL_WEIGHT, 1)
        probs = np.where(is_labelled, labels, voted @ votes > 0)
        for _ in range(_MAX_STEPS):
            model = cls._maximise(votes, voted, np.stack([1 - probs, probs]) * weights)
            prev_probs = probs
            probs = np.where(is_labelled, labels, model.posterior(voted))
            if np.allclose(probs, prev_probs, rtol=0, atol=_TOLERANCE):
                return model
        warn_limit_reached(f"the label model has not settled in {_MAX_STEPS} steps")
        return model

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, voted: np.ndarray, soft_counts: np.ndarray
    ) -> "LabelModel":
        states = np.stack([~voted, voted], axis=2).astype(float)
        joint = (
            np.einsum("yp,pia,pjb->yijab", soft_counts, states, states, optimize=True)
            + _PSEUDO_COUNT
        )
        joint /= joint.sum(axis=(3, 4), keepdims=True)
        class_priors = (soft_counts.sum(axis=1) + _PSEUDO_COUNT) / (
            soft_counts.sum() + 2 * _PSEUDO_COUNT
        )
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        mutual_info = np.einsum(
            "y,yijab->ij", class_priors, joint * np.log(joint / marginal_product)
        )
        return cls(votes, class_priors[1], joint, _maximum_spanning_tree(mutual_info))

    def posterior(self, voted: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of vote flags."""
        states = voted.astype(np.int64)
        log_probs = (
            np.log([[1 - self.prior], [self.prior]])
            + np.log(self.joint[:, 0, 0].sum(axis=2))[:, states[:, 0]]
        )
        for voter in range(1, len(self.votes)):
            pair = self.joint[:, voter, self.parents[voter]]
            log_probs += np.log(pair / pair.sum(axis=1, keepdims=True))[
                :, states[:, voter], states[:, self.parents[voter]]
            ]
        return sigmoid(log_probs[1] - log_probs[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The probability that each voter is correct when it does not abstain."""
        negative, positive = self._rates * [[1 - self.prior], [self.prior]]
        return np.where(self.votes > 0, positive, negative) / (negative + positive)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters, controlling for the label."""
        class_covariance = (
            self.joint[..., 1, 1] - self._rates[:, :, None] * self._rates[:, None, :]
        )
        covariance = (1 - self.prior) * class_covariance[
            0
        ] + self.prior * class_covariance[1]
        std = np.sqrt([1 - self.prior, self.prior] @ (self._rates * (1 - self._rates)))
        return covariance / np.outer(std, std)

    @property
    def _rates(self) -> np.ndarray:
        return self.joint[:, :, 0, 1].sum(axis=2)


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.zeros(len(weights), np.int64)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
