"""Positive-unlabelled (PU) learning of a linear classifier with the non-negative risk estimator (Kiryo et al., 2017).

The unlabelled rows are a mixture in which a fraction ``prior`` is positive. The loss on the unobserved negatives is
therefore the loss on the unlabelled rows minus ``prior`` times the loss on the positives. This unbiased estimate is
clipped at zero, since a negative value can only result from overfitting.

The positives are a bounded in-memory sample. The unlabelled rows stay in a DataFrame with a ``features`` array column.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.limits import warn_limit_reached
from wattloom.llm.logistic import Features, fit_logistic, sigmoid

_MAX_PASSES = 50
_STEPS_PER_PASS = 400
_LEARNING_RATE = 0.1
_TOLERANCE = 1e-5

# A few positives are linearly separable from almost any other rows. With fewer positives, weight decay increases and
# the class prior shrinks further towards an assumed prior, which is weighted by a small pseudo-count.
_WEIGHT_DECAY, _DECAY_FOR_ONE_POSITIVE = 2e-5, 0.1
_ASSUMED_PRIOR, _ASSUMED_POSITIVES = 0.9, 11

# Candidate top-bin sizes for class prior estimation, as fractions of the positives.
_TOP_BINS = np.linspace(0.5, 1, 26)


def _compute_margin(features: Column, weights: np.ndarray) -> Column:
    return sum(
        features[index] * weight for index, weight in enumerate(weights.tolist())
    )


def predict_probability(features: Column, weights: np.ndarray) -> Column:
    """Return the sigmoid score of a feature array, from 0 to 1."""
    return (1 + F.tanh(_compute_margin(features, weights) / 2)) / 2


def estimate_prior(
    positives: np.ndarray, unlabelled: DataFrame, sample: np.ndarray
) -> float:
    """Estimate the fraction of unlabelled rows that are positive, using best-bin estimation (Garg et al., 2021).

    A classifier is trained to separate the positives from a ``sample`` of the unlabelled rows. Negatives rarely score
    high, so the fraction of all unlabelled rows above a threshold is ``prior`` times the fraction of positives above
    it. The threshold with the lowest upper confidence bound is used. Requires at least one positive.
    """
    labels = np.repeat([1.0, 0.0], [len(positives), len(sample)])
    weights = fit_logistic(
        Features.of(np.vstack([positives, sample])), labels, np.ones(len(labels)), 1.0
    )
    margins = positives @ weights
    thresholds = np.quantile(margins, 1 - _TOP_BINS) - 1e-9
    fraction_exprs = (
        F.avg((F.col("margin") >= threshold).cast("double"))
        for threshold in thresholds.tolist()
    )
    scored = unlabelled.select(
        _compute_margin(F.col("features"), weights).alias("margin")
    )
    unlabelled_fractions = np.array(scored.agg(*fraction_exprs).first())
    positive_fractions = (margins[:, None] >= thresholds).sum(axis=0) / (
        len(positives) + 1
    )
    best_bin = np.argmin(
        (unlabelled_fractions + len(positives) ** -0.5) / positive_fractions
    )
    empirical_prior = min(
        unlabelled_fractions[best_bin] / positive_fractions[best_bin], 1
    )
    return float(
        np.average(
            [empirical_prior, _ASSUMED_PRIOR],
            weights=[len(positives), _ASSUMED_POSITIVES],
        )
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: DataFrame, sample: np.ndarray, prior: float
) -> np.ndarray:
    """Fit the weights that minimise the non-negative risk with sigmoid loss over all unlabelled rows.

    Gradient steps use a ``sample`` of the unlabelled rows. Between optimiser runs, one Spark pass measures how the loss
    and gradient on the full dataset differ from those on the sample, and the next run corrects for the difference (as
    in SVRG). Training stops when the risk on the full dataset no longer decreases.
    """
    weights = np.zeros(positives.shape[1])
    weights = _run_adam(weights, positives, sample, prior, 0.0, np.zeros_like(weights))
    best_risk = np.inf
    for _ in range(_MAX_PASSES):
        scored = unlabelled.select(
            "features", predict_probability(F.col("features"), weights).alias("score")
        )
        sigmoid_grad = F.col("score") * (1 - F.col("score"))
        grad_exprs = (
            F.avg(sigmoid_grad * F.col("features")[index])
            for index in range(len(weights))
        )
        # Round away floating-point differences caused by task summation order, so that reruns are reproducible.
        loss, *grad = np.round(scored.agg(F.avg("score"), *grad_exprs).first(), 9)
        risk = (
            non_negative_risk(weights, positives, loss, prior)
            + _compute_weight_decay(positives) * weights @ weights / 2
        )
        if risk > best_risk - _TOLERANCE:
            return weights
        best_risk, (sample_loss, sample_grad) = risk, _negative_loss_and_gradient(
            sample, weights
        )
        weights = _run_adam(
            weights, positives, sample, prior, loss - sample_loss, grad - sample_grad
        )
    warn_limit_reached(f"the risk has not settled in {_MAX_PASSES} passes")
    return weights


def non_negative_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled_score: float, prior: float
) -> float:
    """Return the positive-class risk plus the clipped negative-class risk, given the mean score of unlabelled rows."""
    positive_score, _ = _negative_loss_and_gradient(positives, weights)
    return prior * (1 - positive_score) + max(
        unlabelled_score - prior * positive_score, 0
    )


def _compute_weight_decay(positives: np.ndarray) -> float:
    return _WEIGHT_DECAY + _DECAY_FOR_ONE_POSITIVE / len(positives) ** 2


def _negative_loss_and_gradient(
    features: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient, treating every row as negative."""
    scores = sigmoid(features @ weights)
    return scores.mean(), (scores * (1 - scores)) @ features / len(features)


def _run_adam(
    initial_weights: np.ndarray,
    positives: np.ndarray,
    sample: np.ndarray,
    prior: float,
    loss_correction: float,
    grad_correction: np.ndarray,
) -> np.ndarray:
    """Run Adam with a linearly decaying learning rate."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS_PER_PASS + 1):
        positive_score, positive_grad = _negative_loss_and_gradient(positives, weights)
        sample_loss, sample_grad = _negative_loss_and_gradient(sample, weights)
        negative_risk = (
            sample_loss
            + loss_correction
            + grad_correction @ (weights - initial_weights)
            - prior * positive_score
        )
        grad = _compute_weight_decay(positives) * weights - prior * positive_grad
        if negative_risk > 0:
            grad += sample_grad + grad_correction - prior * positive_grad
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS_PER_PASS) * direction
    return weights
