"""Positive-unlabelled (PU) learning: train a classifier without labelled negatives."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from climatally.llm.learning import Adam, ModelWeights, sigmoid

_TRAINING_STEPS = 400
_BATCH_SIZE = 1024
_LEARNING_RATE = 0.03
_PENALTY = 3e-3
_CONFIDENCE = 0.1
# Z-scores up to this magnitude are damped, so the model cannot fit the noise in a small sample.
_INLIER_LIMIT = 3.5
# Pseudocount for shrinking estimates from the positives towards a conservative default.
_POSITIVE_PSEUDOCOUNT = 10
_CONSERVATIVE_PRIOR = 0.6

# Computes the loss gradients with respect to the logits of a positive and an unlabelled batch.
LossGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class LinearScorer:
    """A linear model over each feature's deviation above and below the centre of the positives."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: ModelWeights

    def inputs(self, features: np.ndarray) -> np.ndarray:
        z_scores = (features - self.centres) / self.spreads
        return (
            np.log1p(
                (np.maximum(np.hstack([z_scores, -z_scores]), 0) / _INLIER_LIMIT) ** 6
            )
            / 2
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = (self.inputs(features) * self.weights["slopes"]).sum(axis=1)
        return sigmoid(scores + self.weights["bias"])


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, seed: int = 0
) -> float:
    """Estimate the positive fraction of `unlabelled` by best-bin estimation (Garg et al., 2021).

    A classifier is trained to separate the two samples and scores the held-out half. Only positives
    score above a high enough threshold, so the prior is the fraction of unlabelled examples above
    it divided by the fraction of positives above it. The threshold minimises an upper confidence
    bound on that ratio. With few positives, the estimate is shrunk towards a conservative value,
    since overestimating the prior would let negatives through.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return _CONSERVATIVE_PRIOR
    positive_scores, unlabelled_scores = [], []
    for fold in (0, 1):
        scorer = _fit(
            positives[fold::2], unlabelled[fold::2], _logistic_loss_gradients, seed
        )
        positive_scores.append(scorer.probabilities(positives[1 - fold :: 2]))
        unlabelled_scores.append(scorer.probabilities(unlabelled[1 - fold :: 2]))
    positive_scores, unlabelled_scores = np.sort(
        np.concatenate(positive_scores)
    ), np.sort(np.concatenate(unlabelled_scores))
    positive_tail = 1 - np.searchsorted(positive_scores, positive_scores) / len(
        positive_scores
    )
    unlabelled_tail = 1 - np.searchsorted(unlabelled_scores, positive_scores) / len(
        unlabelled_scores
    )
    margin = sum(
        np.sqrt(np.log(4 / _CONFIDENCE) / (2 * len(scores)))
        for scores in (positive_scores, unlabelled_scores)
    )
    best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
    estimate = min(unlabelled_tail[best_index] / positive_tail[best_index], 1.0)
    return float(_shrink_estimate(estimate, _CONSERVATIVE_PRIOR, len(positives)))


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, seed: int = 0
) -> LinearScorer:
    """Minimise the non-negative risk of Kiryo et al. (2017) with the sigmoid loss:

        prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))

    The difference in the second term is an unbiased estimate of the risk on negatives. A value
    below zero indicates overfitting, so only the first term is used for that batch.
    """

    def compute_gradients(
        known: np.ndarray, unknown: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        known, unknown = sigmoid(known), sigmoid(unknown)
        use_negative_risk = unknown.mean() >= prior * known.mean()
        positive_gradients = -prior * (1 + use_negative_risk) * known * (1 - known)
        return positive_gradients, use_negative_risk * unknown * (1 - unknown)

    return _fit(positives, unlabelled, compute_gradients, seed)


def _logistic_loss_gradients(
    known: np.ndarray, unknown: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return sigmoid(known) - 1, sigmoid(unknown)


def _shrink_estimate(
    estimate: np.ndarray, target: np.ndarray, n_positives: int
) -> np.ndarray:
    shrinkage = _POSITIVE_PSEUDOCOUNT / (_POSITIVE_PSEUDOCOUNT + n_positives)
    return estimate + shrinkage * (target - estimate)


def _fit(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    gradient_fn: LossGradientFn,
    seed: int,
) -> LinearScorer:
    weights = {"slopes": np.zeros(2 * positives.shape[1]), "bias": np.zeros(1)}
    # A few positives estimate the distribution poorly, so shrink towards the unlabelled statistics.
    centres = _shrink_estimate(
        positives.mean(axis=0), np.median(unlabelled, axis=0), len(positives)
    )
    scales = _shrink_estimate(
        positives.std(axis=0), unlabelled.std(axis=0), len(positives)
    )
    scorer = LinearScorer(
        centres, scales + 0.05 * unlabelled.std(axis=0) + 1e-3, weights
    )
    samples = scorer.inputs(positives), scorer.inputs(unlabelled)
    optimiser = Adam(weights)
    rng = np.random.default_rng(seed)
    for step in range(_TRAINING_STEPS):
        batches = [rows[rng.integers(len(rows), size=_BATCH_SIZE)] for rows in samples]
        logit_grads = gradient_fn(
            *(rows @ weights["slopes"] + weights["bias"] for rows in batches)
        )
        weight_grad = (
            sum(grad @ rows for grad, rows in zip(logit_grads, batches)) / _BATCH_SIZE
        )
        gradients = {
            "slopes": weight_grad + _PENALTY * weights["slopes"],
            "bias": sum(grad.mean() for grad in logit_grads),
        }
        optimiser.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
        # Clip the weights at zero so that deviating from the positives never raises a score.
        np.minimum(weights["slopes"], 0, out=weights["slopes"])
    return scorer
