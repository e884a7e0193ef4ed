"""Weak supervision from aggregated vote patterns of noisy labeling functions (Ratner et al., 2016)."""

from __future__ import annotations

import numpy as np

# Prior on labeling function accuracy: 80% correct over 20 pseudo-votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
# Labeling functions are assumed to be better than random, but never perfect.
RELIABILITY_RANGE = (0.55, 0.99)
MAX_STEPS = 1000
CONVERGENCE_TOLERANCE = 1e-9


def logit(probability):
    return np.log(probability / (1 - probability))


def sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeling function accuracies and each pattern's positive probability by expectation-maximisation.

    ``votes`` has one row per pattern and one column per labeling function: 1, -1, or 0 to abstain. Errors are
    assumed to be independent, so a function that often disagrees with the majority is down-weighted.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    positive_votes = (votes > 0).astype(float)
    negative_votes = (votes < 0).astype(float)
    total_votes = counts @ (positive_votes + negative_votes) + PRIOR_VOTES
    for _ in range(MAX_STEPS):
        positives = counts * sigmoid(votes @ logit(reliabilities))
        correct = (
            positives @ positive_votes
            + (counts - positives) @ negative_votes
            + PRIOR_VOTES * PRIOR_RELIABILITY
        )
        previous = reliabilities
        reliabilities = np.clip(correct / total_votes, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < CONVERGENCE_TOLERANCE:
            break
    return reliabilities, sigmoid(votes @ logit(reliabilities))


def fit_soft_labels(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic weights to soft labels with damped Newton steps, regularised towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return (
            counts @ (np.logaddexp(0, margins) - soft_labels * margins)
            + np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(MAX_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        hessian = (
            features.T * (counts * predicted * (1 - predicted))
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - loss(weights) <= CONVERGENCE_TOLERANCE * previous_loss:
            break
    return weights
