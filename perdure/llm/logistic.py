"""Logistic regression on hashed term features, fitted to a bounded sample within a single task."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from perdure.llm.batches import factorize_keys, segment_sums

# Number of feature columns that terms are hashed into.
NUM_FEATURES = 1 << 20

_PRIOR_TEXTS = 2
_MIN_STANDARD_ERRORS = 2
_TOLERANCE = 1e-5
_BATCH_SIZE = 8192


@dataclass(frozen=True)
class FeatureMatrix:
    """CSR matrix with one row per text. Row i spans `offsets[i]:offsets[i + 1]` of `columns` and `values`, plus `dense[i]`."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    dense: np.ndarray
    width: int = NUM_FEATURES

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's log-odds. `weights` covers the sparse columns first, then the dense features."""
        products = weights[: self.width].astype(self.values.dtype, copy=False)[
            self.columns
        ]
        products *= self.values
        return segment_sums(products, self.offsets) + self.dense @ weights[self.width :]

    def sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return, for each sparse and dense feature, the weighted sum over rows of its values raised to `power`."""
        sums = np.zeros(self.width)
        for start in range(0, len(row_weights), _BATCH_SIZE):
            offsets = self.offsets[start : start + _BATCH_SIZE + 1]
            products = np.repeat(
                row_weights[start : start + _BATCH_SIZE], np.diff(offsets)
            )
            for _ in range(power):
                products *= self.values[offsets[0] : offsets[-1]]
            sums += np.bincount(
                self.columns[offsets[0] : offsets[-1]], products, self.width
            )
        return np.concatenate([sums, row_weights @ self.dense**power])

    def only(self, column_mask: np.ndarray) -> FeatureMatrix:
        """Select and reindex the sparse columns in `column_mask`. Each must occur in at least one row."""
        entries = np.flatnonzero(column_mask[self.columns])
        (first_indices, columns), values = factorize_keys(
            self.columns[entries]
        ), self.values[entries].astype(float)
        offsets = np.searchsorted(entries, self.offsets)
        return replace(
            self,
            columns=columns.astype(np.intp),
            values=values,
            offsets=offsets,
            width=len(first_indices),
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_count_ratios(features: FeatureMatrix, labels: np.ndarray) -> np.ndarray:
    """Return the log ratio of each sparse column's frequency in positive texts (label 1) to negative texts (label 0).

    Ratios are smoothed towards zero, as if each column had also been seen in two more positive texts and at the same
    rate in negative ones. Ratios within two standard errors of zero are treated as noise and set to zero.
    """
    num_positive, num_negative = (
        max(np.count_nonzero(labels == label), 1) for label in (1, 0)
    )
    positive_counts, negative_counts = (
        features.sums(1.0 * (labels == label), power=0)[: features.width]
        for label in (1, 0)
    )
    ratios = np.log(
        (positive_counts + _PRIOR_TEXTS)
        / (negative_counts * num_positive / num_negative + _PRIOR_TEXTS)
    )
    return ratios * (
        np.abs(ratios) * np.sqrt(positive_counts + _PRIOR_TEXTS) > _MIN_STANDARD_ERRORS
    )


def fit_logistic(
    features: FeatureMatrix, labels: np.ndarray, dense_scales: np.ndarray
) -> np.ndarray:
    """Fit MAP weights to 0/1 labels with Newton's method. Rows labeled -1 are ignored.

    Each weight has a zero-mean normal prior. Its standard deviation comes from `dense_scales` for a dense feature, and
    is the squared log-count ratio (see `log_count_ratios`) for a sparse column, following Wang and Manning (2012). Any
    number of terms can therefore contribute, with either sign.
    """
    scales = np.concatenate([log_count_ratios(features, labels) ** 2, dense_scales])
    scales[scales > 0] *= _minimize_loss(
        features.only(scales > 0), labels, scales[scales > 0]
    )
    return scales.astype(np.float32)


def _minimize_loss(
    features: FeatureMatrix, labels: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize the regularized log loss, in units of their `scales`."""
    is_labeled, weights, margins = (
        labels >= 0,
        np.zeros(len(scales)),
        np.zeros(len(labels)),
    )
    while True:
        probabilities = sigmoid(margins)
        gradient = (
            features.sums((probabilities - labels) * is_labeled) * scales + weights
        )
        step = _newton_step(
            features, scales, probabilities * (1 - probabilities) * is_labeled, gradient
        )
        loss = (
            np.logaddexp(0, margins) - labels * margins
        ) @ is_labeled + weights @ weights / 2
        if -gradient @ step <= _TOLERANCE * max(loss, 1):
            return weights
        margin_delta, weights_dot_step, step_norm_sq = (
            features.margins(step * scales),
            weights @ step,
            step @ step,
        )

        def directional_derivative(step_size: float) -> float:
            return (
                (sigmoid(margins + step_size * margin_delta) - labels)
                * is_labeled
                @ margin_delta
                + weights_dot_step
                + step_size * step_norm_sq
            )

        step_size = _find_root(directional_derivative)
        weights, margins = (
            weights + step_size * step,
            margins + step_size * margin_delta,
        )


def _newton_step(
    features: FeatureMatrix,
    scales: np.ndarray,
    curvatures: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the step that minimizes the loss's quadratic approximation, using preconditioned conjugate gradients."""
    hessian_diagonal = features.sums(curvatures, power=2) * scales**2 + 1
    residual = -gradient
    solution = np.zeros(len(scales))
    direction = residual / hessian_diagonal
    initial_norm_sq = norm_sq = residual @ direction
    while norm_sq > initial_norm_sq / 100:
        hessian_product = (
            features.sums(curvatures * features.margins(direction * scales)) * scales
            + direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        solution = solution + step_size * direction
        residual = residual - step_size * hessian_product
        norm_sq, previous_norm_sq = residual @ (residual / hessian_diagonal), norm_sq
        direction = residual / hessian_diagonal + norm_sq / previous_norm_sq * direction
    return solution


def _find_root(func: Callable[[float], float]) -> float:
    """Find the root of an increasing function that is negative at zero, by bisection to a relative tolerance of 1%."""
    low, high = 0.0, 1.0
    while func(high) < 0:
        low, high = high, 2 * high
    while high - low > high / 100:
        middle = (low + high) / 2
        low, high = (middle, high) if func(middle) < 0 else (low, middle)
    return (low + high) / 2
