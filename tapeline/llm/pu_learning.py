"""Positive-unlabelled (PU) logistic regression using the non-negative risk estimator of Kiryo et al. (2017).

Unlabelled data is a mixture of positives (with class prior p) and negatives. The loss on negatives cannot be observed,
so it is estimated as the loss of labelling the unlabelled examples negative, minus p times that loss on the positives:

    risk = p * loss(positives as positive) + max(0, loss(unlabelled as negative) - p * loss(positives as negative))

The true difference is non-negative, so a negative estimate indicates overfitting. This holds in any region of the
input space, so each side of the decision boundary is clamped separately to stop one from offsetting the other.
"""

from dataclasses import dataclass

import numpy as np

_STEPS = 500
_INITIAL_LEARNING_RATE = 0.2

# L1 and L2 regularisation strengths, in units of one positive example's loss.
_LASSO, _RIDGE = 0.2, 0.01


@dataclass(frozen=True)
class Examples:
    """Sparse features in COO format (`rows`, `columns`, `values`) plus a few `dense` features, one row per example."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    dense: np.ndarray

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Compute each example's logit. `weights` holds the sparse feature weights followed by the dense ones."""
        sparse_logits = np.bincount(
            self.rows, weights[self.columns] * self.values, len(self.dense)
        )
        return sparse_logits + (self.dense * weights[-self.dense.shape[1] :]).sum(
            axis=1
        )

    def mean_gradient(self, logit_grads: np.ndarray, n_sparse: int) -> np.ndarray:
        """Compute the gradient of the mean loss with respect to the weights, given per-example logit gradients."""
        sparse_grad = np.bincount(
            self.columns, logit_grads[self.rows] * self.values, n_sparse
        )
        return np.concatenate(
            [sparse_grad, (self.dense * logit_grads[:, None]).sum(axis=0)]
        ) / len(logit_grads)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_weights(
    positive: Examples, unlabelled: Examples, n_sparse: int, prior: float
) -> np.ndarray:
    """Minimise the risk with the Adam optimiser. The last dense feature must be the constant 1 (the intercept).

    Sparse features are evidence for the positive class only: their weights are regularised and kept non-negative.
    """
    weights = np.zeros(n_sparse + positive.dense.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    first_moment = second_moment = np.zeros(len(weights))
    for step in range(1, _STEPS + 1):
        gradient = risk_gradient(weights, positive, unlabelled, n_sparse, prior)
        gradient[:n_sparse] += (
            (_LASSO + _RIDGE * weights[:n_sparse]) * prior / len(positive.dense)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        weights -= _INITIAL_LEARNING_RATE * (1 - (step - 1) / _STEPS) * direction
        weights[:n_sparse] = np.maximum(weights[:n_sparse], 0)
    return weights


def risk_gradient(
    weights: np.ndarray,
    positive: Examples,
    unlabelled: Examples,
    n_sparse: int,
    prior: float,
) -> np.ndarray:
    """Compute the gradient of the non-negative risk under logistic loss."""
    positive_logits = positive.logits(weights)
    unlabelled_logits = unlabelled.logits(weights)
    positive_preds = (positive_logits > 0).astype(int)
    unlabelled_preds = (unlabelled_logits > 0).astype(int)

    def loss_as_negative(logits: np.ndarray, preds: np.ndarray) -> np.ndarray:
        return np.bincount(preds, np.logaddexp(0, logits), 2) / len(logits)

    is_unclamped = loss_as_negative(
        unlabelled_logits, unlabelled_preds
    ) >= prior * loss_as_negative(positive_logits, positive_preds)
    positive_grads = prior * (
        sigmoid(positive_logits) * ~is_unclamped[positive_preds] - 1
    )
    unlabelled_grads = sigmoid(unlabelled_logits) * is_unclamped[unlabelled_preds]
    return positive.mean_gradient(positive_grads, n_sparse) + unlabelled.mean_gradient(
        unlabelled_grads, n_sparse
    )
