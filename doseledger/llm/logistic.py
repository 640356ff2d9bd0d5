"""Logistic regression on count-weighted examples with sparse, named features."""

from collections import deque

import numpy as np
import pyarrow as pa

from doseledger.llm.arrays import lengths_to_offsets

# L2 regularization strength: the coefficient of the squared weights in the loss.
L2_PENALTY = 0.2
STEPS, REMEMBERED_STEPS = 150, 20


def fit_logistic(
    features: pa.Array, offsets: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> dict[str, float]:
    """Fit one weight per feature with L-BFGS, on top of the baseline log odds in ``offsets``.

    Every example must have at least one feature.
    """
    encoded = features.flatten().dictionary_encode()
    sizes = features.value_lengths().to_numpy()
    feature_ids = encoded.indices.to_numpy().astype(np.int64)
    starts = lengths_to_offsets(sizes)[:-1]
    signs = np.where(labels, 1, -1)
    # Rare features need larger steps than common ones.
    preconditioner = 1 / np.sqrt(
        np.bincount(feature_ids, np.repeat(counts, sizes)) + 100
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses = np.logaddexp(
            0, -signs * (offsets + np.add.reduceat(weights[feature_ids], starts))
        )
        gradient = np.bincount(
            feature_ids, np.repeat(counts * signs * np.expm1(-losses), sizes)
        )
        return (counts * losses).sum() + L2_PENALTY * (
            weights**2
        ).sum(), gradient + 2 * L2_PENALTY * weights

    weights, history = np.zeros(len(preconditioner)), deque(maxlen=REMEMBERED_STEPS)
    loss, gradient = compute_loss_and_gradient(weights)
    for _ in range(STEPS):
        step = -_apply_inverse_hessian(gradient, history, preconditioner)
        while (trial := compute_loss_and_gradient(weights + step))[0] > loss:
            step /= 2
        if step @ (trial[1] - gradient) < 1e-9:
            break
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return dict(zip(encoded.dictionary.to_pylist(), weights.round(3).tolist()))


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    direction *= preconditioner
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (preconditioner * grad_diff))
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
