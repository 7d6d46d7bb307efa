"""Shared classifier training utilities: bounded sampling of labelled texts and L-BFGS."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows without nulls by hash, independently of partitioning."""
    return labels.dropna().orderBy(xxhash64("doc_id"), *labels.columns).limit(max_rows)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join ``text`` onto a bounded sample of labels, taking the minimum text for duplicate ids."""
    joined = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    max_steps: int = 300,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize using L-BFGS with backtracking line search. ``objective`` returns (loss, gradient)."""
    point, history = initial_point, deque(maxlen=10)
    loss, gradient = objective(point)
    for _ in range(max_steps):
        direction = _lbfgs_direction(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            step = step_size * direction
            new_loss, new_gradient = objective(point + step)
            if new_loss <= loss + 1e-4 * (step @ gradient):
                break
        if not loss - new_loss > tolerance * abs(loss):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
