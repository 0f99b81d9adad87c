"""Utilities for fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from millrace.llm.batches import sanitize_utf8
from millrace.llm.frames import Store, bounded_sample, broadcast_if_small

MAX_SAMPLE_ROWS = 20_000
MAX_SAMPLE_BYTES = 128 << 20

# Maps a weight vector to its loss and gradient.
Loss = Callable[[numpy.ndarray], tuple[float, numpy.ndarray]]


def labelled_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, store: Store
) -> DataFrame:
    """Return ``id``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled by hash.

    ``texts`` has an id and a text column; ``labels`` has an id and an integer column. Null ids and
    labels are ignored, and an id with multiple labels gets the highest. A sample with more than
    ``max_bytes`` of text is downsampled to approximately that size.
    """
    labels = labels.toDF("id", "label").dropna().groupBy("id")
    labels = store(labels.agg(F.max("label").cast("int").alias("label")))
    sampled_labels = broadcast_if_small(store(bounded_sample(labels, "id", max_rows)))
    grouped_texts = (
        texts.toDF("id", "text").join(sampled_labels, "id").groupBy("id", "label")
    )
    sample = store(grouped_texts.agg(F.max(sanitize_utf8("text")).alias("text")))
    total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 1
    return sample.filter(pmod(xxhash64("id"), lit(total_bytes)) < max_bytes)


def sigmoid(values: numpy.ndarray) -> numpy.ndarray:
    """Compute the logistic function without overflow."""
    return numpy.exp(-numpy.logaddexp(0, -values))


def minimize(
    loss: Loss, prior: numpy.ndarray, ridge: float, steps: int = 100
) -> numpy.ndarray:
    """Minimize ``loss(w) + ridge / 2 * |w - prior|**2`` by L-BFGS, starting at ``prior``."""

    def regularized_loss(weights: numpy.ndarray) -> tuple[float, numpy.ndarray]:
        value, grad = loss(weights)
        deviation = weights - prior
        return value + ridge / 2 * (deviation @ deviation), grad + ridge * deviation

    weights = prior
    value, grad = regularized_loss(weights)
    history: deque[tuple[numpy.ndarray, numpy.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_newton_step(grad, history)
        while -(step @ grad) > 1e-7 * max(value, 1):
            new_value, new_grad = regularized_loss(weights + step)
            if new_value <= value + 1e-4 * (step @ grad):
                break
            step /= 2
        else:
            return weights
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        weights, value, grad = weights + step, new_value, new_grad
    return weights


def _newton_step(grad: numpy.ndarray, history: deque) -> numpy.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(numpy.linalg.norm(grad), 1)
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        ) * step
    return direction
