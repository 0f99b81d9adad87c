"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A linear model over hashed text features gives each document a latent score, and ordered thresholds
map that score to grades: ``P(grade >= k) = sigmoid(features @ weights - thresholds[k - 1])``
(McCullagh, "Regression models for ordinal data", 1980). All grades share the weights, so a rare
grade adds only one parameter and the cumulative probabilities are always monotonic.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy
import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.batches import lengths_to_offsets, text_bytes, map_text_batches
from millrace.llm.frames import intermediate_tables
from millrace.llm.minhash import word_hashes
from millrace.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_ROWS,
    labelled_sample,
    minimize,
    sigmoid,
)

BUCKETS = 1 << 16

# Word shape features preserve punctuation and letter case: "Word42!" becomes "Aaaa00!".
_LOWERCASE = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
_SHAPES = bytes.maketrans(
    _LOWERCASE + _CAPITALS + _DIGITS,
    b"a" * len(_LOWERCASE) + b"A" * len(_CAPITALS) + b"0" * len(_DIGITS),
)


class Features(NamedTuple):
    """Sparse feature matrix in CSR format, with no empty rows.

    Row ``i`` starts at ``offsets[i]`` in ``buckets`` (the column indices) and ``values``.
    """

    buckets: numpy.ndarray
    values: numpy.ndarray
    offsets: numpy.ndarray

    def times(self, weights: numpy.ndarray) -> numpy.ndarray:
        """Return the dot product of each row with ``weights``."""
        return numpy.add.reduceat(
            weights[self.buckets] * self.values, self.offsets[:-1]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with one weight per hash bucket and ascending thresholds from grade 1 up."""

    weights: numpy.ndarray
    thresholds: numpy.ndarray

    def tails(self, texts: pyarrow.Array) -> numpy.ndarray:
        """Return the tail probabilities ``P(grade >= k)``, k = 1, 2, ..., for each binary text."""
        scores = hashed_features(texts, len(self.weights)).times(self.weights)
        return sigmoid(scores[:, None] - self.thresholds)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` and ``kept``, using only each row's full text.

    ``tail_probability`` is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least
    ``min_probability``. Null texts are scored as empty strings. Existing columns with the same
    names are overwritten, and empty input returns an empty result.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must lie between 1 and {len(model.thresholds)}")

    def score_batch(texts: pyarrow.Array) -> list[numpy.ndarray]:
        tail_probs = model.tails(texts)
        return [
            tail_probs.sum(1),
            tail_probs[:, min_grade - 1],
            tail_probs[:, min_grade - 1] >= min_probability,
        ]

    schema = "expected_grade double, tail_probability double, kept boolean"
    return map_text_batches(documents, text_bytes(text_column), score_batch, schema)


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    top_grade: int,
    buckets: int = BUCKETS,
    l2_penalty: float = 0.1,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "grade",
) -> QualityModel:
    """Fit a quality model on a sample of documents rated 0 to ``top_grade``.

    The sample is capped at ``max_rows`` documents and roughly ``max_bytes``. Ratings that are null,
    out of range or have a null id are ignored. If a document has several ratings, the highest is
    used. With no valid ratings, the model gives every text the same mid-range scores.
    """
    if top_grade < 1:
        raise ValueError("there must be at least the grades 0 and 1")

    def featurize_batch(texts: pyarrow.Array) -> list[pyarrow.Array]:
        *columns, offsets = hashed_features(texts, buckets)
        return [pyarrow.ListArray.from_arrays(offsets, column) for column in columns]

    texts = documents.select(id_column, text_column)
    valid_ratings = ratings.select(id_column, grade_column).filter(
        col(grade_column).between(0, top_grade)
    )
    with intermediate_tables(documents.sparkSession) as store:
        sample = labelled_sample(texts, valid_ratings, max_rows, max_bytes, store)
        schema = "buckets array<int>, values array<float>"
        featurized = map_text_batches(
            sample, text_bytes("text"), featurize_batch, schema
        )
        training_data = featurized.drop("text").toArrow().sort_by("id")

    features = Features(
        *(
            pyarrow.compute.list_flatten(training_data[name]).to_numpy()
            for name in ("buckets", "values")
        ),
        lengths_to_offsets(
            pyarrow.compute.list_value_length(training_data["buckets"]).to_numpy()
        ),
    )
    grades = training_data["label"].to_numpy()
    loss_fn = partial(ordinal_loss, features=features, grades=grades, buckets=buckets)
    params = minimize(loss_fn, numpy.zeros(buckets + top_grade), l2_penalty, steps=60)
    return QualityModel(params[:buckets], _thresholds(params[buckets:]))


def hashed_features(texts: pyarrow.Array, buckets: int) -> Features:
    """Feature-hash each binary text's words, word shapes, and length and diversity statistics.

    Words and shapes are weighted by the square root of their relative frequency, which normalizes
    for text length.
    """
    row_indices, values = [], []
    for text in texts.to_pylist():
        words = word_hashes(text.lower())
        shapes = ~word_hashes(text.translate(_SHAPES))
        hashes = numpy.concatenate([words, shapes]) % buckets
        active_buckets, counts = numpy.unique(
            hashes.astype(numpy.int32), return_counts=True
        )
        lines = text.split(b"\n")
        n_words = max(len(words), 1)
        text_stats = b"length=%d variety=%d lines=%d" % (
            len(words).bit_length(),
            8 * len(active_buckets) // n_words,
            4 * len(set(lines)) // len(lines),
        )
        text_stats = (word_hashes(text_stats) % buckets).astype(numpy.int32)
        row_indices.append(numpy.concatenate([active_buckets, text_stats]))
        values += [numpy.sqrt(counts / n_words), numpy.full(len(text_stats), 0.5)]
    return Features(
        numpy.concatenate(row_indices),
        numpy.concatenate(values, dtype=numpy.float32),
        lengths_to_offsets([*map(len, row_indices)]),
    )


def _thresholds(threshold_params: numpy.ndarray) -> numpy.ndarray:
    """Build ascending thresholds from an unconstrained first value and softplus increments."""
    return numpy.cumsum(
        [threshold_params[0], *numpy.logaddexp(0, threshold_params[1:])]
    )


def ordinal_loss(
    point: numpy.ndarray, features: Features, grades: numpy.ndarray, buckets: int
) -> tuple[float, numpy.ndarray]:
    """Return the negative log-likelihood and its gradient at ``point``.

    ``point`` holds the feature weights followed by the unconstrained threshold parameters.
    """
    threshold_params = point[buckets:]
    cutpoints = numpy.array([-numpy.inf, *_thresholds(threshold_params), numpy.inf])
    scores = features.times(point[:buckets])
    low = cutpoints[grades] - scores
    high = cutpoints[grades + 1] - scores
    # Factor sigmoid(high) - sigmoid(low) as sigmoid(high) * sigmoid(-low) * gap to avoid
    # catastrophic cancellation.
    gap = numpy.maximum(-numpy.expm1(low - high), 1e-300)
    loss = numpy.sum(
        numpy.logaddexp(0, -high) + numpy.logaddexp(0, low) - numpy.log(gap)
    )

    grad_low = sigmoid(low) + (1 / gap - 1)
    grad_high = -sigmoid(-high) - (1 / gap - 1)
    grad_weight_terms = (
        -(grad_low + grad_high).repeat(numpy.diff(features.offsets)) * features.values
    )
    grad_cutpoints = numpy.bincount(grades, grad_low, len(cutpoints))
    grad_cutpoints = grad_cutpoints + numpy.bincount(
        grades + 1, grad_high, len(cutpoints)
    )
    grad_threshold_params = numpy.cumsum(grad_cutpoints[-2:0:-1])[::-1] * numpy.append(
        1, sigmoid(threshold_params[1:])
    )
    return loss, numpy.concatenate(
        [
            numpy.bincount(features.buckets, grad_weight_terms, buckets),
            grad_threshold_params,
        ]
    )
