"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Fitting takes three passes over a bounded sample of labelled documents:

1. Build the lexicon from words and stems that occur in toxic documents but rarely in clean ones.
2. Match the lexicon, and weight each term's exact and misspelled forms separately using the labels
   of the matching documents. A term with harmless near spellings effectively matches only its
   exact form, while other terms also match previously unseen misspellings.
3. Fit a logistic calibration curve to each document's weighted evidence: in total, per word,
   and in its densest window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy
import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    explode_outer,
    left,
    lit,
    lower,
    min_by,
    split,
    struct,
    when,
)

from millrace.llm.batches import (
    lengths_to_offsets,
    text_bytes,
    sanitize_utf8,
    map_text_batches,
)
from millrace.llm.frames import intermediate_tables
from millrace.llm.lexicon import Term
from millrace.llm.mentions import ContextWeights, Matcher, Mentions
from millrace.llm.minhash import shingle_set
from millrace.llm.training import (
    MAX_SAMPLE_BYTES,
    MAX_SAMPLE_ROWS,
    labelled_sample,
    minimize,
    sigmoid,
)

THRESHOLD = 0.7
MAX_TERMS = 1000
WINDOW_WORDS = 100
# Minimum term lengths for allowing an edit distance of one and two, respectively.
_LETTERS_FOR_EDITS = (4, 9)
_SHORTEST_TERM, _LONGEST_TERM = 3, 30
_STEM_LETTERS = range(4, 9)
# Assumed fraction of toxic documents among those that contain an abusive term.
_PRECISION = 0.9
# Prior log odds of being abusive for: an arbitrary word, a stem supported by several words,
# a caller-supplied term, and a misspelling of an abusive term.
_ANY_WORD = -7.0
_STEM = -2.0
_NAMED_TERM = 5.0
_MISSPELLING = 1.0
# Prior coefficients: without labels, about two plain mentions classify a short text as toxic.
_PRIOR_CURVE = numpy.array([-5.5, 2.0, 2.0, 2.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon matcher, a weight per term form, and the calibration curve coefficients."""

    matcher: Matcher
    weights: numpy.ndarray
    curve: numpy.ndarray

    def score(self, texts: pyarrow.Array) -> list[numpy.ndarray]:
        """Return each text's score and its number of mentions with a form weight of 0.5 or more."""
        mentions = self.matcher.find(texts)
        strong_text_indices = mentions.texts[self.weights[mentions.forms] >= 0.5]
        scores = sigmoid(_evidence_features(mentions, self.weights) @ self.curve)
        return [scores, numpy.bincount(strong_text_indices, minlength=len(texts))]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and ``n_mentions``.

    The score depends only on the text. Null or empty texts get the low score of a text with no
    mentions. Existing columns of the same name are replaced, and empty input produces empty output.
    """
    schema = "score double, n_mentions bigint"
    return map_text_batches(documents, sanitize_utf8(text_column), model.score, schema)


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep full rows, including duplicates, that :func:`score_toxicity` scores below ``threshold``."""
    packed_df = documents.select(
        struct("*").alias("row"), col(text_column).alias("text")
    )
    return (
        score_toxicity(packed_df, model)
        .filter(col("score") < threshold)
        .select("row.*")
    )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = (),
    context: ContextWeights | None = None,
    max_edits: int = 1,
    max_terms: int = MAX_TERMS,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on documents labelled 0 or 1, limited to ``max_rows`` and about ``max_bytes``.

    The lexicon contains ``known_terms`` and up to ``max_terms`` learned terms. Terms of four or
    more letters allow one edit; if ``max_edits`` is 2, terms of nine or more allow two. Null labels
    and ids are ignored, and a document with conflicting labels is treated as toxic. Unless both
    classes are present, nothing is learned and only the known terms raise a score.
    """
    texts = documents.select(id_column, text_column)
    labels = labels.select(id_column, label_column)
    seed_terms = [(word.lower(), False) for word in known_terms]
    with intermediate_tables(documents.sparkSession) as store:
        sample = store(
            _deduplicate_by_minhash(
                labelled_sample(texts, labels, max_rows, max_bytes, store)
            )
        )
        vocabulary = store(_label_counts(sample, _distinct_words(), "word"))
        toxic_count, clean_count = vocabulary.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        has_both_classes = bool(toxic_count and clean_count)
        increments = (
            _log_odds_increments(toxic_count / (toxic_count + clean_count))
            if has_both_classes
            else numpy.zeros(2)
        )

        terms = [
            Term(word, 0 if is_stem else min(max_edits, _max_edits_for(word)), is_stem)
            for word, is_stem in [
                *seed_terms,
                *_select_predictive_terms(vocabulary, increments, max_terms),
            ]
        ]
        matcher = Matcher(terms, context or ContextWeights())
        prior_log_odds = numpy.full((len(terms), 2), [_ANY_WORD, _MISSPELLING])
        prior_log_odds[[term.is_stem for term in terms], 0] = _STEM
        prior_log_odds[: len(seed_terms), 0] = _NAMED_TERM
        counts = _form_counts(sample, matcher)
        coefficients = (
            _fit_calibration_curve(sample, matcher, prior_log_odds, counts, increments)
            if has_both_classes
            else _PRIOR_CURVE
        )
    return ToxicityModel(
        matcher, _compute_form_weights(prior_log_odds, counts, increments), coefficients
    )


def _max_edits_for(word: str) -> int:
    return sum(len(word) >= min_length for min_length in _LETTERS_FOR_EDITS)


def _deduplicate_by_minhash(sample: DataFrame) -> DataFrame:
    """Deduplicate by a single MinHash so that words in repeated texts do not appear predictive."""

    def compute_minhash(texts: pyarrow.Array) -> list[list[bytes]]:
        return [[shingle_set(text, 3)[:1].tobytes() for text in texts.to_pylist()]]

    hashed_df = map_text_batches(
        sample, text_bytes("text"), compute_minhash, "family binary"
    )
    first_by_id = F.min("id").alias("id"), min_by("text", "id").alias("text")
    return hashed_df.groupBy("family", "label").agg(*first_by_id).drop("family")


def _distinct_words() -> Column:
    return array_distinct(split(lower("text"), r"[^\p{L}\p{N}]+"))


def _label_counts(sample: DataFrame, items: Column, item_column: str) -> DataFrame:
    """Count the ``toxic`` and ``clean`` documents that contain each array element."""
    is_toxic = col("label") > 0
    occurrences = sample.select(
        "label", explode_outer(items).alias(item_column)
    ).dropna()
    counts = count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean")
    return occurrences.groupBy(item_column).agg(*counts)


def _log_odds_increments(toxic_rate: float) -> numpy.ndarray:
    """Return the change in a word's log odds of being abusive per toxic and per clean document."""
    precision = max(_PRECISION, (1 + toxic_rate) / 2)
    return numpy.log([precision / toxic_rate, (1 - precision) / (1 - toxic_rate)])


def _select_predictive_terms(
    vocabulary: DataFrame, increments: numpy.ndarray, max_terms: int
) -> list[tuple[str, bool]]:
    """Return the words and stems most likely to be abusive, as ``(word, is_stem)`` pairs.

    A stem's toxic count excludes its most toxic word, so one word alone cannot qualify it. Words
    are ordered first and short stems last, so a mention is attributed to its most specific term.
    """
    word_length = F.length("word")
    words = vocabulary.filter(word_length.between(_SHORTEST_TERM, _LONGEST_TERM))
    prefixes = (
        when(word_length >= length, left("word", lit(length)))
        for length in _STEM_LETTERS
    )
    stems = (
        words.withColumn("word", explode(array(*prefixes)))
        .dropna()
        .groupBy("word")
        .agg(
            (F.sum("toxic") - F.max("toxic")).alias("toxic"),
            F.sum("clean").alias("clean"),
        )
    )
    candidates = words.withColumn("is_stem", lit(False)).union(
        stems.withColumn("is_stem", lit(True))
    )
    log_odds = (
        _ANY_WORD
        + col("toxic") * float(increments[0])
        + col("clean") * float(increments[1])
    )
    ranked_df = candidates.filter(log_odds > math.log(1 / 4)).orderBy(
        log_odds.desc(), "word", "is_stem"
    )
    top_terms = [
        (row.word, row.is_stem) for row in ranked_df.limit(max_terms).collect()
    ]
    return sorted(top_terms, key=lambda term: (term[1], -len(term[0]) * term[1]))


def _form_counts(sample: DataFrame, matcher: Matcher) -> numpy.ndarray:
    """Count the toxic and clean documents that contain each term's exact and misspelled forms."""

    def find_forms(texts: pyarrow.Array) -> list[pyarrow.Array]:
        mentions = matcher.find(texts)
        offsets = numpy.searchsorted(mentions.texts, numpy.arange(len(texts) + 1))
        return [
            pyarrow.ListArray.from_arrays(offsets, mentions.forms.astype(numpy.int32))
        ]

    forms_df = map_text_batches(sample, col("text"), find_forms, "forms array<int>")
    counts = numpy.zeros((2 * len(matcher.terms), 2))
    for form, *doc_counts in _label_counts(
        forms_df, array_distinct("forms"), "form"
    ).collect():
        counts[form] = doc_counts
    return counts.reshape(-1, 2, 2)


def _compute_form_weights(
    prior_log_odds: numpy.ndarray, counts: numpy.ndarray, increments: numpy.ndarray
) -> numpy.ndarray:
    """Weight each form by its probability of being abusive times its toxic document rate."""
    weights = (
        sigmoid(prior_log_odds + counts @ increments)
        * (counts[..., 0] + 1)
        / (counts.sum(-1) + 1)
    )
    weights[:, 1] *= weights[:, 0]
    return weights.ravel()


def _evidence_features(mentions: Mentions, weights: numpy.ndarray) -> numpy.ndarray:
    """Return an intercept and log-scaled total, mean-window and max-window evidence per text."""
    word_counts = numpy.diff(mentions.word_offsets)
    evidence = weights[mentions.forms] * mentions.factors
    total = numpy.bincount(mentions.texts, evidence, len(word_counts))
    window_ends = numpy.minimum(
        mentions.places + WINDOW_WORDS, mentions.word_offsets[mentions.texts + 1]
    )
    # Fixed-point sums are exact, so a text's window sums do not depend on the preceding texts.
    prefix_sums = lengths_to_offsets((evidence * 2**24).astype(numpy.int64))
    window_sums = (
        prefix_sums[numpy.searchsorted(mentions.places, window_ends)] - prefix_sums[:-1]
    ) / 2**24
    window_max = numpy.zeros(len(word_counts))
    numpy.maximum.at(window_max, mentions.texts, window_sums)
    window_mean = total * WINDOW_WORDS / numpy.maximum(word_counts, WINDOW_WORDS)
    return numpy.column_stack(
        [numpy.ones(len(word_counts)), *numpy.log1p([total, window_mean, window_max])]
    )


def _fit_calibration_curve(
    sample: DataFrame,
    matcher: Matcher,
    prior_log_odds: numpy.ndarray,
    counts: numpy.ndarray,
    increments: numpy.ndarray,
) -> numpy.ndarray:
    """Fit the logistic curve with leave-one-out weights, treating each document as unseen."""
    leave_one_out_weights = [
        _compute_form_weights(
            prior_log_odds, numpy.maximum(counts - one_hot, 0), increments
        )
        for one_hot in numpy.eye(2)
    ]

    def extract_features(texts: pyarrow.Array) -> list[list[numpy.ndarray]]:
        mentions = matcher.find(texts)
        return [
            list(_evidence_features(mentions, weights))
            for weights in leave_one_out_weights
        ]

    schema = "if_toxic array<double>, if_clean array<double>"
    is_toxic = col("label") > 0
    features_for_label = when(is_toxic, col("if_toxic")).otherwise(col("if_clean"))
    training_df = map_text_batches(
        sample, col("text"), extract_features, schema
    ).select("id", is_toxic, features_for_label)
    _, labels, features = map(
        numpy.array, zip(*sorted(training_df.collect()), strict=True)
    )

    def log_loss(coefficients: numpy.ndarray) -> tuple[float, numpy.ndarray]:
        logits = features @ coefficients
        losses = numpy.logaddexp(0, numpy.where(labels, -logits, logits))
        return losses.sum(), (sigmoid(logits) - labels) @ features

    return minimize(log_loss, _PRIOR_CURVE, ridge=0.1)
