from random import Random

import numpy
import pyarrow
import pytest

from millrace.llm import queries
from millrace.llm.frames import intermediate_tables
from millrace.llm.quality import (
    fit_quality,
    hashed_features,
    ordinal_loss,
    score_quality,
)
from millrace.llm.training import labelled_sample
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, words
from tests.support.rows import collect_multiset, make_df, collect_tuples

RATINGS_SCHEMA = "doc_id bigint, grade int"


def make_corrupted_text(doc_id):
    """Text made up for the test, the more corrupted the lower its grade, ``key % 4``, is."""
    rng = Random(doc_id)
    corruption_rate = 0.75 - 0.25 * (doc_id % 4)
    return " ".join(
        word + "$$$" * (rng.random() < corruption_rate) for word in words(doc_id, 150)
    )


def test_predicted_grades_and_keep_flags_match_held_out_ratings(spark):
    documents_df = make_df(
        spark,
        "doc_id bigint, text string",
        ((n, make_corrupted_text(n)) for n in range(800)),
    )
    ratings_df = make_df(
        spark,
        RATINGS_SCHEMA,
        [*((n, n % 4) for n in range(600)), (601, 9), (602, None)],
    )
    model = fit_quality(documents_df, ratings_df, top_grade=3)
    assert (numpy.diff(model.thresholds) > 0).all()
    scored_df = score_quality(documents_df.filter("doc_id >= 600"), model, min_grade=2)
    doc_ids, predicted_grades, kept = numpy.array(
        collect_tuples(scored_df, "doc_id", "expected_grade", "kept")
    ).T
    assert abs(predicted_grades - doc_ids % 4).mean() < 0.15
    assert (kept == (doc_ids % 4 >= 2)).mean() > 0.97


def test_ordinal_loss_gradient_matches_finite_differences():
    features = hashed_features(pyarrow.array(EDGE_CASE_TEXTS, pyarrow.binary()), 8)
    grades = numpy.arange(len(EDGE_CASE_TEXTS)) % 4
    params = numpy.random.default_rng(0).normal(size=8 + 3)
    loss, gradient = ordinal_loss(params, features, grades, 8)
    perturbed_losses = [
        ordinal_loss(params + step, features, grades, 8)[0]
        for step in 1e-7 * numpy.eye(11)
    ]
    numpy.testing.assert_allclose((perturbed_losses - loss) / 1e-7, gradient, atol=1e-4)


@pytest.mark.parametrize("ratings", [[], [(1, 0), (5, 1), (5, 2), (6, 1), (None, 2)]])
def test_fits_and_scores_edge_case_rows(spark, odd_documents, no_documents, ratings):
    model = fit_quality(
        odd_documents, make_df(spark, RATINGS_SCHEMA, ratings), top_grade=2
    )
    scored_rows = collect_tuples(
        score_quality(odd_documents, model), "doc_id", "tail_probability", "kept"
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 < tail_prob < 1 and kept == (tail_prob >= 0.5)
        for _, tail_prob, kept in scored_rows
    )
    assert (
        len({tail_prob for doc_id, tail_prob, _ in scored_rows if doc_id in (1, 2)})
        == 1
    )
    assert score_quality(no_documents, model).isEmpty()


@pytest.mark.parametrize(
    ("max_bytes", "fewest", "most"), [(10**6, 200, 200), (500, 30, 70)]
)
def test_labelled_sample_respects_row_and_byte_limits(spark, max_bytes, fewest, most):
    texts_df = spark.range(5000).selectExpr("id", "'ten bytes.'")
    with intermediate_tables(spark) as store:
        sample_df = labelled_sample(
            texts_df, texts_df.selectExpr("id", "1"), 200, max_bytes, store
        )
        assert fewest <= sample_df.count() <= most


def test_quality_filter_matches_labels_on_held_out_documents(spark, corpus):
    scored_df = queries.quality_grades(spark, corpus).filter("held_out")
    confusion_matrix = collect_multiset(
        scored_df.join(queries.LABELS.read(spark, corpus), "doc_id"), "quality", "kept"
    )
    assert (
        confusion_matrix[0, False] + confusion_matrix[1, True]
        >= 0.98 * confusion_matrix.total()
    )
