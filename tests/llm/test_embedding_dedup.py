import math

import numpy

from millrace.llm import embedding_dedup, queries
from millrace.llm.embedding_dedup import embedding_duplicates
from millrace.llm.multi_index import fit_grid
from tests.llm import brute_force
from tests.support.rows import collect_multiset, make_df, collect_tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def random_unit_vectors(count, seed):
    vectors = numpy.random.default_rng(seed).normal(size=(count, 64))
    return vectors / numpy.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosine, seed):
    """Randomly rotate each unit vector to the given cosine similarity with its original."""
    orthogonal = random_unit_vectors(len(vectors), seed)
    orthogonal -= vectors * (orthogonal * vectors).sum(1, keepdims=True)
    orthogonal /= numpy.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_traversal_returns_exactly_the_cells_within_slack_nearest_first():
    grid = fit_grid(random_unit_vectors(500, 0), 9, 12)
    placement = grid.place(random_unit_vectors(50, 1))
    rows, cells = placement.visits(0.15)
    for row in range(50):
        slacks = numpy.add.outer(placement.first[row], placement.second[row]).ravel()
        assert list(cells[rows == row]) == list(
            slacks.argsort()[: (slacks <= 0.15).sum()]
        )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    originals = random_unit_vectors(3000, 0)
    above = rotate_vectors(originals[:1500], 0.9301, 1)
    below = rotate_vectors(originals[1500:], 0.9299, 2)
    rows = [
        (n, list(vector), 0) for n, vector in enumerate([*originals, *above, *below])
    ]
    actual = collect_tuples(embedding_duplicates(make_df(spark, SCHEMA, rows)))
    dropped = {
        (vec_id, component_id)
        for vec_id, _, component_id, kept, _ in actual
        if not kept
    }
    assert dropped <= {(3000 + vec_id, vec_id) for vec_id in range(1500)}
    assert len(dropped) >= 0.96 * 1500
    assert sum(n_links for _, n_links, *_ in actual) == 2 * len(dropped)
    assert actual[0][-1] >= embedding_dedup.TARGET_RECALL


def test_edge_counts_are_exact_in_and_around_large_duplicate_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VALUES", 100 * 64)
    monkeypatch.setattr(embedding_dedup, "_COSINES_AT_ONCE", 500)
    centre = random_unit_vectors(1, 0)
    cosine_counts = [(1, 50), (0.995, 400), (0.98, 60), (0.96, 60), (0.935, 60)]
    neighbours = [
        rotate_vectors(centre.repeat(n, 0), cosine, seed)
        for seed, (cosine, n) in enumerate(cosine_counts, 1)
    ]
    vectors = numpy.vstack([*neighbours, random_unit_vectors(600, 9)])
    rows = [(-n, list(vector), n % 5 // 4) for n, vector in enumerate(vectors)]
    result_df = embedding_duplicates(
        make_df(spark, SCHEMA, rows), target_recall=1, group_column="label"
    )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == collect_multiset(
        brute_force.find_embedding_duplicates(rows, 0.93)
    )


def test_returns_result_for_every_edge_case_row(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    invalid_rows = [(100 + n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    singletons = [(1, [1, 0], None), (2, [1, 0], None), (3, [1, 0], 1)]
    singletons += [(4, [1, 0, 0], 0), (5, [-1, 0], 0)]
    duplicates = [
        (6, [1e300, 1e298], 0),
        (7, [1e-300, 0], 0),
        (8, [1, 0], 0),
        (8, [1, 0], 0),
    ]
    embeddings_df = make_df(
        spark, SCHEMA, [*invalid_rows, *singletons, (None, [1, 0], 0), *duplicates]
    )
    name_collision_df = embeddings_df.selectExpr(
        "*", "0 AS id", "0 AS vector", "0 AS digest", "0 AS kept"
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, *_ in [*invalid_rows, *singletons, [None]]
    ]
    expected += [(vec_id, 3, 6, vec_id == 6) for vec_id, *_ in duplicates]
    assert collect_multiset(
        embedding_duplicates(name_collision_df, group_column="label"), *RESULT_COLUMNS
    ) == collect_multiset(expected)
    assert embedding_duplicates(embeddings_df.limit(0)).isEmpty()


def test_embedding_groups_match_brute_force(spark, corpus):
    rows = collect_tuples(queries.EMBEDDINGS.read(spark, corpus))
    expected = brute_force.find_embedding_duplicates(rows, 0.93)
    assert collect_multiset(
        queries.embedding_groups(spark, corpus), *RESULT_COLUMNS
    ) == collect_multiset(expected)
