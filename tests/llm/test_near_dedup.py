from collections import Counter
from itertools import combinations
from os.path import commonprefix
from random import Random

import numpy

from millrace.llm import crowds, lsh_forest, queries, sql
from millrace.llm.minhash import permutations, shingle_set, signature
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.tiles import compare_in_tiles
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, replace_words, generate_text, words
from tests.support.oracle import assert_matches_sql
from tests.support.rows import collect_multiset, make_df, values


def test_near_duplicate_groups_match_sql(spark, corpus):
    result_df = queries.near_duplicate_groups(spark, corpus)
    assert_matches_sql(result_df, sql.NEAR_DUPLICATE_GROUPS_SQL, corpus)


def test_matches_brute_force_on_dense_clusters_chains_and_threshold_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(crowds, "BLOCK_ROWS", 200)
    original = generate_text(1, 120)
    shared_prefix = generate_text(2, 80)
    chain_words = words(3, 500)
    texts = [replace_words(original, 2 + seed % 2, seed) for seed in range(900)]
    texts += [
        f"{shared_prefix} {generate_text(seed, 5 + seed % 40)}"
        for seed in range(1000, 1300)
    ]
    texts += [" ".join(chain_words[start : start + 103]) for start in range(0, 390, 10)]
    # Pairs sharing 80 of 100 shingles (at the Jaccard threshold) and 79 of 100 (just below it).
    texts += [
        generate_text(4, 103),
        generate_text(4, 83),
        generate_text(5, 103),
        generate_text(5, 82),
    ]
    texts += [
        None,
        None,
        "A b",
        "a\tB ",
        "É",
        "é",
        "a b a b a b",
        "b a b a b",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts_by_id = dict(
        zip(Random(0).sample(range(-9000, 9000), len(texts)), texts, strict=True)
    )
    documents_df = make_df(spark, "doc_id bigint, text string", texts_by_id.items())
    expected = brute_force.near_duplicates(texts_by_id, 4)
    assert collect_multiset(
        find_near_duplicates(documents_df, shingle_words=4)
    ) == collect_multiset(expected)


def test_clusters_sharing_a_template_avoid_pairwise_comparison(spark, monkeypatch):
    probe_counts = []

    def spy_compare_in_tiles(df, *args):
        probe_counts.append(df.filter("is_probe").count())
        return compare_in_tiles(df, *args)

    monkeypatch.setattr(crowds, "compare_in_tiles", spy_compare_in_tiles)
    # Texts in the first group match their template but not each other.
    # Texts in the second group match nothing.
    texts = [
        generate_text(1, 103),
        *(
            f"{generate_text(1, 103)} {generate_text(seed, 15)}"
            for seed in range(10, 1010)
        ),
    ]
    texts += [
        f"{generate_text(2, 103)} {generate_text(seed, 20)}"
        for seed in range(2000, 3000)
    ]
    documents_df = make_df(spark, "doc_id bigint, text string", enumerate(texts))
    result_df = find_near_duplicates(documents_df, shingle_words=4)
    assert values(result_df, "component_id") == [0] * 1001 + list(range(1001, 2001))
    assert sum(probe_counts) < 100


def test_returns_result_for_every_edge_case_row(odd_documents):
    result_df = find_near_duplicates(
        odd_documents.withColumnRenamed("doc_id", "no"), id_column="no"
    )
    min_id, max_id = -(2**63), 2**63 - 1
    expected = [(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True)]
    expected += [(5, 4, False), (None, None, True), (6, 6, True)] * 2
    expected += [(min_id, min_id, True), (max_id, min_id, False)]
    assert collect_multiset(
        result_df, "no", "component_id", "kept"
    ) == collect_multiset(expected)


def test_minhash_signatures_estimate_jaccard_similarity():
    perms, estimates = permutations(200), []
    for seed in range(200):
        left, right = (
            shingle_set(generate_text(seed, count).encode(), 4) for count in (103, 83)
        )
        estimates.append((signature(left, perms) == signature(right, perms)).mean())
    assert abs(numpy.mean(estimates) - 0.8) < 0.01
    assert numpy.std(estimates) < 1.2 * (0.8 * 0.2 / len(perms)) ** 0.5


def test_lsh_region_is_shallowest_subtree_within_size_limit():
    rng = Random(0)
    root_keys = [0, 1, *[2] * 8, *[3] * 9, *[4] * 200, 5, 5, 6]
    labels = sorted(
        (root_key, *rng.choices([0, 0, 0, 0, 1, 2], k=8)) for root_key in root_keys
    )
    subtree_sizes = Counter(label[:depth] for label in labels for depth in range(10))

    def is_candidate_pair(a, b):
        prefix = commonprefix([labels[a], labels[b]])
        return prefix and (
            b == a + 1 or subtree_sizes[prefix] <= lsh_forest.REGION_SIZE
        )

    label_matrix = numpy.array(labels)
    left, right, overflow = lsh_forest.find_neighbours(
        label_matrix[:, 0], label_matrix[:, 1:]
    )
    expected = [
        pair for pair in combinations(range(len(labels)), 2) if is_candidate_pair(*pair)
    ]
    assert sorted(zip(left, right, strict=True)) == expected
    assert set(label_matrix[overflow, 0]) == {0, 3, 4, 6}


def test_lower_threshold_requires_more_trees():
    assert [
        lsh_forest.required_tree_count(similarity, 1e-4) for similarity in (1, 0.8, 0.7)
    ] == [3, 37, 77]
