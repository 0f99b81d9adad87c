from collections import defaultdict

import pytest

from millrace.llm import frames, queries, sql
from millrace.llm.exact_dedup import (
    PolynomialHash,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.texts import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, generate_text
from tests.support.oracle import assert_matches_sql
from tests.support.rows import collect_multiset, make_df, collect_tuples

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def compute_expected_results(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for doc_ids in ids_by_text.values():
        keep_id = max(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        yield from (
            (doc_id, keep_id, len(doc_ids), doc_id == keep_id) for doc_id in doc_ids
        )


def test_exact_duplicate_groups_match_sql(spark, corpus):
    result_df = queries.exact_duplicate_groups(spark, corpus)
    assert_matches_sql(result_df, sql.EXACT_DUPLICATE_GROUPS_SQL, corpus)


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_combined_chunk_hashes_match_full_text_hash(spark, chunk_bytes):
    polynomial = PolynomialHash(chunk_bytes)
    texts = [text.encode() for text in EDGE_CASE_TEXTS]

    def hash_full_text(text, base, prime):
        return (
            sum(byte * pow(base, position, prime) for position, byte in enumerate(text))
            % prime
        )

    result_df = compute_fingerprints(
        make_df(spark, "key int, text binary", [*enumerate(texts)] * 2), polynomial
    )
    hash_params = list(zip(polynomial.bases, polynomial.primes, strict=True))
    assert sorted(
        (key, copies, *fingerprint.values())
        for key, copies, fingerprint in collect_tuples(result_df)
    ) == [
        (key, 2, len(text), *(hash_full_text(text, *params) for params in hash_params))
        for key, text in enumerate(texts)
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = [f"{generate_text(0, 9)} {number:02}" for number in range(40)]
    rows = list(enumerate([*texts, *texts[:15], *EDGE_CASE_TEXTS * 2, None]))
    documents_df = make_df(spark, "doc_id bigint, text string", rows)
    result_df = find_exact_duplicates(
        documents_df, polynomial=PolynomialHash(16, primes=(2, 3), bases=(1, 2))
    )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == collect_multiset(
        compute_expected_results(rows)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_returns_result_for_every_edge_case_row(
    odd_documents, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    result_df = find_exact_duplicates(odd_documents)
    assert result_df.columns == [*odd_documents.columns, "group_size"]
    assert collect_multiset(result_df, *RESULT_COLUMNS) == collect_multiset(
        compute_expected_results(EDGE_CASE_ROWS)
    )


def test_empty_input_returns_empty_result(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()
