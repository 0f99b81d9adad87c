import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from millrace.llm import queries, sql
from millrace.llm.mixing import mix, plan_mix, with_word_count
from millrace.plans.pushdown import plan_text
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support.oracle import assert_matches_sql
from tests.support.rows import collect_multiset, make_df, collect_tuples

SCHEMA = "doc_id bigint, source string, size bigint"


@pytest.fixture
def sized(spark):
    sources = ["Z"] * 100 + ["a"] * 700 + ["é"] * 6000 + [None] * 3200
    return make_df(
        spark, SCHEMA, ((doc_id, source, 10) for doc_id, source in enumerate(sources))
    )


def test_mix_targets_match_sql(spark, corpus):
    plan_df = queries.source_mix(spark, corpus)
    assert_matches_sql(plan_df.select(plan_df.columns[:4]), sql.MIX_TARGETS_SQL, corpus)
    assert plan_df.filter("taken != copies * size OR copies > 3").isEmpty()


def test_excess_budget_from_capped_sources_is_redistributed_iteratively(sized):
    plan_df = plan_mix(sized, [5, 4, 1])
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(col("copies") * col("size"))
    )
    targets = {source: target for source, target, _ in collect_tuples(totals_df)}
    remaining = 100_000 - 3000 - 21_000
    assert targets == pytest.approx(
        {"Z": 3000, "a": 21_000, "é": remaining / 6, None: remaining * 5 / 6}
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.08)
        for _, target, sampled_size in collect_tuples(totals_df)
    )
    for rate, copies in collect_multiset(plan_df, "rate", "copies"):
        assert copies in (math.floor(rate), math.ceil(rate))


def test_resampling_reduces_error_for_small_sources_with_skewed_sizes(spark):
    documents_df = make_df(
        spark,
        SCHEMA,
        ((doc_id, str(doc_id % 20), (1 + doc_id % 13) ** 2) for doc_id in range(600)),
    )

    def compute_max_relative_error(plan_df):
        target_ratio = F.sum(col("copies") * col("size") / col("target"))
        return max(
            abs(ratio - 1)
            for _, ratio in collect_tuples(plan_df.groupBy("source").agg(target_ratio))
        )

    assert (
        compute_max_relative_error(plan_mix(documents_df, [5, 2, 1], attempts=1)) > 0.2
    )
    assert compute_max_relative_error(plan_mix(documents_df, [5, 2, 1])) < 0.05


def test_large_source_uses_first_sampling_attempt(spark):
    documents_df = spark.range(500_000).selectExpr(
        "id AS doc_id", "'web' AS source", "1L AS size"
    )
    avg_copies_df = (
        plan_mix(documents_df, [1], budget=1.3).groupBy("attempt").agg(avg("copies"))
    )
    assert collect_tuples(avg_copies_df) == [(0, pytest.approx(1.3, abs=0.003))]


def test_mix_emits_planned_copies_regardless_of_partitioning(sized):
    weights = {"a": 1, None: 1, "absent": 9}
    planned_copies = dict(
        collect_tuples(plan_mix(sized, weights, budget=0.3), "doc_id", "copies")
    )
    mixed_df = mix(sized.repartition(7), weights, budget=0.3, size_column="size")
    assert collect_multiset(
        doc_id for doc_id, *_ in collect_tuples(mixed_df)
    ) == +collect_multiset(planned_copies)
    assert {source for _, source, _ in collect_tuples(mixed_df)} == {"a", None}
    assert (
        dict(collect_tuples(plan_mix(sized, weights, 0.3, seed=1), "doc_id", "copies"))
        != planned_copies
    )


def test_null_sizes_count_as_zero_and_duplicate_rows_are_sampled_identically(spark):
    rows = [(1, "a", None), (2, "b", 0), (None, "c", 4), (None, "c", 4)]
    plan_df = plan_mix(
        make_df(spark, SCHEMA, rows).withColumn("target", lit("old")), [1]
    )
    expected = [(0, 0.0, 0)] * 2 + [(8, 8.0, 1)] * 2
    assert collect_multiset(
        plan_df, "source_size", "target", "copies"
    ) == collect_multiset(expected)


def test_texts_are_not_shuffled(spark, corpus):
    mixed_df = mix(queries.DOCUMENTS.read(spark, corpus), [1])
    assert "hashpartitioning" not in plan_text(mixed_df)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = with_word_count(
        make_df(spark, "text string", zip([None, *EDGE_CASE_TEXTS])), "n"
    )
    assert all(
        count == len(WORD_PATTERN.findall(text or ""))
        for text, count in collect_tuples(counts_df)
    )


@pytest.mark.parametrize("weights", [[], [-1], {"a": math.nan}])
def test_rejects_invalid_weights(sized, weights):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(sized, weights)
