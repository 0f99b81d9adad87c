from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from millrace.operators import itemsets
from millrace.session import get_parallelism
from tests.support.rows import make_df, collect_tuples


def collect_frequent_itemsets(spark, baskets, min_support, scratch_dir):
    rows = [
        (str(basket_id), item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]
    df = make_df(spark, "basket string, item string", rows)
    itemsets_df = itemsets.frequent_itemsets(df, min_support, scratch_dir)
    return {tuple(items): count for items, count in collect_tuples(itemsets_df)}


@pytest.mark.parametrize(
    "giant", [itemsets.GIANT_BASKET, 4], ids=["none", "more than can go"]
)
def test_oversized_basket_threshold_does_not_change_support_counts(
    spark, out, monkeypatch, giant
):
    monkeypatch.setattr(itemsets, "GIANT_BASKET", giant)
    rng = Random(0)
    baskets = [sorted(rng.sample("ABCDEFGHé", rng.randrange(1, 7))) for _ in range(200)]
    support_counts = Counter(
        subset
        for items in baskets
        for size in range(2, 7)
        for subset in combinations(items, size)
    )
    expected = {
        subset: count for subset, count in support_counts.items() if count >= 10
    }
    assert collect_frequent_itemsets(spark, baskets, 10, out) == expected
    assert len(list(Path(out, "level-1").glob("part-*"))) == get_parallelism(spark)


def test_oversized_basket_contributes_to_support_counts(spark, out):
    pairs = [(f"a{i}", f"b{i}") for i in range(2000)]
    oversized_basket = [item for pair in pairs[1:] for item in pair]
    assert collect_frequent_itemsets(
        spark, [*pairs, *pairs, oversized_basket], 3, out
    ) == dict.fromkeys(pairs[1:], 3)
