"""Level-wise (Apriori) frequent itemset mining on DataFrames.

Each row of a level holds a basket, a frequent ``prefix`` in it, and the ``later`` items that each
form a frequent itemset with that prefix. Any two of those items yield a candidate of the next size,
so only frequent itemsets are extended (Agrawal and Srikant, "Fast algorithms for mining association
rules", 1994). Work is partitioned by basket and counts are partially aggregated before the shuffle,
so popular items do not cause skew.

MLlib's FP-growth is unsuitable here: it sends all baskets containing an item to one task, and its
recursive trees fail on baskets with a thousand items.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    explode,
    posexplode,
    sort_array,
)

from millrace.session import get_parallelism
from millrace.storage.folders import save

# Baskets with more frequent items than this are probed for candidate pairs, not fully expanded.
GIANT_BASKET = 256
_MAX_LARGE_BASKETS = 100_000

_ITEMSET_COLUMNS = ["prefix", "item"]


def frequent_itemsets(
    basket_items: DataFrame, min_count: int, scratch_dir: str
) -> DataFrame:
    """Return itemsets of two or more items that occur in at least ``min_count`` baskets.

    ``basket_items`` holds distinct pairs of ``basket`` and ``item``, as strings. The result has
    the sorted ``items`` and their ``basket_count``, and reads lazily from ``scratch_dir``.
    """
    empty_prefix = array().cast("array<string>").alias("prefix")
    occurrences = basket_items.select("basket", empty_prefix, "item")
    frequent_by_size = []
    for size in count(1):
        frequent_df = save(
            _counted(occurrences, min_count), f"{scratch_dir}/frequent-{size}"
        )
        frequent_by_size.append(frequent_df)
        if frequent_df.isEmpty():
            break
        level_df = (
            occurrences.join(frequent_df, _ITEMSET_COLUMNS, "left_semi")
            .repartition(get_parallelism(basket_items.sparkSession), "basket", "prefix")
            .groupBy("basket", "prefix")
            .agg(sort_array(collect_list("item")).alias("later"))
            .filter(F.size("later") > 1)
        )
        level_df = save(level_df, f"{scratch_dir}/level-{size}")
        occurrences = (
            _pairs(level_df, min_count, scratch_dir)
            if size == 1
            else _generate_candidates(level_df)
        )

    items = array_append("prefix", col("item")).alias("items")
    itemsets = reduce(DataFrame.union, frequent_by_size).filter(F.size("prefix") > 0)
    return itemsets.select(items, col("count").alias("basket_count"))


def _counted(occurrences: DataFrame, min_count: int) -> DataFrame:
    return (
        occurrences.groupBy(*_ITEMSET_COLUMNS).count().filter(col("count") >= min_count)
    )


def _generate_candidates(level_df: DataFrame) -> DataFrame:
    """Generate each basket's candidate itemsets, as an extended ``prefix`` and a last ``item``."""
    exploded_df = level_df.select("*", posexplode("later").alias("place", "first"))
    remaining_items = F.slice("later", col("place") + 2, F.size("later"))
    prefix = array_append("prefix", col("first")).alias("prefix")
    return exploded_df.select("basket", prefix, explode(remaining_items).alias("item"))


def _pairs(level_df: DataFrame, min_count: int, scratch_dir: str) -> DataFrame:
    """Generate pairs like :func:`_generate_candidates`, without fully expanding large baskets.

    Fewer than ``min_count`` large baskets are excluded, so a frequent pair must get its remaining
    support from the other baskets. Only pairs that do are looked up in the large baskets.
    """
    oversized_df = level_df.filter(F.size("later") > GIANT_BASKET).orderBy(
        F.size("later").desc(), "basket"
    )
    large_baskets = oversized_df.select("basket").limit(
        min(min_count // 2, _MAX_LARGE_BASKETS)
    )
    large_baskets = broadcast(save(large_baskets, f"{scratch_dir}/giants"))
    if not (num_large_baskets := large_baskets.count()):
        return _generate_candidates(level_df)
    regular_pairs = _generate_candidates(
        level_df.join(large_baskets, "basket", "left_anti")
    )
    candidate_pairs = save(
        _counted(regular_pairs, min_count - num_large_baskets), f"{scratch_dir}/likely"
    )
    large_basket_items = level_df.join(large_baskets, "basket").select(
        "basket", explode("later").alias("item")
    )
    prefix_matches = candidate_pairs.join(
        large_basket_items.select("basket", array("item").alias("prefix")), "prefix"
    )
    large_basket_pairs = prefix_matches.join(
        large_basket_items, ["basket", "item"], "left_semi"
    )
    return regular_pairs.union(large_basket_pairs.select(*regular_pairs.columns))
