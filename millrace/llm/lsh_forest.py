"""An LSH forest built with one distributed sort (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Each tree reads the MinHash signature from a different offset. Sorting documents by these labels
puts them in leaf order, so each document is adjacent to those with which it shares the longest
common prefix.

The first ``TRUNK_DIGITS`` digits form the bucket key. Within a bucket the depth is adaptive: a
document's region is the shallowest enclosing subtree with at most ``REGION_SIZE`` leaves. A bucket
larger than a region is reported as hot, since not all pairs of its members are generated. Members
are all paired with its hub: the member that appears in the most hot buckets, and is therefore
closest to their shared text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy
import pyarrow
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from millrace.llm.batches import concat_bytes
from millrace.llm.frames import Store

TRUNK_DIGITS = 5
BRANCH_DIGITS = 8
REGION_SIZE = 8
# A document in at least this many hot buckets consists largely of text shared with many others.
HOT_BUCKET_TREES = 3


def required_tree_count(similarity: float, max_miss_prob: float) -> int:
    """Return the fewest trees that miss a pair this similar with at most the given probability.

    A pair that shares a non-hot bucket is a candidate, and one that shares ``HOT_BUCKET_TREES``
    hot buckets is reported among their members. Regardless of the other documents, a pair can
    therefore be missed only if it shares fewer buckets than that.
    """
    hit_prob = similarity**TRUNK_DIGITS

    def compute_miss_prob(num_trees: int) -> float:
        binomials = ((math.comb(num_trees, k), k) for k in range(HOT_BUCKET_TREES))
        return sum(
            coeff * hit_prob**k * (1 - hit_prob) ** (num_trees - k)
            for coeff, k in binomials
        )

    return next(
        n for n in count(HOT_BUCKET_TREES) if compute_miss_prob(n) <= max_miss_prob
    )


def search(
    signatures: DataFrame, num_trees: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``a``, ``b``) and hot bucket members (``id``, ``trunk``).

    ``signatures`` must have ``id`` and ``signature`` columns. The range partitioning key includes
    the id, so even a single bucket can be spread across many tasks.
    """
    start = col("tree") * TRUNK_DIGITS + 1
    wrapped_signature = concat("signature", substring("signature", 1, BRANCH_DIGITS))
    tree_index = explode(sequence(lit(0), lit(num_trees - 1)))
    leaves = signatures.withColumn("tree", tree_index).select(
        xxhash64("tree", substring("signature", start, TRUNK_DIGITS)).alias("trunk"),
        substring(wrapped_signature, start + TRUNK_DIGITS, BRANCH_DIGITS).alias(
            "branch"
        ),
        "id",
    )
    sorted_df = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )
    matches = store(
        sorted_df.mapInArrow(_emit_candidate_pairs, "a bigint, b bigint, trunk bigint")
    )

    hot_buckets_by_id = matches.filter(isnull("b")).groupBy(col("a").alias("id"))
    hot_docs = store(
        hot_buckets_by_id.agg(collect_set("trunk").alias("trunks"))
        .filter(size("trunks") >= HOT_BUCKET_TREES)
        .select("id", size("trunks").alias("trees"), explode("trunks").alias("trunk"))
    )
    hubs = store(
        hot_docs.groupBy("trunk").agg(F.max(struct("trees", "id"))["id"].alias("hub"))
    )
    hub_pairs = hot_docs.join(hubs, "trunk").select(
        least("id", "hub"), greatest("id", "hub")
    )
    pairs = matches.select("a", "b").union(hub_pairs).filter(col("a") < col("b"))
    return pairs.distinct(), hot_docs.drop("trees")


def _emit_candidate_pairs(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    """Yield candidate pairs, plus a row with a null ``b`` for each member of a hot bucket."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        bucket_keys = batch["trunk"].to_numpy()
        branches = concat_bytes(batch["branch"])[0].reshape(-1, BRANCH_DIGITS)
        left, right, is_hot = find_neighbours(bucket_keys, branches)
        a, b = numpy.sort([ids[left], ids[right]], axis=0)
        yield pyarrow.record_batch(
            {"a": a, "b": b, "trunk": pyarrow.nulls(len(a), "int64")}
        )
        null_ids = pyarrow.nulls(is_hot.sum(), "int64")
        yield pyarrow.record_batch(
            {"a": ids[is_hot], "b": null_ids, "trunk": bucket_keys[is_hot]}
        )


def find_neighbours(
    bucket_keys: numpy.ndarray, branches: numpy.ndarray
) -> tuple[numpy.ndarray, numpy.ndarray, numpy.ndarray]:
    """Return left and right candidate indices and a hot bucket mask for a batch of sorted leaves.

    Candidates are leaves in the same region, and adjacent leaves in the same bucket. The first
    and last buckets may continue in another batch, so they are treated as hot.
    """
    equal = numpy.column_stack(
        [bucket_keys[1:] == bucket_keys[:-1], branches[1:] == branches[:-1]]
    )
    depth_with_next = numpy.logical_and.accumulate(equal, axis=1).sum(
        1, dtype=numpy.int8
    )
    # The deepest level at which a leaf still shares its subtree with REGION_SIZE others.
    padded = numpy.pad(depth_with_next, REGION_SIZE)
    window_depths = sliding_window_view(padded, REGION_SIZE).min(1)
    hot_depth = sliding_window_view(window_depths, REGION_SIZE + 1).max(1)

    left_indices = [numpy.flatnonzero(depth_with_next)]
    common_depth = depth_with_next
    for distance in range(2, REGION_SIZE):
        common_depth = numpy.minimum(common_depth[:-1], common_depth[1:])
        left_indices.append(numpy.flatnonzero(common_depth > hot_depth[:-distance]))
    right_indices = [
        indices + distance for distance, indices in enumerate(left_indices, 1)
    ]
    is_hot = (
        (hot_depth > 0)
        | (bucket_keys == bucket_keys[0])
        | (bucket_keys == bucket_keys[-1])
    )
    return numpy.concatenate(left_indices), numpy.concatenate(right_indices), is_hot
