"""Exact similarity search in hot buckets, where comparing only neighbours can miss links.

Hot buckets are caused by text that many documents share. Most of the documents that are still
unlinked have too many unique shingles to match anything, and counting those takes linear time.
Only the remaining documents are compared, in tiles, against all their candidate matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from millrace.llm.components import min_reachable_nodes
from millrace.llm.frames import Store, broadcast_if_small
from millrace.llm.minhash import is_similar, count_overlaps, deserialize_shingle_sets
from millrace.llm.tiles import compare_in_tiles

# Maximum number of documents and of shingles on one side of a tile.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 1 << 20


def find_links_in_hot_buckets(
    hot_buckets_df: DataFrame,
    components_df: DataFrame,
    sets_df: DataFrame,
    threshold: Fraction,
    store: Store,
) -> DataFrame:
    """Return links ``a``, ``b`` connecting all similar components that share a hot bucket.

    ``hot_buckets_df`` has each member's ``id`` and ``trunk`` (its bucket key). ``sets_df`` has,
    for each ``id``, its ``shingles``, their count ``n_shingles`` and a unique ``row`` number.
    """
    members_df = _get_unresolved_members(hot_buckets_df, components_df, store)
    if not members_df.isEmpty():
        members_df = _filter_by_overlap_bound(members_df, sets_df, threshold, store)
    if members_df.isEmpty():
        return members_df.select("crowd", "component").toDF("a", "b")
    is_outside_largest = col("component") != col("crowd")
    probe_flags = explode(array_distinct(array(lit(False), is_outside_largest)))
    return compare_in_tiles(
        members_df.join(sets_df, "row").withColumn("is_probe", probe_flags),
        ["crowd"],
        greatest(
            lit(1 / BLOCK_ROWS), least(col("n_shingles") / BLOCK_SHINGLES, lit(1))
        ),
        lambda probes, candidates: _find_spanning_links(probes, candidates, threshold),
        "a bigint, b bigint",
        store,
    )


def _get_unresolved_members(
    hot_buckets_df: DataFrame, components_df: DataFrame, store: Store
) -> DataFrame:
    """Return the members of buckets that contain multiple components, keyed by ``crowd``.

    ``crowd`` is the ID of a bucket's largest component. Buckets that share it are grouped so
    they are searched once rather than once per tree.
    """
    members_df = hot_buckets_df.join(components_df, "id", "left").fillna(1, "size")
    members_df = store(members_df.withColumn("component", coalesce("component", "id")))
    buckets_df = members_df.groupBy("trunk").agg(
        F.max(struct("size", "component"))["component"].alias("crowd"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    unresolved_df = members_df.join(store(buckets_df.filter("mixed")), "trunk")
    return store(unresolved_df.select("crowd", "id", "component").distinct())


def _filter_by_overlap_bound(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Keep the members whose similarity upper bound meets ``threshold``.

    The bound assumes the smallest set in a member's ``crowd`` contains all its shared shingles.
    """
    member_sets_df = sets_df.join(
        broadcast_if_small(members_df.select("id")), "id", "semi"
    )
    owners_df = member_sets_df.select("row", "shingles").mapInArrow(
        _emit_shingle_owners, "shingle bigint, row bigint"
    )
    owners_df = owners_df.groupBy("shingle").agg(
        count("*").alias("runs"), F.max("row").alias("row")
    )
    unshared_df = (
        owners_df.filter("runs = 1").groupBy("row").agg(count("*").alias("unshared"))
    )
    size = col("n_shingles")
    max_overlap = col("n_shingles") - coalesce("unshared", lit(0))
    candidates_df = member_sets_df.drop("shingles").join(unshared_df, "row", "left")
    candidates_df = candidates_df.filter(
        is_similar(max_overlap, size + max_overlap, threshold)
    )

    members_df = store(members_df.join(candidates_df, "id"))
    min_sizes_df = store(members_df.groupBy("crowd").agg(F.min(size).alias("smallest")))
    can_match = is_similar(max_overlap, size + col("smallest"), threshold)
    members_df = members_df.join(min_sizes_df, "crowd").filter(can_match)
    return store(members_df.select("crowd", "row", "component"))


def _emit_shingle_owners(
    batches: Iterator[pyarrow.RecordBatch],
) -> Iterator[pyarrow.RecordBatch]:
    """Yield each block's distinct shingles with their row, or null if shared within the block."""
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            sets = deserialize_shingle_sets(block["shingles"])
            unique = numpy.unique(
                numpy.concatenate(sets), return_index=True, return_counts=True
            )
            shingles, first_indices, counts = unique
            row_ids = block["row"].to_numpy().repeat([*map(len, sets)])[first_indices]
            columns = [
                shingles.view(numpy.int64),
                pyarrow.array(row_ids, mask=counts > 1),
            ]
            yield pyarrow.record_batch(columns, ["shingle", "row"])


def _find_spanning_links(
    probes: pyarrow.Table, candidates: pyarrow.Table, threshold: Fraction
) -> pyarrow.Table:
    """Return a minimal set of links that connects the similar components in one tile."""
    combined = pyarrow.concat_tables([probes, candidates])
    n_probes = len(probes)
    sizes = combined["n_shingles"].to_numpy()
    labels, groups = numpy.unique(combined["component"].to_numpy(), return_inverse=True)
    overlaps = count_overlaps(
        deserialize_shingle_sets(combined["shingles"]), n_probes, groups
    )
    probe_idx, match_idx = is_similar(
        overlaps, sizes[:n_probes, None] + sizes[n_probes:], threshold
    ).nonzero()
    roots = labels[
        min_reachable_nodes(
            len(labels), groups[probe_idx], groups[n_probes + match_idx]
        )
    ]
    return pyarrow.table({"a": roots, "b": labels}).filter(roots != labels)
