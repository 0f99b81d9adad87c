"""Connected components and PageRank for bipartite graphs.

``edges`` holds distinct pairs of non-null ``left`` and ``right`` ids. Both algorithms are iterative
and write intermediate tables to ``scratch_dir``, which must be accessible to all executors. Results
read from it lazily, so save them before deleting it. Materializing both sides of a join also lets
adaptive query execution split a hub's skewed partition, which it cannot do above an aggregation.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.session import SHUFFLE_PARTITIONS, cached, partitions_for, scoped_settings
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import save

_CHECKPOINT_INTERVAL = 5


def bipartite_components(edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return ``is_left``, ``node``, ``group_id`` (component's min right id) and ``group_size``."""
    edges = save(edges, f"{scratch_dir}/links")
    # A left node only connects its right neighbours, so replace it with the smallest of them.
    anchors = save(
        edges.groupBy("left").agg(F.min("right").alias("anchor")),
        f"{scratch_dir}/anchors",
    )
    anchor_edges = edges.join(anchors, "left").select(
        col("anchor").alias("a"), col("right").alias("b")
    )
    nodes = anchors.select(
        lit(True).alias("is_left"), col("left").alias("node"), "anchor"
    )
    nodes = nodes.union(
        edges.select(lit(False), "right", col("right").alias("a")).distinct()
    )

    roots = _contract_edges(anchor_edges, scratch_dir)
    members = save(
        nodes if roots is None else _remap_ids(nodes, "anchor", roots),
        f"{scratch_dir}/nodes",
    )
    components = members.groupBy("anchor").agg(
        F.min(when(~col("is_left"), col("node"))).alias("group_id"),
        F.count("*").alias("group_size"),
    )
    return members.join(save(components, f"{scratch_dir}/groups"), "anchor").drop(
        "anchor"
    )


def _contract_edges(edges: DataFrame, scratch_dir: str) -> DataFrame | None:
    """Map every endpoint ``a`` and ``b``, as ``source``, to one ``target`` per component.

    Each step maps every node to the node with the lowest hash among itself and its neighbours,
    then drops self-loops. Reseeding the hash at each step shrinks any graph, including long
    chains, by a constant factor on average, so the number of steps is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for step in count():
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = edges.filter(col("a") != col("b")).select(*endpoints).distinct()
        edges = save(edges, f"{scratch_dir}/edges-{step}")
        if edges.isEmpty():
            break
        hashed_endpoints = [
            struct(xxhash64(lit(step), endpoint), col(endpoint).alias("id"))
            for endpoint in "ab"
        ]
        mapping = (
            edges.select(
                explode(array("a", "b")).alias("source"),
                least(*hashed_endpoints).alias("to"),
            )
            .groupBy("source")
            .agg(F.min("to")["id"].alias("target"))
        )
        mappings.append(save(mapping, f"{scratch_dir}/moves-{step}"))
        edges = _remap_ids(_remap_ids(edges, "a", mappings[-1]), "b", mappings[-1])

    roots = None
    for mapping in reversed(mappings):
        roots = mapping if roots is None else _remap_ids(mapping, "target", roots)
    return roots


def _remap_ids(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their targets, leaving unmapped ids unchanged."""
    lookup = mapping.select(col("source").alias(column), col("target").alias("_target"))
    remapped_df = df.join(lookup, column, "left").withColumn(
        column, coalesce("_target", column)
    )
    return remapped_df.select(*df.columns)


def rank_right_nodes(
    edges: DataFrame, scratch_dir: str, iterations: int, damping: float
) -> DataFrame:
    """Return each right ``node``, its ``degree`` and undirected PageRank ``score`` (initially 1).

    Each side's scores depend only on the other side's previous scores, so each iteration computes
    only the side needed for the final result. Edges are partitioned once; only scores are shuffled.
    """
    spark = edges.sparkSession
    edges = save(edges, f"{scratch_dir}/links")
    num_partitions = partitions_for(
        spark, FileSystem(spark).size(f"{scratch_dir}/links")
    )
    edges_per_slice = max(1000, math.ceil(edges.count() / (16 * num_partitions)))

    with ExitStack() as stack:
        stack.enter_context(
            scoped_settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)})
        )
        neighbours = {
            side: stack.enter_context(
                cached(_neighbour_slices(edges, side, other_side, edges_per_slice))
            )
            for side, other_side in (("left", "right"), ("right", "left"))
        }
        side = "left" if iterations % 2 else "right"
        scores = edges.groupBy(col(side).alias("node")).agg(
            F.count("*").alias("degree"), lit(1.0).alias("score")
        )
        for iteration in range(1, iterations + 1):
            scores = _propagate_scores(
                scores, neighbours[side], edges_per_slice, damping
            )
            side = "left" if side == "right" else "right"
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = save(scores, f"{scratch_dir}/scores-{iteration}")
    return scores


def _slice_count(edges_per_slice: int) -> Column:
    return ceil(col("degree") / edges_per_slice)


def _neighbour_slices(
    edges: DataFrame, side: str, other_side: str, edges_per_slice: int
) -> DataFrame:
    """Partition edges by ``node`` and ``slice``, salting hubs to about ``edges_per_slice`` per slice.

    The number of hubs is below the edge count divided by ``edges_per_slice``, bounding the broadcast.
    """
    directed_edges = edges.select(
        col(side).alias("node"), col(other_side).alias("neighbour")
    )
    degrees = directed_edges.groupBy("node").agg(F.count("*").alias("degree"))
    hubs = degrees.filter(col("degree") > edges_per_slice)
    hub_slice = pmod(xxhash64("neighbour"), _slice_count(edges_per_slice))
    return (
        directed_edges.join(broadcast(hubs), "node", "left")
        .select("node", coalesce(hub_slice, lit(0)).alias("slice"), "neighbour")
        .repartition("node", "slice")
        .sortWithinPartitions("node", "slice")
    )


def _propagate_scores(
    scores: DataFrame, neighbours: DataFrame, edges_per_slice: int, damping: float
) -> DataFrame:
    contributions = scores.select(
        "node",
        explode(sequence(lit(0), _slice_count(edges_per_slice) - 1)).alias("slice"),
        (col("score") / col("degree")).alias("share"),
    )
    by_target = neighbours.join(contributions, ["node", "slice"]).groupBy(
        col("neighbour").alias("node")
    )
    score = (1 - damping) + damping * F.sum("share")
    return by_target.agg(F.count("*").alias("degree"), score.alias("score"))
