"""Connected components of an edge list, with a bounded number of edges per task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode, min_by

from millrace.llm.batches import splitmix64
from millrace.llm.frames import Store

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, store: Store, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Compute the connected components of the edges ``a``, ``b`` in ``links``.

    Returns each node's ``id``, its ``component`` (the minimum ID in it) and that component's
    ``size``.

    Each task contracts its edges into stars. A node that belongs to stars from several tasks is
    assigned to one centre, and edges from that centre to the others feed the next iteration. The
    edge count always decreases, and because centres are chosen by hash, long chains contract as
    fast as other graphs. A high-degree node produces only one row per task.
    """
    levels = []
    while True:
        stars_df = links.select("a", "b").mapInArrow(
            lambda batches: map(
                _contract_to_stars, _coalesce_batches(batches, links_per_task)
            ),
            "id bigint, centre bigint, draw bigint",
        )
        aggs = min_by("centre", "draw").alias("root"), collect_set("centre").alias(
            "centres"
        )
        levels.append(store(stars_df.groupBy("id").agg(*aggs)))
        edges_df = levels[-1].select(
            col("root").alias("a"), explode("centres").alias("b")
        )
        edges_df = edges_df.filter(col("a") != col("b"))
        if not (edge_count := edges_df.count()):
            break
        links = edges_df.coalesce(math.ceil(edge_count / links_per_task))

    roots_df = levels.pop().select("id", "root")
    for level_df in reversed(levels):
        joined_df = level_df.join(roots_df.toDF("root", "further"), "root", "left")
        roots_df = store(
            joined_df.select("id", coalesce("further", "root").alias("root"))
        )
    labels_df = roots_df.groupBy("root").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return store(roots_df.join(store(labels_df), "root").drop("root"))


def with_component(
    df: DataFrame, id_col: str, components_df: DataFrame, output_col: str
) -> DataFrame:
    """Add each ID's component as ``output_col``. An ID with no edges is its own component."""
    joined_df = df.join(
        components_df.select("id", "component").toDF(id_col, output_col), id_col, "left"
    )
    return joined_df.withColumn(output_col, coalesce(output_col, id_col))


def min_reachable_nodes(
    node_count: int, a: numpy.ndarray, b: numpy.ndarray
) -> numpy.ndarray:
    """Return the minimum node reachable from each zero-indexed node via the edges ``a``, ``b``."""
    roots = numpy.arange(node_count)
    while len(a):
        numpy.minimum.at(roots, numpy.maximum(a, b), numpy.minimum(a, b))
        while not numpy.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        a, b = roots[a], roots[b]
        is_unmerged = a != b
        a, b = a[is_unmerged], b[is_unmerged]
    return roots


def _coalesce_batches(
    batches: Iterator[pyarrow.RecordBatch], target_rows: int
) -> Iterator[pyarrow.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pyarrow.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pyarrow.Table.from_batches(buffer)


def _contract_to_stars(links: pyarrow.Table) -> pyarrow.RecordBatch:
    endpoints = numpy.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    hashes, indices = numpy.unique(
        splitmix64(endpoints).view(numpy.int64), return_inverse=True
    )
    ids = numpy.empty_like(hashes)
    ids[indices] = endpoints
    centres = min_reachable_nodes(len(ids), *indices.reshape(2, -1))
    return pyarrow.record_batch(
        {"id": ids, "centre": ids[centres], "draw": hashes[centres]}
    )
