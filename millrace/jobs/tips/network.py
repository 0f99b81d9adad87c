"""Analyze the bipartite graph of users and the businesses they write tips about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from millrace.jobs.tips.records import select_tips
from millrace.operators.graph import bipartite_components, rank_right_nodes
from millrace.session import splitting_skewed_joins
from millrace.storage.folders import save
from millrace.storage.workspace import scratch_workspace

RANK_ITERATIONS = 10
DAMPING = 0.85


def write_connected_components(records: DataFrame, folder: str) -> DataFrame:
    """Write each node's connected component, identified by the component's smallest business ID."""
    spark = records.sparkSession
    with scratch_workspace(spark) as scratch, splitting_skewed_joins(spark):
        components = bipartite_components(_links(records), scratch).select(
            when(col("is_left"), "user").otherwise("business").alias("node_kind"),
            col("node").alias("node_id"),
            "group_id",
            "group_size",
        )
        return save(components, folder)


def write_business_ranks(
    records: DataFrame, folder: str, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Write the distinct user count and PageRank of each business in the graph."""
    with scratch_workspace(records.sparkSession) as scratch:
        ranks = rank_right_nodes(_links(records), scratch, iterations, DAMPING)
        column_mapping = {"node": "business_id", "degree": "user_count"}
        return save(ranks.withColumnsRenamed(column_mapping), folder)


def _links(records: DataFrame) -> DataFrame:
    return (
        select_tips(records, "user_id", "business_id")
        .dropna()
        .toDF("left", "right")
        .distinct()
    )
