"""Changelogs of wide-column tables, in which each mutation puts or deletes a cell.

A mutation has ``row_key``, ``op`` (``put`` or ``delete``), ``cell_family``, ``cell_value``, and
the ordering columns ``cell_time`` and ``mutation_id``. A delete with a null family removes all
cells in its row. Invalid mutations are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct, when

from millrace.operators.ordering import with_successor


def get_current_rows(mutations: DataFrame, families: Sequence[str]) -> DataFrame:
    """Return rows with at least one live cell, one column per family, in a single aggregation."""

    def get_latest_value(family: str) -> Column:
        affects_family = col("cell_family").isNull() | (col("cell_family") == family)
        return max_by("cell_value", when(affects_family, col("version"))).alias(family)

    latest_df = (
        _effective_mutations(mutations, families)
        .groupBy("row_key")
        .agg(*map(get_latest_value, families))
    )
    return latest_df.dropna(how="all", subset=list(families))


def cell_versions(mutations: DataFrame, families: Sequence[str]) -> DataFrame:
    """Return each cell's value history, with ``valid_from`` and ``valid_to`` (null if current)."""
    family = col("cell_family")
    affected_families = when(family.isNull(), lit(list(families))).otherwise(
        array(family)
    )
    cell_mutations = _effective_mutations(mutations, families).distinct()
    cell_mutations = cell_mutations.withColumn(
        "cell_family", explode(affected_families)
    )
    history_df = with_successor(
        cell_mutations, ["row_key", "cell_family"], "version", "ended_by"
    )
    return history_df.filter(col("cell_value").isNotNull()).select(
        "version.mutation_id",
        "row_key",
        "cell_family",
        "cell_value",
        col("version.cell_time").alias("valid_from"),
        col("ended_by.cell_time").alias("valid_to"),
    )


def rows_as_of(
    versions: DataFrame, timestamp: Column, families: Sequence[str]
) -> DataFrame:
    """Return the table snapshot at ``timestamp`` from the output of :func:`cell_versions`."""
    not_expired = col("valid_to").isNull() | (timestamp < col("valid_to"))
    active_versions = versions.filter((col("valid_from") <= timestamp) & not_expired)
    family_columns = [
        F.max(when(col("cell_family") == family, col("cell_value"))).alias(family)
        for family in families
    ]
    return active_versions.groupBy("row_key").agg(*family_columns)


def _effective_mutations(mutations: DataFrame, families: Sequence[str]) -> DataFrame:
    """Return valid mutations with their ``version``, representing deletes as null values."""
    family = col("cell_family")
    value = col("cell_value")
    is_put = (col("op") == "put") & family.isin(*families) & value.isNotNull()
    is_delete = (col("op") == "delete") & (family.isNull() | family.isin(*families))
    return mutations.filter(is_put | is_delete).select(
        "row_key",
        "cell_family",
        when(is_put, value).alias("cell_value"),
        struct("cell_time", "mutation_id").alias("version"),
    )
