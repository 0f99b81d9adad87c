"""Label the ticks of a live or recorded counter stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

# The labels for multiples of ten and for all other values.
JUBILEE, NOT_YET = "jubilee", "not yet"


def label_even_ticks(ticks: DataFrame) -> DataFrame:
    """Filter to even ticks and add a ``my_value`` label that marks multiples of ten."""
    value = col("tick_value")
    label = when(value % 10 == 0, JUBILEE).otherwise(NOT_YET)
    return ticks.filter(value % 2 == 0).select(
        "tick_value", "tick_time", label.alias("my_value")
    )
