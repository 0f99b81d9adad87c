"""Strict numeric parsing, deterministic random scores and score bucketing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, when, xxhash64


def whole_number(text: Column, signed: bool = True) -> Column:
    """Parse one to nine ASCII digits as an int, without trimming or rounding."""
    sign = "-?" if signed else ""
    return when(text.rlike(rf"\A{sign}[0-9]{{1,9}}\z"), text.try_cast("int"))


def money(text: Column, signed: bool = True) -> Column:
    """Parse one to eight integer digits and up to two decimal places as a ``decimal(10,2)``."""
    sign = "-?" if signed else ""
    pattern = rf"\A{sign}[0-9]{{1,8}}(\.[0-9]{{1,2}})?\z"
    return when(text.rlike(pattern), text.try_cast("decimal(10,2)"))


def random_score(*key_cols: Column | str, seed: int = 0) -> Column:
    """Return a uniform pseudorandom score between 0 and 100, rounded to the nearest integer.

    The score is derived from a hash of the row's key columns, so it is deterministic across
    task and batch retries. Different seeds produce independent scores.
    """
    fraction = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / lit(2.0**53)
    return F.round(fraction * 100)


def bucketize(value: Column, upper_bounds: Mapping[str, float]) -> Column:
    """Return the label of the smallest upper bound >= ``value``, or null if ``value`` is null."""
    bounds = sorted(upper_bounds.items(), key=lambda entry: entry[1])
    return coalesce(*(when(value <= bound, label) for label, bound in bounds))
