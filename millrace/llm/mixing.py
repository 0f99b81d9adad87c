"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source, and each source gets a weighted share of the budget. That share
divided by the source's size is its sampling rate. Texts are never shuffled unless there are too
many sources to broadcast one row for each.

Independent draws average out over a large source, but one with few documents, or a few very long
ones, can miss its target by half. Each source's sample is therefore checked using sizes alone, and
redrawn with a different hash seed if it misses (rejective sampling; Fuller, "Some design properties
of a rejective sampling procedure", 2009).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    min_by,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from millrace.llm.batches import concat_bytes, text_bytes, map_text_batches
from millrace.llm.frames import join_by_key, persist_result
from millrace.operators.ordering import with_position
from millrace.session import splitting_skewed_joins
from millrace.storage.folders import save
from millrace.storage.workspace import scratch_workspace

# Weights keyed by source name, or a sequence assigned to the sources round-robin.
Weights = Mapping[str | None, float] | Sequence[float]

MAX_REPEATS = 3
ATTEMPTS = 64
# A sample is accepted if its size is within this relative error of the source's target.
TOLERANCE = 0.01


def with_word_count(
    documents: DataFrame, name: str, text_column: str = "text"
) -> DataFrame:
    """Add a column counting the words separated by ASCII whitespace; null text counts as 0."""
    return map_text_batches(
        documents, text_bytes(text_column), _word_counts, f"`{name}` bigint"
    )


def _word_counts(texts: pyarrow.Array) -> list[numpy.ndarray]:
    content, offsets = concat_bytes(texts)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    is_boundary = numpy.append(True, is_space)
    is_boundary[offsets] = True
    word_starts = numpy.flatnonzero(is_boundary[:-1] & ~is_space)
    return [numpy.diff(numpy.searchsorted(word_starts, offsets))]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    attempts: int = ATTEMPTS,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str = "size",
) -> DataFrame:
    """Add per-row ``copies`` and per-source ``source_size``, ``target``, ``rate`` and ``attempt``.

    ``size_column`` holds word or token counts, and the sources share ``budget`` times its total.
    A sequence of weights is assigned round-robin to the sources in code point order; a source
    missing from a mapping has weight 0. Each target is capped at ``max_repeats`` times the source
    size, and the excess is redistributed by weight. A row gets ``floor(rate)`` copies, plus one
    with probability equal to the fractional part. Sampling is hash-based, so it is deterministic
    across reruns and retries.

    Out of ``attempts`` samples, each source uses the first within ``TOLERANCE`` of its target,
    falling back to the closest. This biases the probability for a row that makes up a large part
    of its source; with one attempt, every probability is exactly the fractional part.

    Null is treated as a separate source and sorts last. A null size counts as 0, and a source of
    size 0 gets no copies. Duplicate rows all count and get the same draw. The new columns replace
    any with the same name, and empty input produces empty output.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= value < math.inf for value in [*values, budget, max_repeats]
    ):
        raise ValueError(
            "weights, budget and max_repeats must be given, finite and not negative"
        )
    if attempts < 1:
        raise ValueError("a source takes at least one of its attempts")
    spark = documents.sparkSession
    row_hash = xxhash64(lit(seed), id_column, source_column, size_column)
    rows = documents.select(source_column, coalesce(size_column, lit(0)), row_hash)
    with scratch_workspace(spark) as scratch, splitting_skewed_joins(spark):
        rows = save(rows.toDF("key", "size", "lot"), f"{scratch}/rows")
        sources = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
        weighted = _with_weight(
            save(sources, f"{scratch}/sizes"), weights, f"{scratch}/order"
        )
        rates = _compute_sampling_rates(
            save(weighted, f"{scratch}/weights"), budget, max_repeats
        )
        rates = persist_result(_with_best_attempt(rates, rows, attempts))
    return join_by_key(documents, col(source_column), rates).withColumn(
        "copies", _copies(row_hash)
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = MAX_REPEATS,
    seed: int = 0,
    attempts: int = ATTEMPTS,
    id_column: str = "doc_id",
    source_column: str = "source",
    size_column: str | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Return each row unchanged, repeated by the copy count from :func:`plan_mix`.

    If ``size_column`` is not set, the word count of ``text_column`` is used as the size.
    """
    packed = documents.select(
        struct("*"), id_column, source_column, size_column or text_column
    )
    packed = packed.toDF("row", "doc_id", "source", "size")
    if size_column is None:
        packed = with_word_count(packed, "size", text_column="size")
    plan = plan_mix(packed, weights, budget, max_repeats, seed, attempts)
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan.select("row", exploded_copies).select("row.*")


def _copies(row_hash: Column) -> Column:
    """Stochastically round ``rate`` to a copy count, seeded by the row hash and ``attempt``."""
    draw = shiftrightunsigned(xxhash64(row_hash, "attempt"), 11) / 2.0**53
    return floor("rate") + (draw < col("rate") - floor("rate")).cast("bigint")


def _with_best_attempt(rates: DataFrame, rows: DataFrame, attempts: int) -> DataFrame:
    """Pick each source's attempt in one pass. Each task emits one sum per source and attempt."""
    attempt_index = explode(sequence(lit(0), lit(attempts - 1)))
    trials = join_by_key(rows, col("key"), rates).withColumn("attempt", attempt_index)
    sampled_size = F.sum(_copies(col("lot")) * col("size")).alias("taken")
    totals = trials.groupBy(*rates.columns, "attempt").agg(sampled_size)
    error = greatest(F.abs(col("taken") - col("target")), col("target") * TOLERANCE)
    best_attempt = min_by("attempt", struct(error, "attempt")).alias("attempt")
    return totals.groupBy(*rates.columns).agg(best_attempt)


def _with_weight(sources: DataFrame, weights: Weights, scratch: str) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        names = lit(list(by_name)).cast("array<string>")
        lookup = try_element_at(
            map_from_arrays(names, lit(list(by_name.values()))), "key"
        )
        weight = when(isnull("key"), float(weights.get(None, 0))).otherwise(lookup)
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    numbered = with_position(sources, [asc_nulls_last("key")], "position", scratch)
    weight_index = (col("position") - 1) % len(weights)
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _compute_sampling_rates(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Compute each source's target size and sampling rate by water-filling.

    The size per unit weight is raised until the uncapped sources use the remaining budget. Each
    iteration caps at least one more source and collects three scalars to the driver.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_repeats)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level >= cap
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(
                col("source_size") * float(budget) - when(is_capped, cap).otherwise(0)
            ),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        level = max(level, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped
    target = least(weight * level, cap)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "key", "source_size", target.alias("target"), rate.alias("rate")
    )
