"""Hot key detection and salting to spread skewed data across tasks."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    count_if,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    unix_seconds,
    when,
    xxhash64,
)

from millrace.session import cached, get_parallelism

# Maximum number of tasks that pre-reduce one hot key: enough for a third of all rows on a cluster
# with thousands of cores. It is fixed because it determines how checkpointed state is partitioned.
SALT_BUCKETS = 1024
# This many sketch counters keep the count error below 0.05% of all rows.
TRACKED_KEYS = 6000
# A key is hot once it reaches this fraction of all rows, or one task's share if that is smaller.
HOT_KEY_FRACTION = 0.01

# Spark's upper limit on the number of sketch counters.
_MAX_TRACKED_KEYS = 1_000_000
_SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this fits in one task, regardless of its share of the data.
_MIN_SAMPLED_ROWS = 100
# Counts per key and window below this threshold may be sampling noise.
_MIN_BURST_ROWS = 10
# A join load (input rows plus output pairs) that a single task handles easily.
_MIN_TASK_LOAD = 10_000
_UNBOUNDED_SECONDS = 2**60


def find_frequent_keys(
    df: DataFrame, key: str, min_fraction: float, tracked: int = TRACKED_KEYS
) -> DataFrame:
    """Return keys with roughly ``min_fraction`` of the rows or more, and their ``approx_rows``.

    Rows with a null key are ignored. Each task builds a frequent-items sketch with ``tracked``
    counters, and only the sketches are merged. Streaming state is a single sketch regardless of
    key cardinality. The result has at most about ``1 / min_fraction`` rows.
    """
    k = lit(math.ceil(1 / min_fraction) + 1)
    top_k = call_function(
        "approx_top_k", col(key), k, lit(min(tracked, _MAX_TRACKED_KEYS))
    )
    summary_df = df.dropna(subset=key).agg(
        count("*").alias("total"), top_k.alias("leaders")
    )
    return (
        summary_df.select("total", inline("leaders"))
        .filter(col("count") >= col("total") * min_fraction)
        .select(col("item").alias(key), col("count").alias("approx_rows"))
    )


def probe(history_df: DataFrame) -> DataFrame:
    """Sample a stream's historical data to detect hot keys before the stream starts.

    The sample only affects how a job distributes its work, never its results.
    """
    return history_df.sample(_SAMPLE_FRACTION, seed=0)


def find_hot_keys(sample_df: DataFrame, key: str) -> list:
    """Return the hot keys in a :func:`probe` sample: at most about 100, or one per task."""
    threshold = min(HOT_KEY_FRACTION, 1 / get_parallelism(sample_df.sparkSession))
    frequent_df = find_frequent_keys(
        sample_df, key, threshold, tracked=max(TRACKED_KEYS, math.ceil(10 / threshold))
    )
    hot_keys_df = frequent_df.filter(col("approx_rows") >= _MIN_SAMPLED_ROWS)
    return sorted(row[key] for row in hot_keys_df.collect())


def choose_salt_buckets(sample_df: DataFrame, *keys: Column | str) -> int:
    """Return :data:`SALT_BUCKETS` if the sample has a hot composite key (nulls count), else 1."""
    return (
        SALT_BUCKETS
        if find_hot_keys(sample_df.select(xxhash64(*keys).alias("key")), "key")
        else 1
    )


class Burst(NamedTuple):
    """A hot key salted into ``shares`` buckets during ``[start, end)``, in epoch seconds.

    The interval is unbounded by default.
    """

    key: str
    shares: int
    start: int = -_UNBOUNDED_SECONDS
    end: int = _UNBOUNDED_SECONDS


def find_bursts(
    left: DataFrame, right: DataFrame, window: timedelta
) -> tuple[list[Burst], list[Burst]]:
    """Detect bursts on each join side from :func:`probe` samples with key and time columns.

    Keys are already partitioned by time, so load is the input rows plus output pairs within one
    ``window``. Each burst gets tasks in proportion to its load, capped at the cluster's
    parallelism. The tasks form a grid with dimensions proportional to the two row counts, which
    minimizes row replication. There are at most four bursts per task.
    """
    parallelism = get_parallelism(left.sparkSession)
    window_seconds = math.ceil(window.total_seconds())
    combined_df = left.toDF("key", "time").withColumn("is_left", lit(True))
    combined_df = combined_df.union(right.withColumn("is_left", lit(False))).dropna()
    window_start = (
        floor(unix_seconds("time") / window_seconds) * window_seconds
    ).alias("start")
    left_count = col("lefts")
    right_count = col("rights")
    load = col("load")
    load_df = (
        combined_df.groupBy(col("key").cast("string").alias("key"), window_start)
        .agg(
            (count_if("is_left") / _SAMPLE_FRACTION).alias("lefts"),
            (count_if(~col("is_left")) / _SAMPLE_FRACTION).alias("rights"),
        )
        .withColumn(
            "is_sure", (left_count + right_count) * _SAMPLE_FRACTION >= _MIN_BURST_ROWS
        )
        .withColumn(
            "load",
            left_count
            + right_count
            + when(col("is_sure"), left_count * right_count).otherwise(0),
        )
    )
    with cached(load_df):
        high_load_df = load_df.filter(col("is_sure") & (load > _MIN_TASK_LOAD)).orderBy(
            load.desc()
        )
        if not (candidates := high_load_df.take(4 * parallelism)):
            return [], []
        task_load = max(
            _MIN_TASK_LOAD, load_df.agg(F.sum(load)).first()[0] / (4 * parallelism)
        )

    bursts_by_side: tuple[list[Burst], list[Burst]] = [], []
    for row in candidates:
        num_tasks = min(parallelism, math.ceil(row.load / task_load))
        left_buckets = max(
            1,
            min(
                num_tasks, round(math.sqrt(num_tasks * row.lefts / max(row.rights, 1)))
            ),
        )
        for bursts, num_buckets in zip(
            bursts_by_side, (left_buckets, num_tasks // left_buckets), strict=True
        ):
            if num_buckets > 1:
                bursts.append(
                    Burst(row.key, num_buckets, row.start, row.start + window_seconds)
                )
    return bursts_by_side


def assign_salt(
    df: DataFrame, key: str, event_time: Column, bursts: Sequence[Burst]
) -> Column:
    """Return the salt for each row in a burst, and 0 for all other rows.

    The salt hashes the row's content and input partition ID, so it spreads exact duplicates too
    and is reproducible on retry.
    """
    num_buckets = _salt_count(key, event_time, bursts, reach_seconds=0)
    salt = pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)
    return when(_is_hot(key, bursts), salt).otherwise(0)


def explode_salts(
    key: str, event_time: Column, bursts: Sequence[Burst], tolerance: timedelta
) -> Column:
    """Replicate a row to every salt bucket of the bursts within ``tolerance`` of its event time.

    When the other join side uses :func:`assign_salt`, each pair within the tolerance still
    matches exactly once.
    """
    num_buckets = _salt_count(
        key, event_time, bursts, math.ceil(tolerance.total_seconds())
    )
    return explode(
        sequence(lit(0), when(_is_hot(key, bursts), num_buckets - 1).otherwise(0))
    )


def _is_hot(key: str, bursts: Sequence[Burst]) -> Column:
    return col(key).cast("string").isin(sorted({burst.key for burst in bursts}))


def _salt_count(
    key: str, event_time: Column, bursts: Sequence[Burst], reach_seconds: int
) -> Column:
    bursts_by_key = defaultdict(list)
    for burst in bursts:
        bursts_by_key[burst.key].append(burst[1:])
    burst_map = from_json(
        lit(json.dumps(bursts_by_key)), "map<string, array<array<bigint>>>"
    )
    epoch_seconds = unix_seconds(event_time)

    def accumulate_max(acc: Column, burst: Column) -> Column:
        in_range = (epoch_seconds >= burst[1] - reach_seconds) & (
            epoch_seconds < burst[2] + reach_seconds
        )
        return greatest(acc, when(in_range, burst[0].cast("int")))

    return aggregate(
        try_element_at(burst_map, col(key).cast("string")), lit(1), accumulate_max
    )
