"""Compare each key's probe rows with all of its member rows, in tiles of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from millrace.llm.frames import Store, broadcast_if_small
from millrace.session import get_parallelism

_MAX_SUBDIVISION = 8


def compare_in_tiles(
    df: DataFrame,
    keys: Sequence[str],
    block_fraction: Column,
    compare: Callable[[pyarrow.Table, pyarrow.Table], pyarrow.Table],
    schema: str,
    store: Store,
) -> DataFrame:
    """Call ``compare(probes, members)`` per tile, covering each probe-member pair of a key once.

    The ``is_probe`` column identifies a row's side, and ``block_fraction`` is the fraction of a
    block that the row occupies. Both sides of a key are split into blocks, and each pair of blocks
    forms one tile. This distributes a hot key across many tasks without dropping any pairs.
    If there would be fewer tiles than tasks, blocks are subdivided by a factor of up to eight.
    """
    is_probe = col("is_probe")
    sizes = df.groupBy(*keys).agg(
        F.sum(when(is_probe, block_fraction)).alias("probe_blocks"),
        F.sum(when(~is_probe, block_fraction)).alias("member_blocks"),
    )
    sizes = store(sizes.dropna())
    [num_tiles] = sizes.agg(F.sum(ceil("probe_blocks") * ceil("member_blocks"))).first()
    subdivision = min(
        max(math.sqrt(get_parallelism(df.sparkSession) / (num_tiles or 1)), 1),
        _MAX_SUBDIVISION,
    )
    tiled_df = df.join(broadcast_if_small(sizes), list(keys))
    for side, is_on_side in (("probe", is_probe), ("member", ~is_probe)):
        num_blocks = ceil(col(f"{side}_blocks") * subdivision)
        assigned_block = array(pmod(xxhash64("id"), num_blocks))
        all_blocks = sequence(lit(0), num_blocks - 1)
        tiled_df = tiled_df.withColumn(
            f"{side}_block",
            explode(when(is_on_side, assigned_block).otherwise(all_blocks)),
        )

    def compare_tile(tile: pyarrow.Table) -> pyarrow.Table:
        probe_mask = tile["is_probe"]
        return compare(
            tile.filter(probe_mask), tile.filter(pyarrow.compute.invert(probe_mask))
        )

    return tiled_df.groupBy(*keys, "probe_block", "member_block").applyInArrow(
        compare_tile, schema
    )
