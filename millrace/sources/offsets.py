"""Topic offsets in the format used by Spark's Kafka source."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

EARLIEST = "earliest"
LATEST = "latest"

# Sentinel values for a partition's earliest and latest offsets in Kafka's offset JSON.
EARLIEST_OFFSET = -2
LATEST_OFFSET = -1

_ENDS = {EARLIEST: EARLIEST_OFFSET, LATEST: LATEST_OFFSET}


@dataclass(frozen=True)
class Position:
    """Per-partition offsets. Unlisted partitions default to ``others`` (earliest or latest)."""

    others: int
    offsets: Mapping[int, int] = field(default_factory=dict)

    def __getitem__(self, partition: int) -> int:
        return self.offsets.get(partition, self.others)

    def uses(self, sentinel: int) -> bool:
        """Return whether any partition uses the given sentinel offset, explicitly or by default."""
        return sentinel == self.others or sentinel in self.offsets.values()


def offsets_json(topic: str, offsets: Mapping[int, int]) -> str:
    """Serialize per-partition offsets as JSON, such as ``{"topic": {"0": 10}}``."""
    return json.dumps({topic: dict(sorted(offsets.items()))})


def parse_start(spec: str, topic: str) -> Position:
    """Parse ``earliest``, ``latest`` or offset JSON. Unlisted partitions default to earliest."""
    return _parse(spec, topic, others=EARLIEST_OFFSET)


def parse_range(start: str, end: str, topic: str) -> tuple[Position, Position]:
    """Parse and validate the offset range of a batch read. Unlisted partitions are read in full."""
    start_pos = parse_start(start, topic)
    end_pos = _parse(end, topic, others=LATEST_OFFSET)
    if start_pos.uses(LATEST_OFFSET) or end_pos.uses(EARLIEST_OFFSET):
        raise ValueError(
            "a bounded read can neither start at latest nor end at earliest"
        )
    for partition, offset in start_pos.offsets.items():
        if 0 <= end_pos[partition] < offset:
            raise ValueError(
                f"partition {partition} would start at {offset}, after its end {end_pos[partition]}"
            )
    return start_pos, end_pos


def resolve_start(
    start: Position, get_end_offsets: Callable[[], Mapping[int, int]]
) -> dict[int, int]:
    """Resolve ``start`` to explicit offsets, calling ``get_end_offsets`` only if needed."""
    end_offsets = get_end_offsets() if start.uses(LATEST_OFFSET) else {}
    latest = {
        partition: end
        for partition, end in end_offsets.items()
        if start[partition] == LATEST_OFFSET
    }
    return latest | {
        partition: offset for partition, offset in start.offsets.items() if offset >= 0
    }


def at_or_after(start: Position) -> Column:
    """Build a predicate for records at or after their partition's explicit start offset, if any."""
    return _compare_offsets(start, ">=")


def before(end: Position) -> Column:
    """Build a predicate for records before their partition's explicit end offset, if any."""
    return _compare_offsets(end, "<")


def _compare_offsets(position: Position, operator: str) -> Column:
    """Compare each record's offset with its partition's bound. Unbounded partitions always match.

    The predicate is a balanced tree of simple comparisons, so Parquet can use it to skip row
    groups and it stays shallow for topics with many partitions.
    """

    def build_predicate(bounds: list[tuple[int, int]]) -> str:
        if len(bounds) == 1:
            [(partition, offset)] = bounds
            return f"(partition_no != {partition} OR msg_offset {operator} {offset})"
        middle = len(bounds) // 2
        pivot = bounds[middle][0]
        return (
            f"(partition_no < {pivot} AND {build_predicate(bounds[:middle])}"
            f" OR partition_no >= {pivot} AND {build_predicate(bounds[middle:])})"
        )

    explicit_bounds = sorted(
        bound for bound in position.offsets.items() if bound[1] >= 0
    )
    return expr(build_predicate(explicit_bounds)) if explicit_bounds else lit(True)


def _parse(spec: str, topic: str, others: int) -> Position:
    if spec in _ENDS:
        return Position(_ENDS[spec])
    try:
        offsets_by_topic = json.loads(spec)
    except json.JSONDecodeError as error:
        raise ValueError(
            f"offsets must be earliest, latest or JSON, not {spec!r}"
        ) from error
    if not isinstance(offsets_by_topic, dict) or not isinstance(
        offsets_by_topic.get(topic), dict
    ):
        raise ValueError(f"offsets {spec!r} list no partitions of topic {topic!r}")
    offsets = {}
    for partition, offset in offsets_by_topic[topic].items():
        if not re.fullmatch("[0-9]+", partition):
            raise ValueError(f"{partition!r} is not a partition number")
        if type(offset) is not int or not EARLIEST_OFFSET <= offset < 2**63:
            raise ValueError(f"{offset!r} is not an offset")
        offsets[int(partition)] = offset
    return Position(others, offsets)
