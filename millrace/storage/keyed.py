"""Keyed tables with upsert semantics: writing an existing key updates its row."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.joins import semi_join, anti_join
from millrace.operators.ordering import latest_per_key
from millrace.storage.filesystem import FileSystem
from millrace.storage.folders import (
    force_evaluation,
    declare_schema,
    read_declared_schema,
    write_if_absent,
)


class UpsertTable(Protocol):
    """The interface that jobs use to read and write a keyed table."""

    def declare(self, schema: StructType) -> None:
        """Raise if the schema is incompatible with the table."""

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Upsert rows by key. Retries with the same tag are idempotent."""

    def read(self) -> DataFrame:
        """Return one row per key."""


class _Layer(NamedTuple):
    """A Parquet folder with the merged result of write versions ``first`` through ``last``."""

    first: int
    last: int
    tag: str

    @classmethod
    def parse(cls, name: str) -> _Layer:
        first, last, tag = name.removeprefix("layer=").split("_", 2)
        return cls(int(first), int(last), tag)

    @property
    def name(self) -> str:
        return f"layer={self.first:012d}_{self.last:012d}_{self.tag}"


class KeyedTable:
    """A single-writer, merge-on-read keyed table stored in a Parquet folder.

    An upsert writes only its own rows, as a new layer committed by an atomic rename. Its cost is
    independent of table size, and a failed upsert leaves the table unchanged. Reads merge the
    layers, which are compacted on disk once there are more than ``max_layers``.

    Without ``merge``, the latest write for a key wins and keys must be unique within an upsert.
    Otherwise ``merge`` provides one aggregate per non-key column, aliased to that column, to
    combine rows with the same key. Aggregates are reapplied to their own results, so they must be
    associative, like ``max`` or ``sum``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
        max_layers: int = 16,
        keep_superseded_seconds: float = 3600,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = list(keys)
        self._merge = list(merge)
        self._max_layers = max_layers
        self._keep_superseded_seconds = keep_superseded_seconds
        self._superseded_at: dict[str, float] = {}
        self._files = FileSystem(spark)

    def declare(self, schema: StructType) -> None:
        """Persist the table's schema, raising if it differs from the existing one."""
        declare_schema(self.spark, self.folder, schema)

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        return self._combine(self._live_layers())

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Upsert rows by key, unless the latest write had the same tag."""
        self._write(self._fold(rows) if self._merge else rows, tag, replace=False)
        layers = self._live_layers()
        if len(layers) > self._max_layers:
            self._merge_layers(self._newest_of_similar_size(layers))

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._write(rows, tag, replace=True)

    def consolidate(self) -> None:
        """Compact all layers into one, so that reads are a plain scan."""
        self._merge_layers(self._live_layers())

    def superseded(self) -> list[str]:
        """Return the paths of superseded layers, which new readers no longer need."""
        live_layers = self._live_layers()
        return [
            self._path(layer) for layer in self._layers() if layer not in live_layers
        ]

    def _write(self, rows: DataFrame, tag: str, replace: bool) -> None:
        self.declare(rows.schema)
        layers = self._live_layers()
        if tag and layers and layers[-1].tag == tag:
            force_evaluation(rows)
            return
        version = layers[-1].last + 1 if layers else 0
        self._publish(rows, _Layer(0 if replace else version, version, tag))

    def _merge_layers(self, layers: list[_Layer]) -> None:
        if len(layers) > 1:
            self._publish(
                self._combine(layers), layers[-1]._replace(first=layers[0].first)
            )

    def _publish(self, rows: DataFrame, layer: _Layer) -> None:
        # Sort by key so that Parquet statistics narrow a lookup to one page per file.
        write_if_absent(
            self._files, rows.sortWithinPartitions(*self.keys), self._path(layer)
        )
        # Retain superseded layers for a grace period, as readers may still be scanning them. Layers
        # from other runs are never deleted here; superseded() lists them for a retention job.
        now = time.monotonic()
        for path in filter(self._files.owns, self.superseded()):
            if (
                now - self._superseded_at.setdefault(path, now)
                >= self._keep_superseded_seconds
            ):
                self._files.discard(path)
                del self._superseded_at[path]

    def _path(self, layer: _Layer) -> str:
        return f"{self.folder}/{layer.name}"

    def _size(self, layer: _Layer) -> int:
        return self._files.size(self._path(layer))

    def _layers(self) -> list[_Layer]:
        return [_Layer.parse(name) for name in self._files.names(self.folder)]

    def _live_layers(self) -> list[_Layer]:
        """Return the layers not superseded by a wider version range, oldest first."""
        live_layers: list[_Layer] = []
        for layer in sorted(
            self._layers(), key=lambda layer: (layer.first, -layer.last)
        ):
            if not live_layers or layer.first > live_layers[-1].last:
                live_layers.append(layer)
        return live_layers

    def _newest_of_similar_size(self, layers: list[_Layer]) -> list[_Layer]:
        """Select the newest layers for size-tiered compaction.

        Selection stops at a much larger layer, so large layers are rarely rewritten.
        """
        sizes = [self._size(layer) for layer in layers]
        start = len(layers) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return layers[start:]

    def _combine(self, layers: list[_Layer]) -> DataFrame:
        schema = read_declared_schema(self.spark, self.folder)
        if len(layers) <= 1:
            rows = self._scan(layers, schema)
        elif 10 * sum(map(self._size, layers[1:])) > self._size(layers[0]):
            rows = self._fold(self._scan(layers, schema))
        else:
            # The delta is small, so aggregate only the base rows whose keys appear in it.
            base_df = self._scan(layers[:1], schema)
            delta_df = self._scan(layers[1:], schema)
            merged_df = self._fold(
                semi_join(base_df, delta_df, self.keys).unionByName(delta_df)
            )
            unchanged_df = anti_join(base_df, delta_df, self.keys)
            rows = unchanged_df.select(*merged_df.columns).unionByName(merged_df)
        return rows.select(*schema.names)

    def _scan(self, layers: list[_Layer], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(StructType(list(schema)).add("layer", "string"))
        return reader.option("basePath", self.folder).parquet(*map(self._path, layers))

    def _fold(self, rows: DataFrame) -> DataFrame:
        if self._merge:
            return rows.groupBy(*self.keys).agg(*self._merge)
        return latest_per_key(rows, self.keys, ["layer"])


@dataclass(frozen=True)
class FolderStore:
    """Keyed tables under one root folder, addressed by keyspace and table name."""

    spark: SparkSession
    root: str

    def table(
        self,
        keyspace: str,
        name: str,
        keys: Sequence[str],
        merge: Sequence[Column] = (),
    ) -> KeyedTable:
        """Return the named table in ``keyspace``. The table is created on first write."""
        return KeyedTable(self.spark, f"{self.root}/{keyspace}/{name}", keys, merge)


@dataclass(frozen=True)
class CassandraTable:
    """An existing Cassandra table. The connector must be on Spark's classpath.

    ``options``, such as a consistency level, are passed to the connector.
    """

    spark: SparkSession
    keyspace: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "org.apache.spark.sql.cassandra"

    def declare(self, schema: StructType) -> None:
        """Raise if the schema contains columns that are not in the table."""
        unknown_columns = sorted(set(schema.names) - set(self.read().columns))
        if unknown_columns:
            raise ValueError(
                f"{self.keyspace}.{self.name} has no columns {unknown_columns}"
            )

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Upsert rows by key. Cassandra writes are idempotent, so ``tag`` is ignored."""
        rows.write.save(mode="append", **self._address())

    def read(self) -> DataFrame:
        """Read the whole table. The connector pushes key filters down as lookups."""
        return self.spark.read.load(**self._address())

    def _address(self) -> dict[str, str]:
        table_options = {"keyspace": self.keyspace, "table": self.name}
        return {"format": self.connector, **table_options, **self.options}
