"""Read and write Kafka topics. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from millrace.sources import offsets
from millrace.sources.offsets import EARLIEST, EARLIEST_OFFSET, LATEST, Position


@dataclass(frozen=True)
class KafkaBroker:
    """A Kafka cluster. ``options`` holds connector options, such as security or ``minPartitions``."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def topic(self, name: str, partitions: int | None = None) -> KafkaTopic:
        """Return a handle to the named topic."""
        return KafkaTopic(self.spark, name, self._connection(), partitions)

    def send(self, messages_df: DataFrame, tag: str) -> None:
        """Publish at least once. The connector is not transactional, so retries send duplicates."""
        messages_df.write.save(mode="append", **self._connection())

    def _connection(self) -> dict[str, str]:
        return {
            "format": self.connector,
            "kafka.bootstrap.servers": self.servers,
            **self.options,
        }


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a :class:`KafkaBroker`.

    The connector requires explicit offsets to cover every partition. Set ``partitions`` to the
    topic's partition count to specify offsets for only a subset.
    """

    spark: SparkSession
    name: str
    connection: Mapping[str, str]
    partitions: int | None = None

    def read(self, start: str = EARLIEST, end: str = LATEST) -> DataFrame:
        """Read the records from ``start`` (inclusive) to ``end`` (exclusive)."""
        start_pos, end_pos = offsets.parse_range(start, end, self.name)
        bounds = {
            "startingOffsets": self._written(start_pos),
            "endingOffsets": self._written(end_pos),
        }
        return _as_records(
            self.spark.read.load(subscribe=self.name, **bounds, **self.connection)
        )

    def stream(
        self,
        start: str = EARLIEST,
        records_per_batch: int | None = None,
        checkpoint: str | None = None,
    ) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints the initial offsets itself."""
        options = {
            "startingOffsets": self._written(offsets.parse_start(start, self.name))
        }
        if records_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(records_per_batch)
        raw_df = self.spark.readStream.load(
            subscribe=self.name, **options, **self.connection
        )
        return _as_records(raw_df)

    def _written(self, position: Position) -> str:
        if not position.offsets:
            return EARLIEST if position.others == EARLIEST_OFFSET else LATEST
        partition_ids = {*position.offsets, *range(self.partitions or 0)}
        return offsets.offsets_json(
            self.name, {partition: position[partition] for partition in partition_ids}
        )


def _as_records(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("sent_at"),
        col("timestampType").alias("timestamp_type"),
        current_timestamp().alias("received_at"),
    )
