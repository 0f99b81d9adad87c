"""Check the options and rows passed to the Kafka and Cassandra connectors using a fake connector."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from millrace.sources.kafka import KafkaBroker
from millrace.sources.topics import RECORD_SCHEMA
from millrace.storage.folders import read_folder
from millrace.storage.keyed import CassandraTable
from millrace.streaming import sinks
from tests.support.rows import make_df, values
from tests.support.streams import Feed, await_termination

# Placeholder address; the tests never connect to it.
SERVERS = "broker.invalid:9092"


@pytest.fixture(scope="module")
def connector(session):
    """Register a fake data source that echoes its options as one record and captures writes.

    The classes are defined locally so that Spark pickles them by value for the workers.
    """

    def echo_options(options):
        timestamp = datetime(2024, 3, 1, tzinfo=UTC)
        return iter([(None, json.dumps(options).encode(), "tips", 3, 7, timestamp, 0)])

    class FakeReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return echo_options(self.options)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter([]) if start["read"] else echo_options(self.options), {
                "read": 1
            }

        def readBetweenOffsets(self, start, end):
            return echo_options(self.options)

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            if records := [row.asDict() for row in rows]:
                payload = json.dumps(
                    [self.options, records], default=lambda raw: raw.decode()
                )
                Path(self.options["notes"]).write_text(payload)
            return WriterCommitMessage()

    class FakeDataSource(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeReader(dict(self.options))

        def simpleStreamReader(self, schema):
            return FakeStreamReader(dict(self.options))

        def writer(self, schema, overwrite):
            return FakeWriter({**self.options, "overwrite": overwrite})

    session.dataSource.register(FakeDataSource)
    return FakeDataSource.name()


def test_bounded_read_passes_offsets_for_every_partition(spark, connector):
    topic = KafkaBroker(spark, SERVERS, connector=connector).topic("tips", partitions=2)
    records_df = topic.read(end='{"tips": {"0": 10}}')
    assert records_df.dtypes == make_df(spark, RECORD_SCHEMA, []).dtypes
    assert [json.loads(value) for value in values(records_df, "msg_value")] == [
        {
            "kafka.bootstrap.servers": SERVERS,
            "subscribe": "tips",
            "startingoffsets": "earliest",
            "endingoffsets": '{"tips": {"0": 10, "1": -1}}',
        }
    ]


def test_stream_passes_starting_offsets_and_rate_limit(spark, connector, out, settings):
    topic = KafkaBroker(spark, SERVERS, connector=connector).topic("tips")
    await_termination(
        sinks.to_parquet(topic.stream("latest", records_per_batch=5), out, settings)
    )
    [options] = map(json.loads, values(read_folder(spark, out), "msg_value"))
    assert (options["startingoffsets"], options["maxoffsetspertrigger"]) == (
        "latest",
        "5",
    )


def test_kafka_sink_writes_topic_key_and_value(spark, connector, tmp_path, settings):
    capture_path = tmp_path / "notes"
    broker = KafkaBroker(spark, SERVERS, {"notes": str(capture_path)}, connector)
    feed = Feed(spark, tmp_path / "in", "value string, other int").add([("hello", 1)])
    await_termination(sinks.to_topic(feed.stream(), broker, settings, "news"))
    options, messages = json.loads(capture_path.read_text())
    assert options["kafka.bootstrap.servers"] == SERVERS
    assert messages == [{"topic": "news", "key": None, "value": "hello"}]


def test_cassandra_table_passes_keyspace_and_upserts_in_append_mode(
    spark, connector, tmp_path
):
    capture_path = tmp_path / "notes"
    table = CassandraTable(
        spark, "zoo", "animals", {"notes": str(capture_path)}, connector
    )
    expected_options = {
        "keyspace": "zoo",
        "table": "animals",
        "notes": str(capture_path),
    }
    assert [json.loads(value) for value in values(table.read(), "value")] == [
        expected_options
    ]
    table.upsert(make_df(spark, "offset bigint", [[11]]))
    assert json.loads(capture_path.read_text()) == [
        expected_options | {"overwrite": False},
        [{"offset": 11}],
    ]
    with pytest.raises(ValueError, match="has no columns"):
        table.declare(StructType().add("colour", "string"))
