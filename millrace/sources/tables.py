"""Source tables and their schemas. Each is stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import read_parquet_stream
from millrace.sources.topics import RECORD_SCHEMA, FolderTopic


@dataclass(frozen=True)
class Table:
    """A source table. For a recorded stream, ``arrival`` names the arrival timestamp column."""

    name: str
    schema: str
    arrival: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the path to the table's Parquet file or folder."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that delivers all rows in the first micro-batch."""
        return self.watch(spark, self.path(data_dir))

    def watch(self, spark: SparkSession, path: str) -> DataFrame:
        """Stream existing and new files at ``path`` using this table's schema."""
        return read_parquet_stream(spark, path, self.schema)


@dataclass(frozen=True, kw_only=True)
class TopicTable(Table):
    """A source table of records captured from a topic."""

    topic_name: str
    schema: str = RECORD_SCHEMA
    arrival: str = "received_at"

    def topic(self, spark: SparkSession, data_dir: str) -> FolderTopic:
        """Return the table as a topic that can be read by offset range."""
        return FolderTopic(spark, self.topic_name, self.path(data_dir))


TIP_LOG = TopicTable("tip_log", topic_name="tips")
TIP_LOG_COMMITS = Table(
    "tip_log_commits",
    "consumer_group string, partition_no bigint, next_offset bigint, committed_at timestamp",
)
USERS = Table(
    "users_many",
    "user_id bigint, gender string, home_town string, signed_up_at timestamp",
)
RATE_TICKS = Table(
    "rate_ticks", "tick_value bigint, tick_time timestamp", arrival="tick_time"
)
ORDER_FEED = Table(
    "order_feed",
    "order_id string, order_status string, order_purchase_timestamp string, "
    "order_receive_time timestamp",
    arrival="order_receive_time",
)
ORDER_ITEM_LOG = TopicTable("order_item_log", topic_name="order_items")
ORDER_ITEMS = Table(
    "order_items",
    "order_id string, order_item_id string, product_id string, seller_id string, "
    "shipping_limit_date timestamp, price decimal(12,2), freight_value decimal(12,2)",
)
INVOICE_CSV = Table(
    "invoice_csv",
    "file_name string, line_no bigint, line_text string, dropped_at timestamp",
    arrival="dropped_at",
)
INVOICE_ARCHIVE = Table(
    "invoice_archive",
    "invoice_no string, stock_code string, description string, quantity string, "
    "invoice_date string, unit_price string, customer_id string, country string, p_date string",
)
ANIMALS = Table("animals", "animal_id bigint, animal_name string, animal_size string")
ANIMAL_WRITES = Table(
    "animal_writes",
    "write_id bigint, animal_id bigint, op string, named_columns array<string>, "
    "animal_name string, animal_size string, written_at timestamp, received_at timestamp",
    arrival="received_at",
)
ANIMAL_CELLS = Table(
    "animal_cells",
    "mutation_id bigint, row_key string, op string, cell_family string, cell_value string, "
    "cell_time timestamp",
)
