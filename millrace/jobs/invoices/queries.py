"""Invoice jobs that run on the recorded landing files and archive in a data directory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lpad, unix_micros, when

from millrace.functions.times import load_stamp
from millrace.jobs.invoices import archive, drops, intake, loading, records, resends
from millrace.jobs.invoices.baskets import frequent_sets
from millrace.jobs.invoices.recommendations import recommend
from millrace.jobs.invoices.revenue import REVENUE_KEYS, aggregate_daily_revenue
from millrace.jobs.invoices.segments import segment_customers
from millrace.session import CONCURRENT_WRITERS, scoped_settings, splitting_skewed_joins
from millrace.sources.files import read_lines_stream
from millrace.sources.tables import INVOICE_ARCHIVE, INVOICE_CSV
from millrace.storage.catalog import unique_table_name
from millrace.storage.folders import read_folder, save
from millrace.storage.keyed import KeyedTable
from millrace.storage.workspace import create_workspace, scratch_workspace
from millrace.streaming import sinks
from millrace.streaming.replay import Replay, StateGrowth
from millrace.streaming.settings import AS_SOON_AS_POSSIBLE
from millrace.streaming.supervisor import Supervisor

LOAD_TIME = "20240303010000"
FIRST_RUN = datetime(2024, 3, 1, tzinfo=UTC)
TRAINING_LOADS_BEFORE = "20240201000000"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def batch_load(
    spark: SparkSession, data_dir: str, load_time: str = LOAD_TIME
) -> DataFrame:
    """Append all landing files as a single load and return the updated archive."""
    target = _copy_archive(spark, data_dir)
    with _stage_all_lines(spark, data_dir) as source:
        loading.load_all(spark, source, target, load_time)
    return loading.read_archive(spark, target)


def merge_new_rows(
    spark: SparkSession, data_dir: str, load_time: str = LOAD_TIME
) -> DataFrame:
    """Merge the landing files into the archive and return only the newly inserted lines."""
    target = _copy_archive(spark, data_dir)
    with _stage_all_lines(spark, data_dir) as source:
        return loading.load_new_rows(spark, source, target, load_time)


def stream_run_folder(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN,
    load_time: str = LOAD_TIME,
) -> DataFrame:
    """Run two loads that share a checkpoint: one at ``first_run`` and one for later files."""
    replay = Replay(spark, data_dir, INVOICE_CSV)
    run_index = when(col("dropped_at") < first_run, 0).otherwise(1)
    load_times = {"0": load_stamp(first_run), "1": load_time}
    with drops.stage_recorded_lines(
        INVOICE_CSV.read(spark, data_dir), run_index
    ) as inbox:
        lines = records.stream_landing_files(spark, inbox.folder)
        for label in inbox.one_by_one():
            replay.catch_up(
                loading.load_per_run, lines, replay.output("archive"), load_times[label]
            )
    return loading.read_archive(spark, replay.output("archive"))


def stream_batch_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one micro-batch and partition per delivery, using its arrival time as the load time."""
    replay = Replay(spark, data_dir, INVOICE_CSV)
    target = replay.output("archive")
    settings = replay.settings(trigger=AS_SOON_AS_POSSIBLE)
    arrival_micros = lpad(unix_micros("dropped_at").cast("string"), 20, "0")
    with drops.stage_recorded_lines(
        INVOICE_CSV.read(spark, data_dir), arrival_micros
    ) as inbox:
        times = (
            _EPOCH + timedelta(microseconds=int(label)) for label in inbox.pending()
        )
        lines = records.stream_landing_files(spark, inbox.folder)
        query = loading.load_per_batch(
            lines, target, settings, lambda: load_stamp(next(times))
        )
        with Supervisor([query]) as supervisor:
            for _ in inbox.one_by_one():
                supervisor.catch_up()
    return loading.read_archive(spark, target)


def stream_file_by_file(
    spark: SparkSession,
    data_dir: str,
    files_per_batch: int = 1,
    lines_per_part: int = drops.LINES_PER_PART,
) -> DataFrame:
    """Stream all landing files in one run and return each line with its file name and batch ID."""
    replay = Replay(spark, data_dir, INVOICE_CSV)
    recorded = INVOICE_CSV.read(spark, data_dir)
    target = replay.output("lines")
    settings = replay.settings(trigger=AS_SOON_AS_POSSIBLE)
    with drops.dropped_files(recorded, files_per_batch, lines_per_part) as inbox:
        lines = drops.with_file_metadata(
            records.stream_landing_files(spark, inbox.folder)
        )
        query = sinks.to_folder(lines, target, settings, with_batch_id=True)
        with Supervisor([query]) as supervisor:
            for _ in inbox.one_by_one():
                supervisor.catch_up()
    return read_folder(spark, target).select("file_name", "batch_id", *records.FIELDS)


def ingest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landing files, restarting halfway, and return the per-file row count ledger."""
    replay = Replay(spark, data_dir, INVOICE_CSV)
    targets = intake.IngestPaths(
        _copy_archive(spark, data_dir),
        replay.output("quarantine"),
        replay.output("ledger"),
    )
    with drops.dropped_files(INVOICE_CSV.read(spark, data_dir)) as inbox:
        lines = drops.with_file_metadata(read_lines_stream(spark, inbox.folder))
        days = inbox.pending()
        for run_days in (days[: len(days) // 2], days[len(days) // 2 :]):
            inbox.release(*run_days)
            replay.catch_up(intake.take_in, lines, targets)
    return read_folder(spark, targets.ledger)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines with long descriptions, adding the description length and weekday."""
    replay = Replay(spark, data_dir, INVOICE_CSV)
    with _stage_all_lines(spark, data_dir) as source:
        enriched = records.filter_long_descriptions(
            records.stream_landing_files(spark, source)
        )
        replay.catch_up(sinks.to_parquet, enriched, replay.output("lines"))
    return read_folder(spark, replay.output("lines"))


def daily_revenue_stream(
    spark: SparkSession, data_dir: str, restarted_at: datetime = FIRST_RUN
) -> DataFrame:
    """Aggregate revenue by day and country over all landing files, with a mid-stream restart."""
    replay = Replay(spark, data_dir, INVOICE_CSV, state=StateGrowth.PER_WINDOW)
    table = KeyedTable(spark, replay.output("revenue"), REVENUE_KEYS)
    run_index = when(col("dropped_at") < restarted_at, 0).otherwise(1)
    with drops.stage_recorded_lines(
        INVOICE_CSV.read(spark, data_dir), run_index
    ) as inbox:
        totals = aggregate_daily_revenue(
            records.stream_landing_files(spark, inbox.folder)
        )
        for _ in inbox.one_by_one():
            replay.catch_up(sinks.to_keyed_table, totals, table)
    table.declare(totals.schema)
    return table.read()


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate an earlier file under a different name."""
    return resends.find_duplicate_files(INVOICE_CSV.read(spark, data_dir))


def day_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog table partitioned by invoice day and refresh the latest load's partitions."""
    lines = INVOICE_ARCHIVE.read(spark, data_dir)
    table = unique_table_name("invoices_by_day")
    archive.create_day_table(lines, table, f"{create_workspace(spark)}/invoices_by_day")
    archive.refresh_day_table(lines, table)
    return spark.table(table)


def validate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archive and return both valid and quarantined lines, cast where possible."""
    lines = INVOICE_ARCHIVE.read(spark, data_dir)
    workspace = create_workspace(spark)
    valid, quarantined = archive.validate(
        lines, f"{workspace}/valid", f"{workspace}/quarantine"
    )
    return valid.unionByName(records.cast_fields(quarantined), allowMissingColumns=True)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, distinct and reloaded row counts for each load in the archive."""
    return archive.audit_loads(INVOICE_ARCHIVE.read(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that frequently appear on the same invoice."""
    with scratch_workspace(spark) as scratch, splitting_skewed_joins(spark):
        itemsets = frequent_sets(INVOICE_ARCHIVE.read(spark, data_dir), scratch)
        return save(itemsets, f"{create_workspace(spark)}/frequent_sets")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyed table of each customer's recency, frequency, spend and segment."""
    table = KeyedTable(spark, f"{create_workspace(spark)}/segments", ["customer_id"])
    with scratch_workspace(spark) as scratch:
        table.replace(segment_customers(INVOICE_ARCHIVE.read(spark, data_dir), scratch))
    return table.read()


def product_recommendations(
    spark: SparkSession, data_dir: str, loads_before: str = TRAINING_LOADS_BEFORE
) -> DataFrame:
    """Build a keyed table recommending ten new products per customer, trained on earlier loads."""
    training = INVOICE_ARCHIVE.read(spark, data_dir).filter(
        col("p_date") < loads_before
    )
    table = KeyedTable(
        spark, f"{create_workspace(spark)}/recommendations", ["customer_id", "place"]
    )
    with scratch_workspace(spark) as scratch, splitting_skewed_joins(spark):
        table.replace(recommend(training, scratch))
    return table.read()


@contextmanager
def _stage_all_lines(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a landing directory containing all recorded lines."""
    with drops.stage_recorded_lines(
        INVOICE_CSV.read(spark, data_dir), lit("all")
    ) as inbox:
        inbox.release_all()
        yield inbox.folder


def _copy_archive(spark: SparkSession, data_dir: str) -> str:
    """Copy the recorded archive to a writable directory and return its path."""
    folder = f"{create_workspace(spark)}/archive"
    with scoped_settings(spark, CONCURRENT_WRITERS):
        INVOICE_ARCHIVE.read(spark, data_dir).write.partitionBy("p_date").parquet(
            folder
        )
    return folder
