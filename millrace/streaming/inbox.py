"""A landing directory that feeds staged deliveries to a file stream incrementally."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.session import CONCURRENT_WRITERS, scoped_settings
from millrace.storage.filesystem import FileSystem
from millrace.storage.workspace import scratch_workspace


class Inbox:
    """Moves ``delivery=<label>`` partitions from ``staged`` to ``folder`` in ascending label order.

    Each delivery is moved with a single rename, so a stream never reads a partial delivery.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.staged = f"{root}/staged"
        self.folder = f"{root}/inbox"
        self._files = FileSystem(spark)
        self._files.ensure_folder(self.folder)

    def pending(self) -> list[str]:
        """Return the labels of the deliveries that are still staged."""
        return [
            name.removeprefix("delivery=") for name in self._files.names(self.staged)
        ]

    def release(self, *labels: str) -> None:
        """Move the given deliveries to the landing directory."""
        for label in labels:
            self._files.move(
                f"{self.staged}/delivery={label}", f"{self.folder}/delivery={label}"
            )

    def release_all(self) -> None:
        """Move all pending deliveries to the landing directory."""
        self.release(*self.pending())

    def one_by_one(self) -> Iterator[str]:
        """Release one delivery per iteration and yield its label."""
        for label in self.pending():
            self.release(label)
            yield label


@contextmanager
def staged_deliveries(
    rows: DataFrame,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    sub_folders: Sequence[str] = (),
) -> Iterator[Inbox]:
    """Stage rows partitioned by the ``delivery`` column, without a shuffle, and yield the inbox.

    ``sub_folders`` lists additional partition columns. The files are deleted on context exit.
    """
    spark = rows.sparkSession
    with scratch_workspace(spark) as root:
        inbox = Inbox(spark, root)
        with scoped_settings(spark, CONCURRENT_WRITERS):
            writer = rows.write.partitionBy("delivery", *sub_folders)
            writer.save(inbox.staged, file_format, **(options or {}))
        yield inbox
