"""Working folders under ``spark.checkpoint.dir``, which every executor can reach."""

from __future__ import annotations

import atexit
import tempfile
from contextlib import AbstractContextManager
from functools import cache

from pyspark.sql import SparkSession

from millrace.session import is_single_machine
from millrace.storage.filesystem import FileSystem


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared root directory. Only single-machine sessions fall back to a temp dir."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="millrace-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def create_workspace(spark: SparkSession) -> str:
    """Create a directory for results that must outlive the call that writes them."""
    return FileSystem(spark).new_folder(get_shared_root(spark), "millrace")


def scratch_workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary directory for intermediate tables, deleted on context exit."""
    return FileSystem(spark).scratch(get_shared_root(spark), "millrace-scratch")
