"""Scratch space on the cluster's shared storage, where results survive executor loss."""

import contextlib
import functools
import tempfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import TillwatchError
from tillwatch.session import is_local_mode
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.storage import TempDirManager

# Shared across threads because a stream processes its micro-batches on a separate thread.
_temp_dir_stack: list[TempDirManager] = []


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under the folder that `spark.checkpoint.dir` names."""
    manager = _temp_dir_stack[-1] if _temp_dir_stack else TempDirManager(spark)
    return manager.new(f"{_get_shared_root(spark).rstrip('/')}/tillwatch", purpose)


@contextlib.contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this process created inside the block.

    A lazily evaluated DataFrame may still depend on them, so write or collect it inside the block.
    """
    manager = TempDirManager(spark)
    _temp_dir_stack.append(manager)
    try:
        yield
    finally:
        _temp_dir_stack.remove(manager)
        manager.remove()


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    write_parquet(rows, path, partition_by)
    return read_parquet(rows.sparkSession, path, rows.schema)


def write_temp_text_files(lines_df: DataFrame) -> str:
    """Write a single string column as text files in a scratch directory and return its path."""
    path = new_scratch_path(lines_df.sparkSession, "lines")
    lines_df.write.text(path)
    return path


def _get_shared_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or spark.sparkContext.getCheckpointDir():
        return root
    if is_local_mode(spark):
        return _get_local_temp_root().name
    raise TillwatchError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@functools.cache
def _get_local_temp_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tillwatch-", ignore_cleanup_errors=True)
