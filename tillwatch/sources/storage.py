"""File operations and small JSON documents on any Hadoop-compatible file system."""

import json
import logging
import uuid
from collections.abc import Collection
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillwatch.errors import UnsafeOutputError

log = logging.getLogger(__name__)

# A glob for the names that Spark does not treat as hidden.
_VISIBLE = "[^_.]*"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches the path or glob pattern."""
    return bool(_glob_status(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the pattern, in sorted order."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains any non-hidden entries."""
    return exists(spark, f"{folder}/{_VISIBLE}")


def make_dirs(spark: SparkSession, folder: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot move {source} to {target}.")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document atomically. A failed write leaves the previous one intact."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}.draft"
    )
    is_local_fs = fs.getScheme() == "file"
    if is_local_fs:
        # Skip the checksum sidecar file so that a single rename replaces the document.
        fs = fs.getRawFileSystem()
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(document).encode() + b"\n")
    finally:
        stream.close()
    if not (is_local_fs and fs.rename(temp_path, hadoop_path)):
        rename_options = spark.sparkContext._gateway.new_array(
            _get_hadoop_fs_class(spark, "Options$Rename"), 1
        )
        rename_options[0] = _get_hadoop_fs_class(spark, "Options$Rename").OVERWRITE
        _get_hadoop_fs_class(spark, "FileUtil").rename(
            fs, temp_path, hadoop_path, rename_options
        )


def read_json(spark: SparkSession, path: str) -> Any:
    """Load a small JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def require_no_path_overlap(spark: SparkSession, output: str, *others: str) -> None:
    """Raise `UnsafeOutputError` if the output equals, contains or is under another job path."""
    output_prefix = qualify_path(spark, output).rstrip("/") + "/"
    for other in others:
        other_prefix = qualify_path(spark, other).rstrip("/") + "/"
        if other_prefix.startswith(output_prefix) or output_prefix.startswith(
            other_prefix
        ):
            raise UnsafeOutputError(
                f"The output {output} overlaps {other}; keep them apart."
            )


def require_safe_overwrite(
    spark: SparkSession, output: str, earlier: str = "part-*"
) -> None:
    """Raise `UnsafeOutputError` if the output is a file or contains unexpected visible entries.

    `earlier` is a glob pattern matching the entries that a previous run would have written.
    """
    visible_count, matching_count = (
        len(_glob_status(spark, f"{output}/{pattern}"))
        for pattern in (_VISIBLE, earlier)
    )
    if visible_count > matching_count or is_file(spark, output):
        raise UnsafeOutputError(
            f"{output} holds something other than an earlier result."
        )


class TempDirManager:
    """Manage uniquely named temporary directories. An instance only deletes paths it allocated."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._paths: set[str] = set()

    def new(self, parent_dir: str, prefix: str) -> str:
        """Allocate and track a unique path without creating the directory."""
        path = f"{parent_dir}/{prefix}-{uuid.uuid4().hex}"
        self._paths.add(path)
        return path

    def remove(self, exclude: Collection[str] = ()) -> None:
        """Delete the tracked directories, except those in `exclude`.

        Deletion failures are only logged, since the work that used the directory is done.
        """
        for path in self._paths - set(exclude):
            self._paths.remove(path)
            try:
                fs, hadoop_path = _get_fs_and_path(self._spark, path)
                fs.delete(hadoop_path, True)
            except Py4JJavaError as error:
                log.warning(
                    "Could not remove %s: %s", path, error.java_exception.toString()
                )


def _get_hadoop_fs_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []
