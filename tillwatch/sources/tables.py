"""Parquet table layouts with fault-tolerant, retry-safe writes.

Each write goes to its own directory and is committed only once it completes. Committed
directories are immutable. A table supports one writer at a time.
"""

import functools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.errors import MissingInputError, UnsafeOutputError
from tillwatch.functions.times import date_literal, utc_day, utc_midnight
from tillwatch.operators.keyed import (
    days_in,
    get_max_row_per_key,
    join_lookup,
    alias_columns,
    filter_by_days,
)
from tillwatch.sources import storage
from tillwatch.sources.files import (
    create_empty_df,
    read_parquet,
    require_columns_present,
    require_columns,
    write_parquet,
)

# A keyed table compacts its newest directories once a reader would have to scan this many.
MAX_LIVE_FOLDERS = 16

_KEYED_LAYOUT = "_layout.json"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    verify: bool = True,
) -> DataFrame:
    """Read the current rows of a plain Parquet dataset or of any table layout in this module.

    If a schema is given, return exactly its columns. A missing column raises an error, or is
    filled with nulls if `verify` is False.
    """
    if not (table := open_mutable_table(spark, path)):
        if schema is not None and verify:
            require_columns(spark, path, schema.names)
        return read_parquet(spark, path, schema)
    df = table.read()
    if schema is None:
        return df
    if verify:
        require_columns_present(df.columns, path, schema.names)
    return df.unionByName(
        create_empty_df(spark, schema), allowMissingColumns=True
    ).select(*schema.names)


def read_since(
    spark: SparkSession, path: str, schema: StructType, since: date | None
) -> DataFrame:
    """Read payments or windows from a UTC day onward (all if None), pruning earlier partitions."""
    if since is None:
        return read_table(spark, path, schema)
    df, time_col, day_col = _read_with_day_column(spark, path, schema)
    partition_filter = col(day_col).isNull() | (col(day_col) >= date_literal(since))
    return df.where(partition_filter & (col(time_col) >= utc_midnight(since))).select(
        schema.names
    )


def read_days(
    spark: SparkSession, path: str, schema: StructType, days: Sequence[date | None]
) -> DataFrame:
    """Read payments or windows for the given UTC days, pruning other days' partitions."""
    df, time_col, day_col = _read_with_day_column(spark, path, schema)
    pruned_df = filter_by_days(df, day_col, [*days, None]).withColumn(
        day_col, utc_day(col(time_col))
    )
    return filter_by_days(pruned_df, day_col, days).select(schema.names)


def _read_with_day_column(
    spark: SparkSession, path: str, schema: StructType
) -> tuple[DataFrame, str, str]:
    """Return the table with its day column, along with the time and day column names.

    The day column is null unless the table is partitioned by day.
    """
    time_col, day_col = next(
        pair for pair in schemas.DAY_COLUMNS.items() if pair[0] in schema.names
    )
    validated_schema = read_table(spark, path, schema).schema
    schema_with_day = schemas.schema(validated_schema, **{day_col: schemas.DATE})
    return read_table(spark, path, schema_with_day, verify=False), time_col, day_col


def open_mutable_table(
    spark: SparkSession, path: str
) -> "KeyedTable | VersionedTable | None":
    """Return the keyed or versioned table at `path`, if any. Its files may hold superseded rows."""
    if storage.exists(spark, f"{path}/{_KEYED_LAYOUT}"):
        return KeyedTable.at(spark, path)
    if storage.exists(spark, f"{path}/table_version=*"):
        return VersionedTable(spark, path)
    return None


@dataclass
class BatchTable:
    """An append-only table with one `batch_id=N` partition per micro-batch.

    Any Parquet reader can read it and sees `batch_id` as a partition column. If `dated_by` names
    a timestamp column, each batch is further partitioned by that column's UTC day.
    """

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it is already committed."""
        if self.has_batch(batch_id):
            return
        rows = rows.select(*self.schema.names)
        day_col = schemas.DAY_COLUMNS.get(self.dated_by)
        if day_col:
            rows = rows.withColumn(day_col, utc_day(col(self.dated_by)))
        write_parquet(rows, self._folder(batch_id), day_col, rebalance=False)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return storage.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(
            map(int, _list_committed_partitions(self.spark, self.path, "batch_id"))
        )

    def read(self) -> DataFrame:
        """Read all rows, including the `batch_id` column."""
        return self._read(self.path, schemas.schema(self.schema, batch_id=schemas.LONG))

    def read_days(self, days: Sequence[date | None]) -> DataFrame:
        """Read rows whose `dated_by` falls on the given UTC days, pruning other partitions."""
        day_col = schemas.DAY_COLUMNS[self.dated_by]
        df = self._read(
            self.path, schemas.schema(self.schema, **{day_col: schemas.DATE})
        )
        return filter_by_days(df, day_col, days).drop(day_col)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it was never written."""
        return self._read(self._folder(batch_id), self.schema)

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        if storage.exists(self.spark, folder):
            return read_parquet(self.spark, folder, schema)
        return create_empty_df(self.spark, schema)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


@dataclass
class VersionedTable:
    """A table partitioned by day, where each version rewrites only the partitions it changes.

    Version N is written to `table_version=N` and committed by the manifest `_versions/N.json`,
    which lists its partitions. A rewrite can therefore read the version it replaces, and a
    failed rewrite leaves that version current.
    """

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the current version, or 0 if none has been committed."""
        manifest_paths = storage.glob(self.spark, self._listing("*"))
        return max(
            (int(PurePosixPath(path).stem) for path in manifest_paths), default=0
        )

    def read(self) -> DataFrame:
        """Read the current rows, each with the `table_version` that last wrote its partition."""
        manifest = self._current()
        schema = schemas.schema(
            StructType.fromJson(manifest["schema"]), table_version=schemas.INT
        )
        folders = [f"{self.path}/{folder}" for folder in manifest["folders"]]
        return _read_partitions(self.spark, self.path, folders, schema)

    def publish(
        self,
        rows: DataFrame,
        day_col: str,
        days: Collection[date | None] | None = None,
        rebalance: bool = True,
    ) -> int:
        """Commit `rows` as the next version and return the version number.

        Overwrites the whole table or, if `days` is given, only the partitions for those days
        and for the days present in `rows`.
        """
        version = self.version() + 1
        has_versions = storage.exists(self.spark, f"{self.path}/table_version=*")
        if storage.has_data(self.spark, self.path) and not has_versions:
            raise UnsafeOutputError(
                f"{self.path} holds data that is not a versioned table."
            )
        write_parquet(rows, f"{self.path}/table_version={version}", day_col, rebalance)
        folders = self._day_folders(version)
        if days is not None and version > 1:
            overwritten = {f"{day_col}={day or _NULL_PARTITION}" for day in days}
            overwritten |= {PurePosixPath(folder).name for folder in folders}
            previous_folders = self._current()["folders"]
            folders += [
                folder
                for folder in previous_folders
                if PurePosixPath(folder).name not in overwritten
            ]
        manifest = {"schema": rows.schema.jsonValue(), "folders": folders}
        storage.write_json(self.spark, self._listing(version), manifest)
        return version

    def superseded_folders(self) -> list[str]:
        """List old partitions that the current version doesn't reference and can be deleted."""
        previous_folders = {
            folder
            for version in range(self.version())
            for folder in self._day_folders(version)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(previous_folders - set(self._current()["folders"]))
        ]

    def _current(self) -> dict:
        if not (version := self.version()):
            raise MissingInputError(
                f"The table at {self.path} has no finished version."
            )
        return storage.read_json(self.spark, self._listing(version))

    def _day_folders(self, version: int) -> list[str]:
        folders = storage.glob(self.spark, f"{self.path}/table_version={version}/*=*")
        return ["/".join(folder.split("/")[-2:]) for folder in folders]

    def _listing(self, version: int | str) -> str:
        return f"{self.path}/_versions/{version}.json"


@dataclass
class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    A `batches=F-L` directory holds the changes from batches F to L, and readers take the latest
    row per key. An optional `day_column` partitions each directory by date; its value must be
    determined by the key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    day_column: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open an existing table using the schema and keys recorded by its first upsert."""
        layout = storage.read_json(spark, f"{path}/{_KEYED_LAYOUT}")
        return cls(spark, path, StructType.fromJson(layout.pop("schema")), **layout)

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [batch_range[-1] for batch_range in self._spans()]

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        live_ranges = self._live_spans()
        df = self._changes(live_ranges)
        return (self._newest(df) if len(live_ranges) > 1 else df).drop("changed_in")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows, one per key. A batch that was already applied is ignored."""
        live_ranges = self._written
        if live_ranges and batch_id <= live_ranges[-1][-1]:
            return
        if not live_ranges:
            layout = {"schema": self.schema.jsonValue(), "keys": self.keys}
            layout["day_column"] = self.day_column
            storage.write_json(self.spark, f"{self.path}/{_KEYED_LAYOUT}", layout)
        rows = rows.select(
            *self.schema.names, lit(batch_id).cast("long").alias("changed_in")
        )
        batch_range = range(batch_id, batch_id + 1)
        if ranges_to_compact := _select_ranges_to_compact(live_ranges, batch_id):
            rows = self._newest(rows.unionByName(self._changes(ranges_to_compact)))
            batch_range = range(ranges_to_compact[0].start, batch_range.stop)
        write_parquet(rows, self._folder(batch_range), self.day_column)
        live_ranges[len(live_ranges) - len(ranges_to_compact) :] = [batch_range]

    def matching(self, rows: DataFrame) -> DataFrame:
        """Look up stored rows by the keys in `rows`, with partition pruning. Writer use only."""
        stored_df = self._changes(self._written)
        if self._written and self.day_column:
            stored_df = filter_by_days(
                stored_df, self.day_column, days_in(rows, self.day_column)
            )
        return self._newest(join_lookup(stored_df, rows, self.keys, "left_semi"))

    def combined_with(
        self, updates_df: DataFrame, aggregations: Mapping[str, Column]
    ) -> DataFrame:
        """For each key in `updates_df`, aggregate its new rows together with its stored row."""
        group_cols = [
            name for name in updates_df.columns if name in (*self.keys, self.day_column)
        ]
        combined_df = updates_df.unionByName(
            self.matching(updates_df).select(*updates_df.columns)
        )
        return combined_df.groupBy(*group_cols).agg(*alias_columns(aggregations))

    def superseded_folders(self) -> list[str]:
        """List directories superseded by compaction, which a retention policy may delete."""
        live_ranges = self._live_spans()
        return [
            self._folder(batch_range)
            for batch_range in self._spans()
            if any(
                batch_range != live
                and batch_range.start in live
                and batch_range[-1] in live
                for live in live_ranges
            )
        ]

    @functools.cached_property
    def _written(self) -> list[range]:
        """The live batch ranges, cached by the writer to avoid a directory listing per batch."""
        return self._live_spans()

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return get_max_row_per_key(changes_df, self.keys, ["changed_in"])

    def _changes(self, spans: Sequence[range]) -> DataFrame:
        schema = schemas.schema(self.schema, changed_in=schemas.LONG)
        return _read_partitions(
            self.spark, self.path, [*map(self._folder, spans)], schema
        )

    def _spans(self) -> list[range]:
        bounds = (
            name.split("-")
            for name in _list_committed_partitions(self.spark, self.path, "batches")
        )
        batch_ranges = (range(int(first), int(last) + 1) for first, last in bounds)
        return sorted(batch_ranges, key=lambda batch_range: batch_range.stop)

    def _live_spans(self) -> list[range]:
        """Return the batch ranges not superseded by a later compaction, oldest first."""
        live_ranges: list[range] = []
        for batch_range in reversed(self._spans()):
            if not live_ranges or batch_range.stop <= live_ranges[0].start:
                live_ranges.insert(0, batch_range)
        return live_ranges

    def _folder(self, batch_range: range) -> str:
        return f"{self.path}/batches={batch_range[0]}-{batch_range[-1]}"


def _select_ranges_to_compact(live: Sequence[range], batch_id: int) -> list[range]:
    """Select the newest batch ranges to compact once `MAX_LIVE_FOLDERS` is reached.

    Scans backward, stopping at the first range longer than everything after it. Each compaction
    at least doubles the range containing a row, which limits write amplification.
    """
    ranges_to_compact: list[range] = []
    if len(live) >= MAX_LIVE_FOLDERS:
        for batch_range in reversed(live):
            if len(batch_range) > batch_id - batch_range[-1]:
                break
            ranges_to_compact.insert(0, batch_range)
    return ranges_to_compact


def _read_partitions(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*folders)
        .select(schema.names)
    )


def _list_committed_partitions(spark: SparkSession, path: str, name: str) -> list[str]:
    """Return the values of the `name=value` partitions that have a `_SUCCESS` marker."""
    markers = storage.glob(spark, f"{path}/{name}=*/_SUCCESS")
    return [marker.split("/")[-2].removeprefix(f"{name}=") for marker in markers]
