"""Utilities for running streaming queries that tolerate restarts and micro-batch retries."""

import contextlib
import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.defaults import PAYMENT_TOPIC
from tillwatch.errors import MissingInputError, TillwatchError, UnsafeOutputError
from tillwatch.functions.times import interval
from tillwatch.operators.features import get_event_time_shift
from tillwatch.operators.messages import parse_transactions, nullify_future_event_times
from tillwatch.session import apply_default_settings, get_local_mode_settings
from tillwatch.sources import storage
from tillwatch.sources.files import require_columns
from tillwatch.sources.tables import BatchTable, open_mutable_table
from tillwatch.sources.topics import (
    ARCHIVE_PREFIX,
    KAFKA_PREFIX,
    FileStreamSource,
    Intake,
    open_topic,
    stream_messages,
)

log = logging.getLogger(__name__)

_STREAMING = "org.apache.spark.sql.execution.streaming"

# Defaults for every stream, unless already set on the session.
STREAM_SETTINGS = {
    # State grows with the number of active users, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    # Upload only each micro-batch's state changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge a high-volume user's payments into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On mounted file systems a plain rename is atomic, and the default spawns a process per rename.
MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_OWNER = "_stream.json"
_RETIRED = "_retired.json"

_settings_lock = threading.Lock()


def build_window_settings(
    length: timedelta, **extra_settings: object
) -> dict[str, object]:
    """Build the `fixed` settings for a stream whose state holds windows of the given length."""
    return {
        "window": length,
        **extra_settings,
        "clock lead": get_event_time_shift(length),
    }


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's sources and sink, bound to its checkpoint.

    `name` identifies the job type. `fixed` holds the settings that its state depends on, such as
    the window length, which therefore cannot change across restarts.
    """

    spark: SparkSession
    name: str
    checkpoint: str
    intake: Intake
    fixed: Mapping[str, object] = field(default_factory=dict)

    def messages(self, source: str, default_topic: str = PAYMENT_TOPIC) -> DataFrame:
        """Stream messages from a topic or a recording."""
        return stream_messages(
            self.spark, source, self.checkpoint, self.intake, default_topic
        )

    def topic(self, source: str) -> DataFrame:
        """Stream messages from a topic, for jobs that identify them by offset."""
        return open_topic(source).stream(self.spark, self.checkpoint, self.intake)

    def records(self, source: str) -> DataFrame:
        """Stream typed rows from an archive, or raw messages from any other payment source."""
        if source.startswith(ARCHIVE_PREFIX):
            return self.table(source.removeprefix(ARCHIVE_PREFIX), schemas.TRANSACTION)
        return self.messages(source)

    def table(self, path: str, schema: StructType) -> DataFrame:
        """Stream rows from a Parquet table as its files arrive."""
        if open_mutable_table(self.spark, path):
            raise TillwatchError(
                f"{path} keeps replaced rows too, so it cannot be streamed."
            )
        require_columns(self.spark, path, schema.names)
        file_source = FileStreamSource(self.spark, path, "parquet", schema)
        return file_source.stream(self.checkpoint, self.intake)

    def parsed(self, records_df: DataFrame) -> DataFrame:
        """Parse records into typed transactions. Messages keep their position and receipt time."""
        if "value" not in records_df.columns:
            return records_df
        payments_df = parse_transactions(records_df)
        tolerance = self.intake.clock_tolerance
        return (
            payments_df
            if tolerance is None
            else nullify_future_event_times(payments_df, tolerance)
        )

    def transactions(self, source: str) -> DataFrame:
        """Stream typed transactions from a topic, a recording or an archive."""
        return self.parsed(self.records(source))

    def journal(
        self, name: str, schema: StructType, dated_by: str | None = None
    ) -> BatchTable:
        """Open an append-only table in the checkpoint directory."""
        path = f"{self.checkpoint}/{name}"
        if open_mutable_table(self.spark, path):
            raise UnsafeOutputError(
                f"{path} is not an appended table. Start a new checkpoint."
            )
        return BatchTable(self.spark, path, schema, dated_by)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        outputs: Sequence[str | None],
        *,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `handler(df, batch_id)`. A failure is logged and stops it.

        `df` is the micro-batch after `prepare`, cached so that multiple actions compute it only
        once. The handler must be idempotent, and must evaluate all rows of a stateful stream,
        because that is what commits the state.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with cached(prepare(batch_df)) as prepared_df:
                    handler(prepared_df, batch_id)
            except Exception:
                log.exception(
                    "Micro-batch %d of the %s stream failed.", batch_id, self.name
                )
                raise

        return self._start(
            stream_df.writeStream.outputMode(mode).foreachBatch(process_batch), outputs
        )

    def append_to(
        self, output: str, stream_df: DataFrame, *partition_by: str
    ) -> StreamingQuery:
        """Start appending each row to a Parquet table exactly once, using Spark's file sink."""
        writer = stream_df.writeStream.format("parquet").option("path", output)
        return self._start(writer.partitionBy(*partition_by), [output])

    def retire(self, outputs: Sequence[str | None]) -> tuple[DataFrame | None, int]:
        """Permanently retire a stopped stream. Return any final state and the next batch id."""
        if not self._owner(self.checkpoint):
            raise MissingInputError(f"There is no checkpoint at {self.checkpoint}.")
        self._claim(outputs)
        last_started, last_committed = (
            self._last_entry(log_dir) for log_dir in ("offsets", "commits")
        )
        if last_started > last_committed:
            raise TillwatchError(
                f"Micro-batch {last_started} is unfinished. Let the stream drain first."
            )
        storage.write_json(
            self.spark, f"{self.checkpoint}/{_RETIRED}", {"last_batch": last_committed}
        )
        if last_committed < 0:
            return None, 0
        reader = self.spark.read.format("statestore").option("batchId", last_committed)
        return reader.load(self.checkpoint), last_committed + 1

    def _last_entry(self, log_dir: str) -> int:
        entries = storage.glob(self.spark, f"{self.checkpoint}/{log_dir}/[0-9]*")
        return max((int(entry.rpartition("/")[2]) for entry in entries), default=-1)

    def _start(
        self, writer: DataStreamWriter, outputs: Sequence[str | None]
    ) -> StreamingQuery:
        if storage.exists(self.spark, f"{self.checkpoint}/{_RETIRED}"):
            raise UnsafeOutputError(
                f"{self.checkpoint} was flushed; resuming would repeat rows."
            )
        self._claim(outputs)
        if self.intake.drain:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=interval(self.intake.interval))
        settings = STREAM_SETTINGS | get_local_mode_settings(self.spark)
        if storage.qualify_path(self.spark, self.checkpoint).startswith("file:"):
            settings |= MOUNTED_FOLDER_SETTINGS
        # A query copies the session's settings at startup, so they can be unset afterwards.
        with _settings_lock:
            applied_settings = apply_default_settings(self.spark, settings)
            try:
                return writer.option("checkpointLocation", self.checkpoint).start()
            finally:
                for name in applied_settings:
                    self.spark.conf.unset(name)

    def _claim(self, outputs: Sequence[str | None]) -> None:
        """Mark the checkpoint and outputs as owned by this stream, or raise on a conflict.

        Batch ids are scoped to a checkpoint. Another stream's output would treat them as retries
        and silently skip their rows.
        """
        output_dirs = [
            output
            for output in outputs
            if output and not output.startswith(KAFKA_PREFIX)
        ]
        owners = {path: self._owner(path) for path in (self.checkpoint, *output_dirs)}
        fixed = ", ".join(f"{name} {value}" for name, value in self.fixed.items())
        identity = owners[self.checkpoint] or {
            "job": self.name,
            "fixed": fixed,
            "id": uuid.uuid4().hex,
        }
        if identity["job"] != self.name:
            raise UnsafeOutputError(
                f"{self.checkpoint} is the checkpoint of a {identity['job']} stream."
            )
        if identity["fixed"] != fixed:
            raise UnsafeOutputError(
                f"{self.checkpoint} can be resumed only with {identity['fixed']}."
            )
        for path in output_dirs:
            if owners[path] != identity and storage.has_data(self.spark, path):
                raise UnsafeOutputError(
                    f"{path} holds data that was not written from {self.checkpoint}. "
                    "Use the checkpoint that wrote it, or an empty output."
                )
        for path, owner in owners.items():
            if owner != identity:
                storage.write_json(self.spark, f"{path}/{_OWNER}", identity)

    def _owner(self, path: str) -> dict[str, str] | None:
        marker = f"{path}/{_OWNER}"
        return (
            storage.read_json(self.spark, marker)
            if storage.exists(self.spark, marker)
            else None
        )


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. A lost executor's partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextlib.contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the `with` block exits, even on error."""
    with contextlib.ExitStack() as stack:
        for query in queries:
            stack.callback(query.stop)
        yield


def await_all(*queries: StreamingQuery, stop: threading.Event | None = None) -> None:
    """Wait until all queries terminate or `stop` is set. If one fails, stop the others and raise.

    While waiting, log a warning for each micro-batch in which a watermark drops late rows.
    """
    with running(*queries):
        pending = dict.fromkeys(queries, -1)
        while pending and not (stop and stop.is_set()):
            for query, last_reported_id in list(pending.items()):
                has_terminated = query.awaitTermination(timeout=1)
                pending[query] = _warn_of_late_rows(query, last_reported_id)
                if has_terminated:
                    del pending[query]


def await_termination(query: StreamingQuery) -> StreamingQuery:
    """Wait for a draining query to terminate, and return it."""
    query.awaitTermination()
    return query


def get_last_batch_id(query: StreamingQuery) -> int:
    """Return the id of the last completed micro-batch, or -1 if no progress has been reported."""
    if (progress := query.lastProgress) is None:
        return -1
    # An idle stream also reports progress, using the id of the next batch to run.
    return (
        progress.batchId if "addBatch" in progress.durationMs else progress.batchId - 1
    )


def _warn_of_late_rows(query: StreamingQuery, last_reported_id: int) -> int:
    """Warn of late rows dropped after batch `last_reported_id`, and return the latest batch id."""
    latest_id = get_last_batch_id(query)
    for progress in query.recentProgress if latest_id > last_reported_id else ():
        dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped and last_reported_id < progress.batchId <= latest_id:
            # Spark counts dropped rows after partial aggregation, so this is a lower bound.
            log.warning(
                "Micro-batch %d dropped at least %d late rows.",
                progress.batchId,
                dropped,
            )
    return latest_id
