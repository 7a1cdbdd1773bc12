"""Message topics. Jobs take location strings, so brokers and directories are interchangeable.

- `kafka://host:9092/topic?option=value`: a Kafka topic. Options are passed to Spark's connector.
- `jsonl:PATH`: recorded JSON Lines files, one message per line. Read-only.
- `archive:PATH`: typed Parquet transactions, for streams that don't need the message envelope.
- `PATH`: a directory of Parquet files that emulates a topic.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.defaults import PAYMENT_TOPIC
from tillwatch.errors import TillwatchError
from tillwatch.sources import storage
from tillwatch.sources.files import (
    read_parquet,
    require_columns,
    require_input,
    spread,
    write_parquet,
)
from tillwatch.sources.tables import BatchTable

KAFKA_PREFIX = "kafka://"
JSONL_PREFIX = "jsonl:"
ARCHIVE_PREFIX = "archive:"

# Bits that `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33

# By default, Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Intake:
    """Starting position, trigger and read settings for a stream.

    Attributes:
        start_at: Starting position when there is no checkpoint. Otherwise the stream resumes.
        drain: Stop after processing the input that was available at startup.
        interval: Minimum time between micro-batches.
        batch_limit: Maximum number of Kafka messages or files per micro-batch.
        clock_tolerance: If set, a payment's event time is nulled when it is more than this far
            ahead of its receipt time. Otherwise a single future-dated message advances the
            watermark and closes all windows up to its timestamp.
    """

    start_at: Literal["earliest", "latest"] = "latest"
    drain: bool = False
    interval: timedelta = timedelta(0)
    batch_limit: int | None = None
    clock_tolerance: timedelta | None = None


LIVE = Intake()
CATCH_UP = Intake(start_at="earliest")
BACKLOG = Intake(start_at="earliest", drain=True)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession, checkpoint: str, intake: Intake) -> DataFrame:
        """Stream messages from the topic. The connector checkpoints its own starting offsets."""
        options = self._subscription(spark, startingOffsets=intake.start_at)
        if intake.batch_limit:
            options["maxOffsetsPerTrigger"] = str(intake.batch_limit)
        return self._envelope(
            spark.readStream.format("kafka").options(**options).load()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained by the broker."""
        options = self._subscription(spark)
        return self._envelope(spark.read.format("kafka").options(**options).load())

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Publish each `value` as an unkeyed message with at-least-once delivery."""
        options = self._options(topic=self.name)
        messages_df.select("value").write.format("kafka").options(**options).save()

    def _subscription(
        self, spark: SparkSession, **extra_options: str
    ) -> dict[str, str]:
        # Without minPartitions, one task parses a whole single-partition topic or hot partition.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        return self._options(
            subscribe=self.name, minPartitions=min_partitions, **extra_options
        )

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    @staticmethod
    def _envelope(records_df: DataFrame) -> DataFrame:
        messages_df = records_df.select("partition", "offset", "timestamp", "value")
        return messages_df.toDF(*schemas.MESSAGE.names)


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic, used for topic dumps or when no broker is available."""

    path: str

    def stream(self, spark: SparkSession, checkpoint: str, intake: Intake) -> DataFrame:
        """Stream messages as their files arrive."""
        require_columns(spark, self.path, ["value"])
        file_source = FileStreamSource(spark, self.path, "parquet", schemas.MESSAGE)
        return file_source.spread(file_source.stream(checkpoint, intake))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spread(read_parquet(spark, self.path, schemas.MESSAGE))

    def publish(self, messages_df: DataFrame, batch_id: int | None = None) -> None:
        """Append each `value` as a message. Idempotent for a given `batch_id`."""
        table = BatchTable(messages_df.sparkSession, self.path, schemas.MESSAGE)
        if batch_id is None:
            batch_id = max(table.batch_ids(), default=-1) + 1
        row_number = monotonically_increasing_id() % (1 << _ROW_BITS)
        envelope = {
            "msg_partition": spark_partition_id(),
            "msg_offset": row_number + (batch_id << _ROW_BITS),
            "received_at": current_timestamp(),
        }
        table.append(messages_df.withColumns(envelope), batch_id)


def open_topic(
    location: str, default_topic: str = PAYMENT_TOPIC
) -> KafkaTopic | FileTopic:
    """Open the topic at `location`, using `default_topic` if a Kafka URL omits the topic name."""
    if location.startswith((JSONL_PREFIX, ARCHIVE_PREFIX)):
        raise TillwatchError(f"{location} is not a topic; give a broker or a folder.")
    if not location.startswith(KAFKA_PREFIX):
        return FileTopic(location)
    url = urlsplit(location)
    return KafkaTopic(
        url.netloc, url.path.strip("/") or default_topic, dict(parse_qsl(url.query))
    )


def stream_messages(
    spark: SparkSession,
    location: str,
    checkpoint: str,
    intake: Intake,
    default_topic: str = PAYMENT_TOPIC,
) -> DataFrame:
    """Stream messages from a topic or JSON Lines files. JSON Lines messages have null offsets."""
    if not location.startswith(JSONL_PREFIX):
        return open_topic(location, default_topic).stream(spark, checkpoint, intake)
    line_schema = schemas.schema(value=schemas.STRING)
    file_source = FileStreamSource(
        spark, location.removeprefix(JSONL_PREFIX), "text", line_schema
    )
    messages_df = file_source.stream(
        checkpoint,
        intake,
        lit(None).cast("int").alias("msg_partition"),
        lit(None).cast("long").alias("msg_offset"),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").cast("binary"),
    )
    return file_source.spread(messages_df)


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads a single file or watches a directory recursively."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType

    def stream(self, checkpoint: str, intake: Intake, *columns: Column) -> DataFrame:
        """Stream rows as files arrive, selecting only `columns` if given."""
        require_input(self.spark, self.path)
        reader = self._configure(self.spark.readStream).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if intake.batch_limit:
            reader = reader.option("maxFilesPerTrigger", intake.batch_limit)
        df = reader.load(self._pattern()).select(
            *(columns or ["*"]), "_metadata.file_path"
        )
        if (skipped_files_df := self._skipped_files(checkpoint, intake)) is not None:
            df = df.join(skipped_files_df, "file_path", "left_anti")
        return df.drop("file_path")

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition the stream for more parallelism if needed, based on the existing files."""
        return spread(df, self._configure(self.spark.read).load(self.path))

    def _configure(self, reader: DataFrameReader | DataStreamReader):
        typed_reader = reader.format(self.file_format).schema(self.schema)
        return typed_reader.option("recursiveFileLookup", True)

    def _pattern(self) -> str:
        """Return the path, as a glob if it is a file: file streams need a directory or a glob."""
        if not storage.is_file(self.spark, self.path):
            return self.path
        folder, separator, filename = self.path.rpartition("/")
        return f"{folder}{separator}{{{filename}}}"

    def _skipped_files(self, checkpoint: str, intake: Intake) -> DataFrame | None:
        """Return the pre-existing files to skip if the stream started at "latest", else None.

        The files are listed once, on first start. They are matched by path because a file moved
        in later can have any modification time.
        """
        spark = self.spark
        subscription_path = f"{checkpoint}/subscription.json"
        skipped_files_path = f"{checkpoint}/skipped_files"
        if not (
            storage.exists(spark, f"{checkpoint}/metadata")
            and storage.exists(spark, subscription_path)
        ):
            if skip_existing := intake.start_at == "latest":
                files_df = spark.read.format("binaryFile").load(
                    self.path, recursiveFileLookup=True
                )
                write_parquet(
                    files_df.select("_metadata.file_path"), skipped_files_path
                )
            storage.write_json(spark, subscription_path, {"skips_files": skip_existing})
        if storage.read_json(spark, subscription_path).get("skips_files"):
            return read_parquet(
                spark, skipped_files_path, schemas.schema(file_path=schemas.STRING)
            )
        return None
