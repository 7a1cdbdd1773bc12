"""Utilities for tracing window aggregates in Spark's state back to individual payments.

Keeping the payments in state would route all rows for a hot key through one task. Instead, a
stream appends them to a table partitioned by arrival time, and the state tracks only each window's
distinct arrival times. Looking up a window then reads only those partitions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    explode,
    struct,
    unix_millis,
)
from pyspark.sql.types import StructType

from tillwatch.sources import storage
from tillwatch.sources.files import create_empty_df, write_parquet


@dataclass(frozen=True)
class Ledger:
    """A Parquet table with one `arrival=<epoch milliseconds>` partition per micro-batch.

    A partition is not read again once the windows of its rows have closed, and may then be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, arrival: int) -> None:
        """Write a micro-batch's rows, unless a previous attempt already wrote them."""
        if not storage.exists(self.spark, f"{self._folder(arrival)}/_SUCCESS"):
            write_parquet(df.select(*self.schema.names), self._folder(arrival))

    def behind(
        self, windows_df: DataFrame, excluded_arrival: int | None = None
    ) -> DataFrame:
        """Read the partitions listed in the windows' `arrivals`, except `excluded_arrival`."""
        arrival_rows = windows_df.select(explode("arrivals")).distinct().collect()
        paths = [
            self._folder(arrival)
            for (arrival,) in arrival_rows
            if arrival != excluded_arrival
        ]
        if existing_paths := [
            path for path in paths if storage.exists(self.spark, path)
        ]:
            return self.spark.read.schema(self.schema).parquet(*existing_paths)
        return create_empty_df(self.spark, self.schema)

    def _folder(self, arrival: int) -> str:
        return f"{self.path}/arrival={arrival}"


def with_arrival_time(stream_df: DataFrame) -> DataFrame:
    """Add an `arrival` column with the micro-batch timestamp, which is stable across retries."""
    return stream_df.withColumn("arrival", unix_millis(current_timestamp()))


def arrivals() -> Column:
    """Return an aggregate expression that collects the distinct arrival times."""
    return collect_set("arrival")


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, one struct column each, so they share micro-batches and a checkpoint."""
    combined_df, *other_dfs = (
        df.select(struct("*").alias(name)) for name, df in streams.items()
    )
    for df in other_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Split a `multiplex_streams` micro-batch into one DataFrame per input stream."""
    return [
        batch_df.where(col(name).isNotNull()).select(f"{name}.*")
        for name in batch_df.columns
    ]
