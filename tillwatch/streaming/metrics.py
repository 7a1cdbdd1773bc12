"""Micro-batch metrics, written to a table and to the log."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from tillwatch import schemas
from tillwatch.operators.keyed import alias_columns
from tillwatch.sources import storage
from tillwatch.sources.files import require_input

log = logging.getLogger(__name__)

# Pipeline stage of each metric. `records_ingested` counts emitted rows, not messages.
STAGES = {
    "messages_read": "ingestion",
    "records_ingested": "ingestion",
    "avg_total_spend": "features",
    "windows_unscored": "features",
    "frauds_detected": "prediction",
}

# `weight` is the number of rows a mean was computed over, and null for counts.
METRIC = schemas.schema(
    batch_id=schemas.LONG,
    stage=schemas.STRING,
    metric=schemas.STRING,
    metric_value=schemas.DOUBLE,
    weight=schemas.LONG,
)

_COUNT_MARKER_COL = "is_tally"

# File systems limit the entries per directory, and old metrics can be expired by directory.
_BATCHES_PER_DIR = 10_000


@dataclass(frozen=True)
class MetricsTable:
    """A JSON table with one small file per micro-batch, overwritten on retry."""

    spark: SparkSession
    path: str

    def record(self, batch_id: int, **values: float) -> None:
        """Write and log one batch's metrics. Pass a mean's weight as `<metric>_weight`."""
        rows = [
            {
                "batch_id": batch_id,
                "stage": stage,
                "metric": metric,
                "metric_value": values[metric],
                "weight": values.get(f"{metric}_weight"),
            }
            for metric, stage in STAGES.items()
            if metric in values
        ]
        directory = f"{self.path}/from-{batch_id - batch_id % _BATCHES_PER_DIR:012d}"
        storage.write_json(self.spark, f"{directory}/batch-{batch_id:012d}.json", rows)
        log.info(
            "%s", json.dumps({"metrics": self.path, "batch_id": batch_id, **values})
        )

    def read(self) -> DataFrame:
        """Return one row per batch and metric."""
        require_input(self.spark, self.path)
        return self.spark.read.schema(METRIC).json(self.path, recursiveFileLookup=True)

    def totals(self, **periods: Column) -> DataFrame:
        """Aggregate each metric over all batches, or by periods derived from `batch_id`.

        Counts are summed. The mean spend is weighted by row count.
        """
        value = col("metric_value")
        weight = col("weight")
        weighted_mean = coalesce(
            try_divide(F.sum(value * weight), F.sum(weight)), lit(0.0)
        )
        total = when(count(weight) > 0, weighted_mean).otherwise(F.sum(value))
        grouped = self.read().groupBy(*alias_columns(periods), "stage", "metric")
        return grouped.agg(total.alias("metric_value"))


def with_count_markers(results_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Add a marker row per input message, so each micro-batch can count the messages it read.

    Spark's progress reports provide that count only after the commit, so a crash can lose it. This
    count is exact, at the cost of a second scan: nearly free on Parquet, a second fetch on Kafka.
    """
    return results_df.unionByName(
        messages_df.select(lit(True).alias(_COUNT_MARKER_COL)), allowMissingColumns=True
    )


def compute_batch_metrics(
    batch_df: DataFrame, **agg_exprs: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Return a micro-batch without its marker rows, and its metrics computed in a single pass.

    The aggregates must ignore marker rows, whose data columns are null. If the stream has count
    markers, the metrics include `messages_read`.
    """
    results_df = batch_df
    if _COUNT_MARKER_COL in batch_df.columns:
        results_df = batch_df.where(col(_COUNT_MARKER_COL).isNull()).drop(
            _COUNT_MARKER_COL
        )
        agg_exprs["messages_read"] = count(_COUNT_MARKER_COL)
    return results_df, batch_df.agg(*alias_columns(agg_exprs)).first().asDict()
