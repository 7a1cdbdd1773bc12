"""Run metrics reported by batch jobs."""

import json
import logging
from typing import Any

from pyspark.sql import SparkSession

from tillwatch.sources import storage

log = logging.getLogger(__name__)

# The leading underscore makes readers skip this file when scanning the table directory.
_METRICS_FILE = "_figures.json"


def record_metrics(spark: SparkSession, output: str, **metrics: Any) -> None:
    """Log the metrics and write them to the output directory."""
    storage.write_json(spark, f"{output}/{_METRICS_FILE}", metrics)
    log.info("%s", json.dumps({"output": output, **metrics}))


def read_metrics(spark: SparkSession, output: str) -> dict[str, Any]:
    """Return the metrics of the run that last wrote this output."""
    return storage.read_json(spark, f"{output}/{_METRICS_FILE}")
