"""Nightly job that propagates payment corrections to predictions and alerts."""

import functools
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    lit,
    nvl,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.defaults import ALERT_TOPIC, SCORING_WINDOW
from tillwatch.functions import times
from tillwatch.jobs.archive import read_corrections
from tillwatch.jobs.figures import record_metrics
from tillwatch.jobs.merging import merge_into
from tillwatch.models.scoring import FraudModel, score
from tillwatch.models.store import load_model
from tillwatch.operators.features import scoring_features
from tillwatch.operators.keyed import days_in, filter_by_keys, join_lookup
from tillwatch.operators.messages import encode_json
from tillwatch.schemas import WINDOW_KEY
from tillwatch.sources import storage
from tillwatch.sources.files import read_parquet, write_parquet
from tillwatch.sources.tables import VersionedTable, read_days, read_table
from tillwatch.sources.topics import open_topic
from tillwatch.sources.workspace import materialize

_TOUCHED = schemas.schema(
    schemas.WINDOW,
    user_id=schemas.STRING,
    previous_probability=schemas.DOUBLE,
    previous_prediction=schemas.DOUBLE,
)

_OUTCOME = schemas.schema(
    schemas.FEATURE_ROW,
    fraud_probability=schemas.DOUBLE,
    previous_probability=schemas.DOUBLE,
    alert_change=schemas.STRING,
)


def apply_corrections(
    spark: SparkSession,
    archive: str,
    exports: str,
    model: str,
    output: str,
    alerts: str | None = None,
    window: timedelta = SCORING_WINDOW,
) -> DataFrame:
    """Merge corrections into the archive, rescore the affected windows, and publish alert changes.

    The first run copies `archive` to `<output>/archive` and scores it into `<output>/predictions`;
    later runs update both tables. Raised and withdrawn alerts go to the topic `alerts`, by default
    `<output>/alerts`. A failed run is resumed first, and rerunning with the same changes as the
    previous run is a no-op. Returns the affected windows with their old and new scores.
    """
    storage.require_no_path_overlap(spark, output, archive, exports, model)
    alerts = alerts or f"{output}/alerts"
    run_args = (spark, archive, output, alerts, load_model(spark, model), window)
    changes, metrics = read_corrections(spark, exports)
    digest = list(
        changes.agg(
            count("*"), bit_xor(xxhash64(*_with_null_indicators(changes)))
        ).first()
    )
    digest_paths = storage.glob(spark, f"{output}/runs/*/changes.json")
    run = _CorrectionRun(
        *run_args,
        number=max((int(path.split("/")[-2]) for path in digest_paths), default=-1),
    )
    if digest_paths:
        run.finish()
    if (
        not digest_paths
        or storage.read_json(spark, f"{run.folder}/changes.json") != digest
    ):
        run = _CorrectionRun(*run_args, number=run.number + 1)
        write_parquet(changes, f"{run.folder}/changes")
        storage.write_json(spark, f"{run.folder}/changes.json", digest)
        run.finish()
    record_metrics(spark, output, run=run.number, **metrics)
    return run.outcome()


def _with_null_indicators(rows: DataFrame) -> list:
    """Return each column followed by its null indicator, for use as hash input.

    Hashing skips nulls, so rows such as `(x, null)` and `(null, x)` would otherwise collide.
    """
    return [expr for name in rows.columns for expr in (col(name), col(name).isNull())]


@dataclass(frozen=True)
class _CorrectionRun:
    """A resumable run for one change set. Each step is idempotent and writes a success marker."""

    spark: SparkSession
    original: str
    output: str
    alerts: str
    model: FraudModel
    window: timedelta
    number: int

    @property
    def folder(self) -> str:
        return f"{self.output}/runs/{self.number}"

    def finish(self) -> None:
        # Save the affected windows before the merge overwrites the rows that identify them.
        steps = {
            "scored": self._score_archive,
            "touched": self._find_touched,
            "merged": self._merge,
            "rescored": self._rescore,
            "compared": self._compare,
            "published": self._publish,
        }
        for name, step in steps.items():
            if not self._is_done(name):
                step()
                storage.write_json(self.spark, f"{self.folder}/{name}.json", True)

    def outcome(self) -> DataFrame:
        return self._read("outcome", _OUTCOME)

    def _score_archive(self) -> None:
        if not self._predictions.version():
            self._store_predictions(self._scored(self._payments()))

    def _find_touched(self) -> None:
        previous = self._predictions_around().select(
            *WINDOW_KEY,
            col("fraud_probability").alias("previous_probability"),
            col("prediction").alias("previous_prediction"),
        )
        write_parquet(
            join_lookup(self._windows, previous, WINDOW_KEY, "left"),
            f"{self.folder}/touched",
        )

    def _merge(self) -> None:
        changes = self._read("changes", schemas.TRANSACTION)
        merged_path = f"{self.output}/archive"
        merge_into(
            self._archive(),
            merged_path,
            changes,
            ["event_id"],
            "event_time",
            self._replaced,
        )

    def _rescore(self) -> None:
        affected_windows = self._read("touched", _TOUCHED)
        days = self._days
        payments = read_days(self.spark, self._archive(), schemas.TRANSACTION, days)
        start = times.window_start(col("event_time"), self.window)
        affected_payments = filter_by_keys(
            payments.withColumn("window_start", start), affected_windows, WINDOW_KEY
        )
        unchanged = join_lookup(
            self._predictions_around(), affected_windows, WINDOW_KEY, "left_anti"
        )
        self._store_predictions(
            unchanged.unionByName(self._scored(affected_payments)), days
        )

    def _compare(self) -> None:
        affected_windows = self._read("touched", _TOUCHED)
        current = self._predictions_around()
        new_pred, old_pred = (
            nvl(name, lit(0.0)) for name in ("prediction", "previous_prediction")
        )
        alert_change = when(new_pred > old_pred, "raised").when(
            new_pred < old_pred, "withdrawn"
        )
        joined = join_lookup(
            affected_windows, current.drop("window_end"), WINDOW_KEY, "left"
        )
        outcome = joined.withColumn("alert_change", alert_change.otherwise("unchanged"))
        write_parquet(outcome.select(*_OUTCOME.names), f"{self.folder}/outcome")

    def _publish(self) -> None:
        changed = self.outcome().where(col("alert_change") != "unchanged")
        open_topic(self.alerts, ALERT_TOPIC).publish(encode_json(changed), self.number)

    def _is_done(self, step: str) -> bool:
        return storage.exists(self.spark, f"{self.folder}/{step}.json")

    @functools.cached_property
    def _replaced(self) -> DataFrame:
        """Archived payments matching a changed id. Recomputed on retry, as the merge adds rows."""
        changes = self._read("changes", schemas.TRANSACTION)
        payments = self._payments().select("event_id", "user_id", "event_time")
        return materialize(
            filter_by_keys(payments, changes, ["event_id"]).distinct(), "replaced"
        )

    @functools.cached_property
    def _windows(self) -> DataFrame:
        """Windows that contain a replaced payment or an incoming change."""
        if self._is_done("touched"):
            return self._read("touched", _TOUCHED).select(*WINDOW_KEY, "window_end")
        changes = self._read("changes", schemas.TRANSACTION)
        payment_versions = changes.unionByName(self._replaced, allowMissingColumns=True)
        windows = scoring_features(payment_versions, self.window).select(
            *WINDOW_KEY, "window_end"
        )
        return materialize(windows, "touched-windows")

    @functools.cached_property
    def _days(self) -> list:
        return self._days_of(self._windows)

    @property
    def _predictions(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output}/predictions")

    def _archive(self) -> str:
        merged_table = VersionedTable(self.spark, f"{self.output}/archive")
        return merged_table.path if merged_table.version() else self.original

    def _payments(self) -> DataFrame:
        return read_table(self.spark, self._archive(), schemas.TRANSACTION)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/{name}", schema)

    def _scored(self, payments: DataFrame) -> DataFrame:
        scored = score(scoring_features(payments, self.window), self.model)
        return scored.select(*schemas.SCORED_WINDOW.names)

    def _store_predictions(self, scored: DataFrame, days: list | None = None) -> None:
        with_day = scored.withColumn("window_day", times.utc_day(col("window_start")))
        self._predictions.publish(with_day, "window_day", days)

    def _predictions_around(self) -> DataFrame:
        return read_days(
            self.spark, self._predictions.path, schemas.SCORED_WINDOW, self._days
        )

    @staticmethod
    def _days_of(windows: DataFrame) -> list:
        inclusive_end = times.add_duration(col("window_end"), -timedelta.resolution)
        days = sequence(
            times.utc_day(col("window_start")), times.utc_day(inclusive_end)
        )
        return days_in(windows.select(explode(days).alias("day")), "day")
