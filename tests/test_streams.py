"""Streams over several micro-batches: late data, restarts, crashes and changes of model."""

import contextlib
import functools
import inspect
import json
import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    add_parquet_file,
    assert_rows,
    at,
    create_df,
    make_payment,
    collect_rows,
    run_sql,
    serialize_payment,
)
from tillwatch import schemas
from tillwatch.errors import (
    MissingInputError,
    TillwatchError,
    UnsafeOutputError,
    UntrainableError,
)
from tillwatch.jobs.end_to_end import features_train_score, start_live_streams
from tillwatch.jobs.replay import FaultInjectingTable
from tillwatch.jobs.rollout import release_model
from tillwatch.models.scoring import LogisticModel
from tillwatch.models.store import (
    load_model,
    publish_model,
    list_published_versions,
    save_model,
)
from tillwatch.plans.feature_streams import (
    JOB_FEATURE_STREAM_SQL,
    STREAM_LATE_DATA_UPSERT_SQL,
    stream_late_data_upsert,
)
from tillwatch.plans.predictions import STREAM_FRAUD_DASHBOARD_SQL
from tillwatch.plans.scoring import stream_online_model_update
from tillwatch.plans.spend import STREAM_RUNNING_USER_SPEND_SQL
from tillwatch.sources import storage
from tillwatch.sources.dataset import get_table_path
from tillwatch.sources.tables import BatchTable, KeyedTable, VersionedTable
from tillwatch.sources.topics import BACKLOG, CATCH_UP, Intake, open_topic
from tillwatch.streaming import (
    alerts,
    archive,
    features,
    holds,
    learning,
    monitoring,
    runner,
    scoring,
)
from tillwatch.streaming.ledger import Ledger
from tillwatch.streaming.metrics import MetricsTable
from tillwatch.streaming.runner import STREAM_SETTINGS, await_all, running
from tillwatch.streaming.state import MAX_RETAINED_BATCH_STATES, Handover

ONE_FILE_PER_BATCH = Intake("earliest", drain=True, batch_limit=1)


class StreamHarness:
    """A stream with its topic, output and checkpoint, run to the end after each delivery."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.sent = 0
        self.source = f"{folder}/topic"
        self.output = f"{folder}/output"
        self.checkpoint = f"{folder}/checkpoint"
        (folder / "topic").mkdir()

    def send(self, *payments):
        rows = [
            (0, self.sent + n, at(), serialize_payment(payment))
            for n, payment in enumerate(payments)
        ]
        self.sent += len(rows)
        add_parquet_file(self.source, rows, schemas.MESSAGE)

    def run(self, start, *payments, inputs=(), intake=BACKLOG, **options):
        if payments:
            self.send(*payments)
        locations = (self.source, *inputs, self.output, self.checkpoint)
        start(self.spark, *locations, intake=intake, **options).awaitTermination()

    def model(self, flags_above, version=1):
        model = LogisticModel(-float(flags_above), {"total_spend": 1.0}, version)
        save_model(self.spark, model, f"{self.folder}/model")
        return f"{self.folder}/model"

    def metrics(self):
        return MetricsTable(self.spark, f"{self.checkpoint}/metrics")

    def published(self):
        return [
            json.loads(row.value)
            for row in open_topic(self.output).read(self.spark).collect()
        ]

    def table(self, *columns):
        return self.spark.read.parquet(self.output).select(*columns)


@pytest.fixture
def job(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def crash_after(monkeypatch):
    """Run a stream in which a write fails just after its `nth` success; expect that failure."""

    def run(owner, method, stream, nth=1):
        write = getattr(owner, method)
        calls = iter(range(1, 1000))

        def write_and_crash(*arguments, **options):
            write(*arguments, **options)
            if next(calls) == nth:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(owner, method, write_and_crash)
            stream()

    return run


def test_open_windows_survive_restarts_and_closed_ones_take_no_more(job):
    run = functools.partial(job.run, features.start_feature_stream)
    run(make_payment("a", 10, at(1)), make_payment("z", 1, at(15, micros=-1)))
    assert not list((job.folder / "output").glob("[!_.]*"))
    run(make_payment("a", 20, at(2)), make_payment("z", 1, at(15)))
    run(
        make_payment("a", 40, at(3)),
        make_payment("c", None, at(6)),
        make_payment("n", 9, None),
    )
    run()
    run(make_payment("z", 1, at(25)))
    assert_rows(
        job.table("window_start", "user_id", "total_spend", "transaction_count"),
        [(at(0), "a", 30.0, 2), (at(5), "c", None, 1), (at(10), "z", 1.0, 1)],
    )
    batches = len(list((job.folder / "checkpoint" / "commits").glob("[0-9]*")))
    assert job.metrics().read().count() == 2 * batches
    assert_rows(
        job.metrics().totals(),
        [("ingestion", "records_ingested", 3.0), ("features", "avg_total_spend", 15.5)],
    )
    assert all(job.spark.conf.get(name, None) is None for name in STREAM_SETTINGS)


@pytest.mark.parametrize(
    ("tolerance", "total"), [(None, 1.0), (timedelta(hours=1), 3.0)]
)
def test_a_clock_far_ahead_closes_windows_unless_it_is_distrusted(
    job, tolerance, total
):
    intake = Intake("earliest", drain=True, clock_tolerance=tolerance)
    run = functools.partial(job.run, features.start_feature_stream, intake=intake)
    run(make_payment("a", 1, at(1)), make_payment("fast", 1, at(100_000)))
    run(make_payment("a", 2, at(2)), make_payment("z", 1, at(15)))
    assert_rows(job.table("user_id", "total_spend"), [("a", total)])


def test_a_crash_after_the_write_is_logged_and_repeats_nothing(job, caplog):
    job.send(
        make_payment("a", 10, at(1)),
        make_payment("z", 1, at(15)),
        make_payment("n", 1, None),
    )
    store = FaultInjectingTable(job.spark, job.output, schemas.FEATURE_ROW)

    def start():
        return features.start_feature_stream(
            job.spark,
            job.source,
            store,
            job.checkpoint,
            intake=BACKLOG,
            count_messages=True,
        )

    store.recovering(start)
    assert store.has_crashed and "Micro-batch 1" in caplog.text
    assert_rows(job.table("user_id", "total_spend"), [("a", 10.0)])
    assert_rows(
        job.metrics().totals().drop("stage"),
        [("messages_read", 3.0), ("records_ingested", 1.0), ("avg_total_spend", 10.0)],
    )


@pytest.mark.parametrize(
    "start", [features.start_feature_stream, archive.start_payment_archive]
)
def test_a_used_output_is_refused_with_a_fresh_checkpoint(job, start):
    add_parquet_file(job.output, [])
    for _ in range(2):
        with pytest.raises(UnsafeOutputError, match="checkpoint"):
            job.run(start, make_payment("a", 1, at()))


def test_checkpoints_and_outputs_of_other_streams_are_refused(job):
    job.run(archive.start_payment_archive, make_payment("a", 1, at()))
    used_output, job.output = job.output, f"{job.folder}/second-output"
    with pytest.raises(
        UnsafeOutputError, match="checkpoint of a payment archive stream"
    ):
        job.run(archive.start_dead_letter_stream)

    job.checkpoint = f"{job.folder}/second-checkpoint"
    job.run(archive.start_payment_archive)
    job.output = used_output
    with pytest.raises(UnsafeOutputError, match="not written from"):
        job.run(archive.start_payment_archive)


def test_an_archive_is_not_mistaken_for_a_topic(job):
    add_parquet_file(job.source, [make_payment("a", 1, at())])
    with pytest.raises(MissingInputError, match="no column value"):
        job.run(features.start_feature_stream)


def test_a_table_with_replaced_rows_is_not_streamed(job):
    dated = create_df(job.spark, [make_payment("a", 1, at())]).selectExpr(
        "*", "DATE '2026-09-21' AS day"
    )
    VersionedTable(job.spark, job.source).publish(dated, "day")
    job.source = f"archive:{job.source}"
    with pytest.raises(TillwatchError, match="cannot be streamed"):
        job.run(features.start_feature_stream)


def test_the_window_length_cannot_change_at_a_restart(job):
    job.run(features.start_feature_stream)
    with pytest.raises(UnsafeOutputError, match="only with window 0:05:00"):
        job.run(features.start_feature_stream, window=timedelta(minutes=1))


def test_a_micro_batch_whose_cached_rows_are_lost_gives_the_same_rows(
    job, odd_data, monkeypatch
):
    monkeypatch.setattr(runner, "cached", contextlib.nullcontext)
    job.source = get_table_path(odd_data, "transaction_events")
    job.run(features.start_feature_stream)
    assert_rows(
        job.table(*schemas.FEATURE_ROW.names), run_sql(odd_data, JOB_FEATURE_STREAM_SQL)
    )


def test_a_resend_is_recognised_after_a_restart(job):
    run = functools.partial(job.run, features.start_deduplicated_feature_stream)
    sent = [make_payment("a", 1, at(1), "e1"), make_payment("a", 10, at(1), None)]
    run(*sent)
    run(*sent, make_payment("a", 100, at(1), "e1"), make_payment("z", -1, at(60)))
    run(*sent[:1], make_payment("z", 1, at(15)))
    run(*sent)
    assert_rows(
        job.table("user_id", "total_spend", "transaction_count"), [("a", 121.0, 4)]
    )


def test_a_later_payment_joins_two_open_sessions_across_a_restart(job):
    run = functools.partial(job.run, features.start_session_stream)
    run(
        make_payment("a", 1, at(0)),
        make_payment("a", 2, at(10)),
        make_payment("b", 8, at(0)),
        make_payment("b", 8, at(5, micros=1)),
    )
    run(make_payment("a", 4, at(5)), make_payment("z", 1, at(25)))
    run()
    assert_rows(
        job.table("user_id", "first_time", "last_time", "total_spend"),
        [
            ("a", at(0), at(10), 7.0),
            ("b", at(0), at(0), 8.0),
            ("b", at(5, micros=1), at(5, micros=1), 8.0),
        ],
    )


def test_late_payments_revise_their_window_once_despite_a_retry(job, crash_after):
    run = functools.partial(job.run, features.start_revising_feature_stream)
    run(
        make_payment(None, 10, at(1)),
        make_payment(None, None, at(1)),
        make_payment("z", 1, at(5000)),
    )
    crash_after(KeyedTable, "upsert", lambda: run(make_payment(None, 20, at(2))))
    run(
        make_payment("n", 1, None), make_payment("unset clock", 2, at().replace(year=1))
    )
    revised = features.open_revised_feature_store(job.spark, job.output).read()
    assert_rows(
        revised.select("user_id", *schemas.FEATURES, "deliveries"),
        [
            (None, 30.0, 3, 15.0, 2),
            ("z", 1.0, 1, 1.0, 1),
            ("unset clock", 2.0, 1, 2.0, 1),
        ],
    )


def test_the_scorer_publishes_closed_windows_and_counts_the_unscorable(job):
    spent = [("a", 150), ("a", None), (None, 100), ("b", None)]
    payments = [make_payment(user, amount, at()) for user, amount in spent]
    job.run(
        scoring.start_scoring_stream,
        *payments,
        make_payment("z", 1, at(11)),
        inputs=[job.model(100)],
    )
    assert_rows(
        [message.values() for message in job.published()],
        [("a", 150.0, 2, 75.0, 1.0, [0.0, 1.0]), (100.0, 1, 100.0, 0.0, [0.5, 0.5])],
    )
    assert_rows(
        job.metrics().totals().drop("stage"),
        [
            ("records_ingested", 2.0),
            ("frauds_detected", 1.0),
            ("windows_unscored", 1.0),
        ],
    )


def test_a_window_keeps_its_verdict_when_a_retry_brings_a_new_model(job, crash_after):
    scores = f"{job.folder}/scores"
    run = functools.partial(job.run, scoring.start_scoring_stream, scores=scores)
    job.send(make_payment("a", 150, at()), make_payment("b", 150, at(11)))
    crash_after(BatchTable, "append", lambda: run(inputs=[job.model(100, version=1)]))
    run(make_payment("z", 1, at(22)), inputs=[job.model(200, version=2)])
    stored = scoring.open_score_table(job.spark, scores).read()
    versioned = stored.select("user_id", "prediction", "model_version")
    assert_rows(versioned, [("a", 1.0, 1), ("b", 0.0, 2)])
    verdicts = [
        (message["user_id"], message["prediction"]) for message in job.published()
    ]
    assert_rows(verdicts, [("a", 1.0), ("b", 0.0)])


@pytest.mark.parametrize(("follow_model", "version"), [(False, 1), (True, 2)])
def test_a_running_scorer_changes_its_model_only_if_asked_to(
    job, follow_model, version
):
    registry = f"{job.folder}/registry"
    scores = f"{job.folder}/scores"
    publish_model(job.spark, LogisticModel(0.0, {}, 1), registry)
    locations = (job.source, registry, job.output, job.checkpoint)
    query = scoring.start_scoring_stream(
        job.spark, *locations, intake=CATCH_UP, scores=scores, follow_model=follow_model
    )
    with running(query):
        publish_model(job.spark, LogisticModel(0.0, {}, 2), registry)
        job.send(make_payment("a", 1, at()), make_payment("z", 1, at(11)))
        query.processAllAvailable()
    assert_rows(
        scoring.open_score_table(job.spark, scores).read().select("model_version"),
        [(version,)],
    )


def test_a_recording_of_any_age_is_read_and_not_replayed_after_a_restart(job):
    job.source = f"jsonl:{job.source}"
    for name, minute in (("first", 0), ("second", 11), ("third", 22)):
        (job.folder / "topic" / name).write_bytes(
            b"\n" + serialize_payment(make_payment(name, 5, at(minute))) + b"\n{"
        )
        os.utime(job.folder / "topic" / name, (0, time.time() - 86_400 * minute))
        job.run(scoring.start_scoring_stream, inputs=[job.model(100)])
    counts = [
        (message["user_id"], message["transaction_count"])
        for message in job.published()
    ]
    assert_rows(counts, [("first", 1), ("second", 1)])


def test_sliding_windows_catch_a_spree_that_spans_restarts(job):
    run = functools.partial(
        job.run, scoring.start_sliding_scoring_stream, inputs=[job.model(100)]
    )
    run(make_payment("a", 60, at(4)))
    run(make_payment("a", 60, at(8)), make_payment("z", 1, at(18, 30)))
    assert [sent["window_start"] for sent in job.published()] == [
        "2026-09-21T00:03:30.000000"
    ]
    run(
        make_payment("a", 1, at(8, 30)),
        make_payment("late", 500, at(8, 29)),
        make_payment("z", 1, at(60)),
    )
    run()
    windows = [
        (message["window_end"], message["total_spend"]) for message in job.published()
    ]
    expected = [
        ("2026-09-21T00:08:30.000000", 120.0),
        ("2026-09-21T00:09:00.000000", 121.0),
    ]
    assert_rows(windows, expected)


def test_sliding_windows_around_midnight_count_repeats_and_nulls(job):
    scores, users = f"{job.folder}/scores", (None, "")
    options = {"inputs": [job.model(100)], "scores": scores}
    run = functools.partial(job.run, scoring.start_sliding_scoring_stream, **options)
    resent = [make_payment(user, 60, at(micros=-1), "e1") for user in users] * 2
    unscorable = make_payment("unknown", None, at()), make_payment(
        "timeless", 500, None
    )
    windows = [
        (at(-5, 30 * slides), user, 120.0, 3 if slides else 2, 60.0)
        for slides in range(10)
        for user in users
    ]

    def stored():
        rows = scoring.open_score_table(job.spark, scores).read()
        return rows.select(*schemas.WINDOW_KEY, *schemas.FEATURES)

    run(
        *resent,
        *(make_payment(user, None, at()) for user in users),
        *unscorable,
        make_payment("z", 1, at(10, 30)),
    )
    assert_rows(stored(), windows[:4])
    run(make_payment("z", 1, at(60)))
    assert_rows(stored(), windows)


def test_a_flagged_window_brings_all_its_payments_once(job):
    run = functools.partial(
        job.run, scoring.start_flagged_payment_stream, inputs=[job.model(100)]
    )
    run(
        make_payment(None, 60, at(), "first"),
        make_payment("a", 60, at(), "genuine"),
        make_payment(None, 1, at(1), "later"),
    )
    run(
        make_payment(None, 60, at(), "second"),
        make_payment(None, None, at(), "blank"),
        make_payment("z", 500, at(12)),
    )
    run(make_payment(None, 60, at(), "too late"))
    assert_rows(job.table("event_id"), [("first",), ("second",), ("blank",)])


@pytest.mark.parametrize("write", [(BatchTable, "append"), (Ledger, "append")])
def test_an_early_alert_comes_at_once_and_only_once(job, crash_after, write):
    run = functools.partial(job.run, alerts.start_early_alerts, threshold=100)
    run(
        make_payment("a", 60, at(3)),
        make_payment("a", 40, at(4)),
        make_payment("b", 90, at(1)),
    )
    crash_after(*write, lambda: run(make_payment("a", 41, at(1))))
    run()
    run(make_payment("a", 500, at(0)), make_payment("z", 500, at(15)))
    run(
        make_payment("b", 90, at(1)),
        make_payment("a", 500, at(0)),
        make_payment("z", 500, at(16)),
    )
    assert_rows(
        alerts.open_early_alert_table(job.spark, job.output).read(),
        [(at(0), "a", at(3), 101.0, 2, 2), (at(15), "z", at(15), 500.0, 1, 3)],
    )


def test_early_alerts_read_back_only_the_batches_of_a_window_that_has_just_crossed(job):
    run = functools.partial(job.run, alerts.start_early_alerts, threshold=100)
    run(make_payment("alerted", 101, at()), make_payment("below", 1, at()))
    for part in (job.folder / "checkpoint" / "payments").rglob("*.parquet"):
        part.write_text(
            "Unreadable on purpose, so that reading these payments back fails."
        )
    run(
        make_payment("alerted", 1, at()),
        make_payment("below", 1, at()),
        make_payment("new", 102, at()),
    )
    assert_rows(
        job.table("user_id", "spend_at_alert"), [("alerted", 101.0), ("new", 102.0)]
    )


@pytest.mark.parametrize(
    ("start", "time"),
    [
        (features.start_feature_stream, "window_start"),
        (features.start_deduplicated_feature_stream, "window_start"),
        (features.start_session_stream, "first_time"),
        (alerts.start_early_alerts, "window_start"),
        (scoring.start_flagged_payment_stream, "window_start"),
        (scoring.start_scoring_stream, "window_start"),
        (scoring.start_sliding_scoring_stream, "window_start"),
    ],
)
def test_payments_before_1970_are_not_late(job, start, time):
    times = {str(year): at().replace(year=year) for year in (1, 1900, 1969)}
    parameters = inspect.signature(start).parameters
    scores = f"{job.folder}/scores"
    options = {"inputs": [job.model(100)] if "model" in parameters else []}
    options |= {"scores": scores} if "scores" in parameters else {}
    job.send(*(make_payment(user, 2e4, old) for user, old in times.items()))
    job.run(start, make_payment("z", 1, at()), **options)
    stored = job.spark.read.parquet(options.get("scores", job.output))
    assert_rows(stored.groupBy("user_id").agg({time: "max"}), times.items())


def test_a_flush_publishes_the_open_windows_once_and_ends_the_stream(job):
    model = job.model(100)
    open_payments = [
        make_payment("b", 150, at(11)),
        make_payment("blank", None, at(11)),
    ]
    job.run(
        scoring.start_scoring_stream,
        make_payment("a", 1, at()),
        *open_payments,
        inputs=[model],
    )
    job.send(make_payment("unread", 1, at(11)))
    for _ in range(2):
        flushed = scoring.flush_open_windows(
            job.spark, job.checkpoint, model, job.output
        )
        assert_rows(
            flushed.select(*schemas.WINDOW_KEY, "prediction"), [(at(11), "b", 1.0)]
        )
    assert sorted(message["user_id"] for message in job.published()) == ["a", "b"]
    assert ("windows_unscored", 1.0) in collect_rows(
        job.metrics().totals().drop("stage")
    )
    with pytest.raises(UnsafeOutputError, match="flushed"):
        job.run(scoring.start_scoring_stream, inputs=[model])


def test_a_flush_needs_a_checkpoint_whose_last_batch_is_finished(job, crash_after):
    model = job.model(100)
    with pytest.raises(MissingInputError, match="no checkpoint"):
        scoring.flush_open_windows(job.spark, job.checkpoint, model, job.output)
    job.send(make_payment("a", 1, at()), make_payment("z", 1, at(11)))
    crash_after(
        BatchTable,
        "append",
        lambda: job.run(scoring.start_scoring_stream, inputs=[model]),
    )
    with pytest.raises(TillwatchError, match="unfinished"):
        scoring.flush_open_windows(job.spark, job.checkpoint, model, job.output)


def test_holds_stay_in_force_across_a_crash_and_end_on_time(job, crash_after):
    inputs = [job.model(100), f"{job.folder}/predictions"]
    run = functools.partial(job.run, holds.start_payment_holds, inputs=inputs)
    job.send(make_payment("a", 150, at(), "spree"))
    run(
        make_payment("a", 1, at(10, 29), "early"),
        make_payment("a", 1, at(10, 30), "first"),
    )
    job.send(
        make_payment("a", None, at(1450, 29), "last"),
        make_payment("a", 1, at(1450, 30)),
        make_payment("b", 1, at(20)),
    )
    crash_after(KeyedTable, "upsert", run)
    run(make_payment("a", 1, at(11), "late"))
    held = holds.open_held_payment_table(job.spark, job.output).read()
    assert_rows(
        held.select("event_id", "alert_count"), [("first", 1), ("last", 1), ("late", 1)]
    )


def test_a_device_or_place_is_unfamiliar_only_once_despite_a_retry(job, crash_after):
    history = add_parquet_file(
        job.folder / "history",
        [make_payment("a", 1, None, device=" TILL ", location=None)],
    )
    run = functools.partial(
        job.run, alerts.start_unfamiliar_payment_alerts, inputs=[history]
    )
    run(
        make_payment("a", 1, None),
        make_payment("a", 1, None, device="app"),
        make_payment("b", 1, None, device="app"),
    )
    job.send(
        make_payment("a", 1, None, device="App", location="Oster"),
        make_payment("b", 1, None, location=""),
    )
    crash_after(BatchTable, "append", run, nth=2)
    run(
        make_payment("a", 1, None, location="oster"),
        make_payment(None, 1, None, device="web"),
    )
    assert_rows(
        job.table("msg_offset", "new_device", "new_location"),
        [(1, True, False), (3, False, True), (4, True, False)],
    )


def test_learnt_habits_are_appended_once_to_plain_parquet(job, crash_after):
    history = add_parquet_file(
        job.folder / "history",
        [make_payment("a", 1, None, device="till", location=None)],
    )
    run = functools.partial(
        job.run, alerts.start_unfamiliar_payment_alerts, inputs=[history]
    )
    job.send(make_payment("a", 1, None, device="app", location=None))
    crash_after(BatchTable, "append", run, nth=2)
    run(
        *(
            make_payment("a", 1, None, device=device, location=None)
            for device in ("app", "web")
        )
    )
    learnt = job.spark.read.parquet(f"{job.checkpoint}/habits")
    assert_rows(learnt.select("name", "batch_id"), [("app", 0), ("web", 1)])


def test_an_appended_alert_holds_payments_on_the_days_after_its_window(job):
    inputs = [job.model(100), f"{job.folder}/predictions"]
    run = functools.partial(job.run, holds.start_payment_holds, inputs=inputs)
    spree = at().replace(hour=23, minute=55)
    run(
        make_payment("a", 150, spree, "spree"),
        make_payment("a", 1, spree + timedelta(minutes=11), "next day"),
    )
    run(make_payment("a", 1, spree + timedelta(days=1, minutes=10), "day after"))
    held = holds.open_held_payment_table(job.spark, job.output).read()
    assert_rows(
        held.select("event_id", "alert_count"), [("next day", 1), ("day after", 1)]
    )
    stored = job.spark.read.parquet(f"{job.checkpoint}/alerts")
    assert_rows(
        stored.where("batch_id >= 0").select("user_id", "window_start"), [("a", spree)]
    )


def test_holds_read_stored_payments_once_and_join_only_if_there_are_alerts(
    job, monkeypatch
):
    calls = []

    def noting(operator):
        def noted(rows, *others):
            calls.append((operator.__name__, bool(rows.inputFiles())))
            return operator(rows, *others)

        return noted

    for name in ("days_in", "held_payments"):
        monkeypatch.setattr(holds, name, noting(getattr(holds, name)))
    inputs = [job.model(100), f"{job.folder}/predictions"]
    job.run(
        holds.start_payment_holds,
        make_payment("a", 150, at()),
        make_payment("a", 1, at(11)),
        inputs=inputs,
    )
    assert calls == [("days_in", False), ("days_in", False), ("held_payments", True)]
    assert holds.open_held_payment_table(job.spark, job.output).read().count() == 1


@pytest.mark.parametrize("restarts", [False, True])
def test_new_alerts_hold_earlier_repeats_and_null_amounts(job, crash_after, restarts):
    inputs = [job.model(100), f"{job.folder}/predictions"]
    run = functools.partial(job.run, holds.start_payment_holds, inputs=inputs)
    sprees = [
        make_payment(user, 150, at(minute)) for user in ("", None) for minute in (-1, 1)
    ]
    resent = [make_payment(user, None, at(20), "e1") for user in ("", "", None, " ")]
    job.send(
        *resent, *sprees, make_payment("", 1, None), make_payment("", 1, at(1450), "e2")
    )
    if restarts:
        crash_after(holds, "hold_periods", run)
    run()
    held = holds.open_held_payment_table(job.spark, job.output).read()
    assert_rows(
        held.select(
            "msg_offset", "event_id", "amount", "alert_count", "alert_window_start"
        ),
        [
            (0, "e1", None, 2, at(1)),
            (1, "e1", None, 2, at(1)),
            (9, "e2", 1.0, 1, at(1)),
        ],
    )


def test_a_checkpoint_with_keyed_alerts_is_refused(job):
    rows = job.spark.range(1)
    KeyedTable(job.spark, f"{job.checkpoint}/alerts", rows.schema, ["id"]).upsert(
        rows, 0
    )
    with pytest.raises(UnsafeOutputError, match="not an appended table"):
        job.run(
            holds.start_payment_holds,
            inputs=[job.model(100), f"{job.folder}/predictions"],
        )


def test_handovers_reuse_their_files_without_confusing_batches(job):
    handover = Handover(job.spark, job.checkpoint)
    last = 2 * MAX_RETAINED_BATCH_STATES
    for batch_id in range(last + 1):
        assert handover.already_left(batch_id) is None
        handover.leave(batch_id, (handover.receive(batch_id) or 0) + 1)
    assert handover.receive(last) == last
    assert (
        len(list((job.folder / "checkpoint" / "handover").iterdir()))
        == MAX_RETAINED_BATCH_STATES
    )
    with pytest.raises(MissingInputError, match="state of batch 0"):
        handover.receive(1)


def test_baseline_alerts_are_not_repeated_after_a_restart(job):
    usual = [make_payment("a", amount, None) for amount in (8, 8, 10, 12, 12)] + [
        make_payment("flat", 5, None)
    ] * 5
    history = add_parquet_file(job.folder / "history", usual)
    run = functools.partial(job.run, alerts.start_baseline_alerts, inputs=[history])
    run(
        make_payment("a", 16, at()),
        make_payment("a", 18, None),
        make_payment("flat", 999, at()),
        make_payment("new", 999, at()),
    )
    run(make_payment("a", 20, at()))
    assert_rows(job.table("msg_offset", "z_score"), [(1, 4.0), (4, 5.0)])


def test_a_case_grows_across_a_restart_and_genuine_traffic_closes_it(job):
    for minute, prediction in ((0, 1.0), (30, 1.0), (70, 0.0), (71, 1.0)):
        value = json.dumps(
            {"user_id": "a", "total_spend": minute, "prediction": prediction}
        )
        add_parquet_file(
            job.source, [(0, minute, at(minute), value.encode())], schemas.MESSAGE
        )
        job.run(alerts.start_alert_cases)
        if minute >= 70:
            assert_rows(job.table("*"), [("a", at(0), at(30), 2, 30.0, None)])


def test_latest_skips_only_the_files_of_the_first_start_whatever_their_age(job):
    from_latest = Intake("latest", drain=True)
    run = functools.partial(job.run, archive.start_payment_archive, intake=from_latest)
    run(make_payment("before", 1, at()))
    job.send(make_payment("while stopped", 1, at()))
    for part in (job.folder / "topic").iterdir():
        os.utime(part, (0, time.time() - 86_400))
    run()
    run()
    assert_rows(job.table("user_id"), [("while stopped",)])
    assert (job.folder / "output" / "event_day=2026-09-21").is_dir()


def test_a_replay_does_not_need_its_deliveries_to_appear_at_once(
    spark, odd_data, monkeypatch
):
    rename = storage.move

    def move_file_by_file(session, source, target):
        storage.make_dirs(session, target)
        for part in storage.glob(session, f"{source}/part-*"):
            rename(session, part, f"{target}/{part.rpartition('/')[2]}")
            for query in session.streams.active:
                query.processAllAvailable()

    monkeypatch.setattr(storage, "move", move_file_by_file)
    expected = run_sql(odd_data, STREAM_LATE_DATA_UPSERT_SQL)
    assert_rows(stream_late_data_upsert(spark, odd_data), expected)


def test_running_spend_survives_a_retry_however_the_topic_is_cut(
    job, odd_data, crash_after
):
    job.source = get_table_path(odd_data, "transaction_events")
    run = functools.partial(
        job.run, monitoring.start_running_spend, intake=ONE_FILE_PER_BATCH
    )
    crash_after(KeyedTable, "upsert", run)
    run()
    table = monitoring.open_running_spend_table(job.spark, job.output)
    assert table.batch_ids() == [0, 1]
    assert_rows(table.read(), run_sql(odd_data, STREAM_RUNNING_USER_SPEND_SQL))


@pytest.mark.parametrize("nth", [1, 2, 3])
def test_the_dashboard_survives_a_retry_however_the_topic_is_cut(
    job, odd_data, crash_after, nth
):
    job.source = get_table_path(odd_data, "prediction_events")
    run = functools.partial(
        job.run, monitoring.start_fraud_dashboard, intake=ONE_FILE_PER_BATCH
    )
    crash_after(KeyedTable, "upsert", run, nth)
    run()
    table = monitoring.open_dashboard_table(job.spark, job.output)
    assert_rows(table.read(), run_sql(odd_data, STREAM_FRAUD_DASHBOARD_SQL))


def test_heavy_user_counters_resume_and_count_a_retry_once(job, crash_after):
    run = functools.partial(job.run, monitoring.start_heavy_user_stream, share=0.25)
    run(*(make_payment(user, 1, None) for user in ["a", "a", "b", None]))
    crash_after(
        BatchTable,
        "append",
        lambda: run(make_payment("a", 1, None), make_payment("c", 1, None)),
    )
    run()
    assert_rows(
        monitoring.read_latest_heavy_hitters(job.spark, job.output), [("a", 3, 5)]
    )


def test_each_batch_of_matching_reviews_gives_one_new_model_version(job, crash_after):
    windows = [
        (at(), at(5), f"u{number}", 50.0 * number, 1, 50.0 * number)
        for number in range(40)
    ]
    store = add_parquet_file(job.folder / "store", windows, schemas.FEATURE_ROW)
    initial = f"{job.folder}/initial"
    save_model(job.spark, LogisticModel(-3.0, {"total_spend": 0.0}, 7), initial)
    run = functools.partial(
        job.run, learning.start_model_updates, inputs=[store, initial]
    )

    add_parquet_file(
        job.source, [(n, f"u{n}", at(), 1, at(60)) for n in range(20)], schemas.REVIEW
    )
    crash_after(Handover, "leave", run)
    crash_after(learning, "publish_model", run)
    run()
    assert load_model(job.spark, job.output).intercept > 0
    add_parquet_file(job.source, [(20, "nobody", at(), 0, at(60))], schemas.REVIEW)
    run()
    add_parquet_file(
        job.source,
        [(n, f"u{n}", at(), 0, at(60)) for n in range(21, 40)],
        schemas.REVIEW,
    )
    run()
    assert list_published_versions(job.spark, job.output) == [7, 8, 9]
    assert load_model(job.spark, job.output).weights["avg_amount"] < 0

    assert release_model(job.spark, initial, job.output) == 10
    add_parquet_file(job.source, [(40, "u0", at(), 0, at(60))], schemas.REVIEW)
    run()
    continued = load_model(job.spark, job.output)
    assert continued.version == 11 and -3.1 < continued.intercept < -3.0


def test_later_windows_are_scored_by_later_versions_of_the_learning_model(
    spark, odd_data
):
    scored = stream_online_model_update(spark, odd_data).orderBy("window_start")
    rows = collect_rows(scored.select("window_start", "user_id", "model_version"))
    versions = [version for *_, version in rows]
    assert len({row[:2] for row in rows}) == len(rows)
    assert versions == sorted(versions) and versions[0] == 7 < versions[-1]


def test_the_chain_scores_nothing_after_a_failed_training(job):
    job.send(make_payment("a", 1, at()), make_payment("z", 1, at(15)))
    with pytest.raises(UntrainableError):
        features_train_score(job.spark, job.source, job.output, f"{job.folder}/run")
    assert [path.name for path in (job.folder / "run" / "checkpoints").iterdir()] == [
        "features"
    ]


def test_one_live_stream_failing_stops_the_other(job, crash_after):
    store = f"{job.folder}/store"
    model = job.model(100)
    queries = start_live_streams(
        job.spark, job.source, store, model, job.output, job.checkpoint
    )

    def run():
        job.send(make_payment("a", 1, at()), make_payment("z", 1, at(15)))
        await_all(*queries)

    crash_after(BatchTable, "append", run)
    assert not any(query.isActive for query in queries)
