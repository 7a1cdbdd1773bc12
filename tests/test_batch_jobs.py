"""Test batch job outputs, idempotency and failure recovery."""

import csv
import json
from datetime import date

import pytest

from tests.support import (
    add_parquet_file,
    assert_rows,
    at,
    make_payment,
    collect_rows,
    run_sql,
    settings,
)
from tillwatch import schemas
from tillwatch.errors import UnsafeOutputError
from tillwatch.jobs import archive, corrections, feature_store, scoring, spend
from tillwatch.jobs.figures import read_metrics
from tillwatch.models.scoring import LogisticModel
from tillwatch.models.store import save_model
from tillwatch.plans import shared_sql as sql
from tillwatch.plans.archive import LOAD_RAW_TRANSACTIONS_SQL
from tillwatch.sources import storage
from tillwatch.sources.dataset import get_table_path
from tillwatch.sources.tables import VersionedTable, read_table
from tillwatch.sources.topics import open_topic


def make_export_row(user_id, amount, day=0, time="2026-09-21T00:00:00"):
    return ("e1", user_id, amount, "till", "Norby", time, at(day * 1440))


def count(data_dir, relation):
    return collect_rows(run_sql(data_dir, f"SELECT count(*) FROM {relation}"))[0][0]


def get_versions_by_day(spark, table_path, day):
    return dict(
        collect_rows(read_table(spark, table_path).select(day, "table_version"))
    )


def test_total_user_spend_overwrites_output_but_never_source(spark, tmp_path):
    source_path = add_parquet_file(
        tmp_path / "raw",
        [make_export_row("a", "5"), make_export_row("a", "x")],
        schemas.RAW_EXPORT,
    )
    output_path = add_parquet_file(
        tmp_path / "spend", [("stale", 1.0, 1)], schemas.USER_SPEND
    )
    for _ in range(2):
        assert_rows(
            spend.total_user_spend(spark, source_path, output_path), [("a", 5.0, 1)]
        )
    with pytest.raises(UnsafeOutputError):
        spend.total_user_spend(spark, source_path, str(tmp_path))


def test_preview_of_missing_table_warns_and_returns_no_rows(spark, tmp_path, caplog):
    preview_df = spend.preview_user_spend(spark, f"{tmp_path}/absent")
    assert (preview_df.columns[0], preview_df.count()) == ("row_no", 0)
    assert "no spend table" in caplog.text


def test_report_is_sorted_by_utf8_bytes_across_part_files(spark, tmp_path):
    users = [f"u{i}" for i in range(300)] + ["", "U1", "～", "😀"]
    lines = (json.dumps({"user_id": user, "amount": 2}) for user in users)
    (tmp_path / "lines.jsonl").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        spend.write_spend_report(spark, f"{tmp_path}/lines.jsonl", f"{tmp_path}/report")

    part_files = sorted((tmp_path / "report").glob("part-*"))
    reported_users = []
    for part_file in part_files:
        header, *records = csv.reader(
            part_file.read_text(encoding="utf-8").splitlines()
        )
        assert header == ["user_id", "total_spend", "transaction_count"]
        reported_users += [record[0] for record in records]
    assert len(part_files) > 1 and reported_users == sorted(users, key=str.encode)


def test_incremental_spend_resumes_from_first_unapplied_load(spark, tmp_path):
    export_rows = [
        make_export_row("a", "1", 0),
        make_export_row(None, "2", 0),
        make_export_row("a", "4", 1),
        make_export_row(None, "8", 3),
    ]
    source_path = add_parquet_file(tmp_path / "raw", export_rows, schemas.RAW_EXPORT)
    output_path = f"{tmp_path}/spend"
    day1, day2, day4 = (date(2026, 9, day) for day in (21, 22, 24))

    partial_df = spend.apply_spend_increments(
        spark, source_path, output_path, before=day2
    )
    assert_rows(partial_df, [("a", 1.0, 1, 1, day1), (None, 2.0, 1, 1, day1)])
    add_parquet_file(
        source_path, [make_export_row("a", "1000", 0.5)], schemas.RAW_EXPORT
    )
    for _ in range(2):
        totals_df = spend.apply_spend_increments(spark, source_path, output_path)
        assert_rows(totals_df, [("a", 1005.0, 3, 2, day2), (None, 10.0, 2, 2, day4)])
    assert spend.get_applied_load_days(spark, output_path) == [day1, day2, day4]
    full_refresh_df = spend.total_user_spend(spark, source_path, f"{tmp_path}/all")
    assert_rows(totals_df.select(full_refresh_df.columns), full_refresh_df)


def test_quarantine_preserves_raw_values(spark, tmp_path):
    rows = [
        make_export_row("a", " 7.50 "),
        make_export_row("a", "7,50"),
        make_export_row("a", "1", time="soon"),
    ]
    source_path = add_parquet_file(tmp_path / "raw", rows, schemas.RAW_EXPORT)
    for _ in range(2):
        archive.load_exports(spark, source_path, f"{tmp_path}/good", f"{tmp_path}/bad")
    assert_rows(
        read_table(spark, f"{tmp_path}/good").select("amount", "event_time"),
        [(7.5, at())],
    )
    quarantined_df = read_table(spark, f"{tmp_path}/bad")
    assert_rows(
        quarantined_df.select("amount_text", "event_time_text", "reject_reason"),
        [("7,50", "2026-09-21T00:00:00", "bad_amount"), ("1", "soon", "bad_time")],
    )


def test_deduplication_accounts_for_every_row(spark, odd_data, tmp_path):
    source_path = get_table_path(odd_data, "transactions")
    deduplicated_df = archive.deduplicate_archive(
        spark, source_path, f"{tmp_path}/kept", f"{tmp_path}/aside"
    )
    null_id_df = read_table(spark, f"{tmp_path}/aside")
    assert_rows(
        null_id_df, run_sql(odd_data, "FROM transactions WHERE event_id IS NULL")
    )
    total_copies = sum(row.copies for row in deduplicated_df.collect())
    assert total_copies + null_id_df.count() == count(odd_data, "transactions")


def test_merge_exports_is_idempotent(spark, odd_data, tmp_path):
    source_path, exports_path = (
        get_table_path(odd_data, name) for name in ("transactions", "raw_transactions")
    )
    first_run_df = archive.merge_exports(
        spark, source_path, exports_path, str(tmp_path)
    )
    second_run_df = archive.merge_exports(
        spark, str(tmp_path), exports_path, str(tmp_path)
    )
    assert_rows(second_run_df.drop("merge_action"), first_run_df.drop("merge_action"))
    rejected_sql = f"({LOAD_RAW_TRANSACTIONS_SQL}) WHERE reject_reason IS NOT NULL OR event_id IS NULL"
    assert read_metrics(spark, str(tmp_path))["rejected_changes"] == count(
        odd_data, rejected_sql
    )


def test_in_place_merge_rewrites_only_affected_partitions(spark, tmp_path):
    payments = [
        make_payment("a", 1, None, "e1"),
        make_payment("a", 1, at(-1), "e1"),
        make_payment("b", 2, at(-5000), "e2"),
    ]
    source_path = add_parquet_file(tmp_path / "plain", payments)
    table_path = f"{tmp_path}/archive"
    archive.merge_exports(
        spark,
        source_path,
        add_parquet_file(tmp_path / "none", [], schemas.RAW_EXPORT),
        table_path,
    )

    exports_path = add_parquet_file(
        tmp_path / "raw", [make_export_row("a", "9")], schemas.RAW_EXPORT
    )
    merged_df = archive.merge_exports(spark, table_path, exports_path, table_path)
    assert_rows(
        merged_df,
        [(*make_payment("a", 9, at(), "e1"), "updated"), (*payments[2], "kept")],
    )
    assert get_versions_by_day(spark, table_path, "event_day") == {
        date(2026, 9, 17): 1,
        date(2026, 9, 21): 2,
    }


def test_compaction_and_backfill_can_target_only_recent_partitions(spark, tmp_path):
    old_row, new_row = (
        (at(start), at(start + 5), "a", 1.0, 1, 1.0) for start in (-5, 0)
    )
    store_path = add_parquet_file(
        tmp_path / "store", [old_row, new_row], schemas.FEATURE_ROW
    )
    table_path = f"{tmp_path}/t"
    yesterday = date(2026, 9, 20)
    today = date(2026, 9, 21)
    feature_store.compact_store(spark, store_path, table_path)

    add_parquet_file(store_path, [old_row, new_row], schemas.FEATURE_ROW)
    compacted_df = feature_store.compact_store(
        spark, store_path, table_path, since=today
    )
    assert_rows(compacted_df, [(*old_row, 1, yesterday), (*new_row, 2, today)])

    payments_path = add_parquet_file(
        tmp_path / "archive",
        [make_payment("a", 7, at(-1)), make_payment("a", 7, at(1))],
    )
    backfilled_df = feature_store.backfill_store(
        spark, payments_path, table_path, table_path, since=today
    )
    assert_rows(
        backfilled_df, [(*old_row, "kept"), (*new_row[:3], 7.0, 1, 7.0, "updated")]
    )
    assert get_versions_by_day(spark, table_path, "window_day") == {
        yesterday: 1,
        today: 3,
    }


def test_backfill_and_compaction_can_be_rerun_in_place(spark, odd_data, tmp_path):
    payments_path = get_table_path(odd_data, "transactions")
    store_path = str(tmp_path)
    source_store_path = get_table_path(odd_data, "feature_store")
    first_run_df = feature_store.backfill_store(
        spark, payments_path, source_store_path, store_path
    )
    second_run_df = feature_store.backfill_store(
        spark, payments_path, store_path, store_path
    )
    assert_rows(second_run_df.drop("merge_action"), first_run_df.drop("merge_action"))

    compacted_df = feature_store.compact_store(spark, store_path, store_path)
    recompacted_df = feature_store.compact_store(spark, store_path, store_path)
    assert sum(row.copies for row in compacted_df.collect()) == first_run_df.count()
    assert_rows(
        recompacted_df.where("copies = 1").drop("copies"), compacted_df.drop("copies")
    )
    assert (tmp_path / "table_version=4" / "window_day=2026-09-04").is_dir()


def test_scoring_reports_scored_and_unscored_window_counts(spark, odd_data, tmp_path):
    store_path = get_table_path(odd_data, "feature_store")
    model_path = get_table_path(odd_data, "fraud_models")
    scored_df = scoring.score_store(spark, store_path, model_path, str(tmp_path))
    assert read_metrics(spark, str(tmp_path)) == {
        "windows_scored": scored_df.count(),
        "windows_unscored": count(
            odd_data, f"feature_store WHERE NOT {sql.HAS_USABLE_FEATURES}"
        ),
    }


def test_labelling_reports_unmatched_review_count(spark, odd_data, tmp_path):
    store_path = get_table_path(odd_data, "feature_store")
    reviews_path = get_table_path(odd_data, "window_reviews")
    feature_store.label_reviewed_windows(spark, store_path, reviews_path, str(tmp_path))
    unmatched_sql = f"""(FROM window_reviews WHERE label IN (0, 1))
                    ANTI JOIN {sql.EXAMPLES} USING (window_start, user_id)"""
    assert read_metrics(spark, str(tmp_path)) == {
        "unmatched_reviews": count(odd_data, unmatched_sql)
    }


def test_corrections_recover_from_crash_after_merge_without_duplicate_alerts(
    spark, tmp_path, monkeypatch
):
    payments = [
        make_payment("a", 500, at(-1), "e1"),
        make_payment("a", 60, at(), "e2"),
        make_payment("b", 500, at(), "e3"),
    ]
    archive_path = add_parquet_file(tmp_path / "archive", payments)
    model_path = f"{tmp_path}/model"
    exports_path = add_parquet_file(
        tmp_path / "raw", [make_export_row("a", "70")], schemas.RAW_EXPORT
    )
    output_path = f"{tmp_path}/out"
    save_model(spark, LogisticModel(-100.0, {"total_spend": 1.0}), model_path)
    original_merge = corrections.merge_into
    table_names = ("archive", "predictions")

    def merge_and_crash(*args):
        original_merge(*args)
        raise RuntimeError("power cut")

    def run_corrections():
        affected_df = corrections.apply_corrections(
            spark, archive_path, exports_path, model_path, output_path
        )
        messages = open_topic(f"{output_path}/alerts").read(spark).collect()
        payloads = (json.loads(message.value) for message in messages)
        alerts = sorted(
            (payload["window_start"], payload["alert_change"]) for payload in payloads
        )
        versions = [
            VersionedTable(spark, f"{output_path}/{name}").version()
            for name in table_names
        ]
        changes = collect_rows(
            affected_df.select("window_start", "total_spend", "alert_change")
        )
        return sorted(changes), alerts, versions

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power"):
        patch.setattr(corrections, "merge_into", merge_and_crash)
        run_corrections()
    changes, alerts, versions = run_corrections()
    assert changes == [(at(-1), None, "withdrawn"), (at(), 130.0, "raised")]
    assert [(start[11:16], change) for start, change in alerts] == [
        ("23:59", "withdrawn"),
        ("00:00", "raised"),
    ]
    assert run_corrections() == (changes, alerts, versions)

    add_parquet_file(
        exports_path, [make_export_row("a", "7", day=1)], schemas.RAW_EXPORT
    )
    changes, alerts, _ = run_corrections()
    assert changes == [(at(), 67.0, "withdrawn")] and len(alerts) == 3
    rescored_df = scoring.score_archive(
        spark, f"{output_path}/archive", model_path, f"{tmp_path}/all"
    )
    assert_rows(
        read_table(spark, f"{output_path}/predictions", schemas.SCORED_WINDOW),
        rescored_df,
    )


@pytest.mark.parametrize(
    "fails_after", [None, "touched", "merged", "rescored", "published"]
)
def test_corrections_handle_duplicates_and_nulls_after_failure_at_any_stage(
    spark, tmp_path, monkeypatch, fails_after
):
    replaced_rows = [
        *[make_payment(None, 60, at(-1), "e1")] * 2,
        make_payment("b", None, at(), "e1"),
    ]
    unchanged_rows = [make_payment("a", 60, at()), make_payment(None, 5, at(-1), "e2")]
    archive_path = add_parquet_file(
        tmp_path / "archive",
        [*replaced_rows, make_payment("c", 1, None, "e1"), *unchanged_rows],
    )
    export_rows = [
        *[make_export_row("a", "70")] * 2,
        ("e3", *make_export_row("a", "1")[1:]),
        make_export_row(None, "9"),
    ]
    exports_path = add_parquet_file(tmp_path / "raw", export_rows, schemas.RAW_EXPORT)
    model_path = f"{tmp_path}/model"
    output_path = f"{tmp_path}/out"
    original_write_json = storage.write_json
    save_model(spark, LogisticModel(-100.0, {"total_spend": 1.0}), model_path)

    def write_or_crash(spark, path, document):
        if path.endswith(f"/{fails_after}.json"):
            raise RuntimeError("power cut")
        original_write_json(spark, path, document)

    if fails_after:
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power"):
            patch.setattr(storage, "write_json", write_or_crash)
            corrections.apply_corrections(
                spark, archive_path, exports_path, model_path, output_path
            )
    affected_df = corrections.apply_corrections(
        spark, archive_path, exports_path, model_path, output_path
    )
    assert_rows(
        affected_df.select(
            *schemas.WINDOW_KEY, "total_spend", "transaction_count", "alert_change"
        ),
        [
            (at(-1), None, 5.0, 1, "withdrawn"),
            (at(), "a", 131.0, 3, "raised"),
            (at(), "b", None, None, "unchanged"),
        ],
    )
    expected_rows = [
        *unchanged_rows,
        make_payment("a", 70, at(), "e1"),
        make_payment("a", 1, at(), "e3"),
    ]
    assert_rows(
        read_table(spark, f"{output_path}/archive", schemas.TRANSACTION), expected_rows
    )
    assert open_topic(f"{output_path}/alerts").read(spark).count() == 2
