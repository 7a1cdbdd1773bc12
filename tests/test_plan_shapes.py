"""Check scans, shuffles and pushdown in the physical plans the main queries use at scale."""

import re

import pytest

from tests.support import (
    add_parquet_file,
    assert_rows,
    at,
    create_df,
    run_sql,
    settings,
)
from tillwatch import schemas
from tillwatch.jobs import archive, corrections
from tillwatch.operators import keyed
from tillwatch.operators.labels import reviewed_windows
from tillwatch.operators.spend import user_spend
from tillwatch.plans import get_query_catalog
from tillwatch.plans.archive import MERGE_TRANSACTIONS_SQL
from tillwatch.sources import files, tables, workspace
from tillwatch.sources.dataset import load, get_table_path
from tillwatch.sources.topics import ARCHIVE_PREFIX, BACKLOG
from tillwatch.streaming.features import feature_store
from tillwatch.streaming.runner import await_termination
from tillwatch.streaming.scoring import start_sliding_scoring_stream


def get_plan_without_broadcast(df):
    """Return the physical plan with automatic broadcast joins disabled to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(df.sparkSession, conf):
        return df._jdf.queryExecution().executedPlan().toString()


def test_numeric_spend_uses_column_pruning_and_predicate_pushdown(spark, odd_data):
    plan = get_plan_without_broadcast(user_spend(load(spark, odd_data, "transactions")))
    assert "ReadSchema: struct<user_id:string,amount:double>" in plan
    assert "GreaterThan(amount,0.0)" in plan and "partial_sum" in plan


def test_string_amount_is_parsed_once(spark, odd_data):
    plan = get_plan_without_broadcast(
        user_spend(load(spark, odd_data, "raw_transactions"))
    )
    assert "ReadSchema: struct<user_id:string,amount:string>" in plan
    assert plan.count("RLIKE") == 1


@pytest.mark.parametrize(
    "name", ["label_threshold_sweep", "model_cutoff_report", "model_calibration"]
)
def test_unreviewed_windows_are_dropped_before_any_shuffle(spark, odd_data, name):
    plan = get_plan_without_broadcast(get_query_catalog()[name](spark, odd_data))
    assert plan.count("Exchange hashpartitioning") == 2
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi", plan.rpartition("hashpartitioning")[2]
    )


def test_feature_store_read_prunes_partitions_without_reviews(spark, tmp_path):
    window_starts = [at(1440 * day) for day in range(3)]
    windows = [
        (start, start, user, 1.0, 1, 1.0) for start in window_starts for user in "ab"
    ]
    feature_store(spark, str(tmp_path)).append(
        create_df(spark, windows, schemas.FEATURE_ROW), 0
    )
    for part_file in tmp_path.glob("batch_id=0/window_day=2026-09-22/*.parquet"):
        part_file.write_text("Unreadable on purpose, so that opening this day fails.")
    reviews_df = create_df(
        spark,
        [(1, "a", start, 1, at()) for start in window_starts[::2]],
        schemas.REVIEW,
    )
    days = [start.date() for start in window_starts[::2]]
    store_df = tables.read_days(spark, str(tmp_path), schemas.FEATURE_ROW, days)
    examples_df = reviewed_windows(store_df, reviews_df).select(*schemas.WINDOW_KEY)
    assert_rows(examples_df, [(start, "a") for start in window_starts[::2]])


def count_shuffles_above_scan(plan, scan_pattern):
    """Count the shuffles between the plan root and the scan matching `scan_pattern`."""
    lines = plan.splitlines()
    (scan_index,) = (
        index for index, line in enumerate(lines) if re.search(scan_pattern, line)
    )
    depth, shuffle_count = len(lines[scan_index]), 0
    for line in reversed(lines[: scan_index + 1]):
        node = line.lstrip(" :+-")
        if len(line) - len(node) < depth:
            depth = len(line) - len(node)
            shuffle_count = shuffle_count + node.startswith("Exchange")
    return shuffle_count


@pytest.mark.parametrize(
    ("broadcast_bytes", "in_place"), [(0, 1), (keyed.MAX_BROADCAST_BYTES, 0)]
)
def test_merge_parses_once_and_shuffles_full_target_rows_at_most_once(
    spark, odd_data, tmp_path, monkeypatch, broadcast_bytes, in_place
):
    source_path = get_table_path(odd_data, "transactions")
    output_path = f"{tmp_path}/merged"
    plans = []
    raw_rows = load(spark, odd_data, "raw_transactions").collect()

    def spy_write_parquet(df, path, *args):
        plans.append(get_plan_without_broadcast(df.select("*")))
        files.write_parquet(df, path, *args)
        for part_file in tmp_path.glob("exports-*/*.parquet"):
            part_file.write_text("Unreadable on purpose, so that a second pass fails.")

    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", broadcast_bytes)
    for module in (tables, workspace):
        monkeypatch.setattr(module, "write_parquet", spy_write_parquet)
    for run_index, (target_path, expected_shuffles) in enumerate(
        [(source_path, 1), (output_path, in_place)]
    ):
        exports_path = add_parquet_file(
            tmp_path / f"exports-{run_index}", raw_rows, schemas.RAW_EXPORT
        )
        merged_df = archive.merge_exports(spark, target_path, exports_path, output_path)
        assert (
            count_shuffles_above_scan(plans[-1], f"FileScan.*{re.escape(target_path)}")
            == expected_shuffles
        )
    expected = run_sql(odd_data, MERGE_TRANSACTIONS_SQL).drop_columns("merge_action")
    assert_rows(merged_df.drop("merge_action"), expected)


def test_sliding_scoring_stream_colocates_pane_copies_in_shuffle(
    spark, odd_data, tmp_path
):
    inputs = ARCHIVE_PREFIX + get_table_path(odd_data, "transactions"), get_table_path(
        odd_data, "fraud_models"
    )
    outputs = f"{tmp_path}/predictions", f"{tmp_path}/checkpoint"
    query = await_termination(
        start_sliding_scoring_stream(spark, *inputs, *outputs, intake=BACKLOG)
    )
    plan = query._jsq.explainInternal(False)
    shuffle_keys = [
        re.findall(r"(\w+)#", shuffle) for shuffle in re.findall("Exchange .*", plan)
    ]
    assert shuffle_keys == [["user_id", "day"], ["window", "user_id"]]
    assert "Sort" not in plan.partition("Exchange")[2]


def test_corrections_search_archive_and_read_new_scores_once(
    spark, odd_data, monkeypatch
):
    plans, days_in_calls = [], []

    def spy_write_parquet(df, path, *args, **kwargs):
        plans.append(get_plan_without_broadcast(df.select("*")))
        files.write_parquet(df, path, *args, **kwargs)

    def spy_days_in(df, column):
        days_in_calls.append(df)
        return keyed.days_in(df, column)

    def count_scans(location):
        return len(re.findall(f"FileScan.*{location}", "\n".join(plans)))

    for module in (corrections, tables, workspace):
        monkeypatch.setattr(module, "write_parquet", spy_write_parquet)
    monkeypatch.setattr(corrections, "days_in", spy_days_in)
    plans.append(
        get_plan_without_broadcast(
            get_query_catalog()["job_apply_corrections"](spark, odd_data)
        )
    )
    # Transaction scans: score, search, copy. Prediction scans: old scores, update, new scores.
    assert (
        count_scans("/transactions"),
        count_scans("/predictions/"),
        len(days_in_calls),
    ) == (3, 3, 1)
