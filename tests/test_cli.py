"""Test the CLI in-process using the shared test Spark session."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import add_parquet_file, assert_rows, at, create_df, make_payment
from tillwatch import cli, schemas
from tillwatch.cli import options
from tillwatch.plans import get_query_catalog
from tillwatch.sources.tables import VersionedTable
from tillwatch.sources.topics import open_topic


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_all_queries_are_listed(capsys):
    assert cli.main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        get_query_catalog()
    )


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    names_by_page = {
        "README.md": cli.COMMANDS.keys() - {"query"},
        "docs/queries.md": get_query_catalog(),
    }
    for page, names in names_by_page.items():
        text = (root / page).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_parses_duration_and_timestamp_options():
    assert options.duration("30s") == timedelta(seconds=30)
    assert options.instant("2026-09-03") == datetime(2026, 9, 3, tzinfo=UTC)
    assert options.instant("2026-09-03T02:00+02:00") == datetime(2026, 9, 3, tzinfo=UTC)
    with pytest.raises(ValueError):
        options.duration("soon")


def test_end_to_end_pipeline_publishes_predictions_for_synthetic_payments(
    spark, tmp_path
):
    source_args = f"--source {tmp_path}/payments --start-at earliest --drain"
    commands = [
        f"publish-synthetic --topic {tmp_path}/payments --rows 2000 --start 2026-09-21",
        f"stream-features {source_args} --store {tmp_path}/store --checkpoint {tmp_path}/features",
        f"train --store {tmp_path}/store --model {tmp_path}/model",
        f"stream-scores {source_args} --model {tmp_path}/model --output {tmp_path}/predictions"
        f" --checkpoint {tmp_path}/scoring --window 5m",
    ]
    assert [cli.main(command.split()) for command in commands] == [0, 0, 0, 0]
    window_count = spark.read.parquet(f"{tmp_path}/store").count()
    assert open_topic(f"{tmp_path}/predictions").read(spark).count() == window_count > 0


def test_query_writes_results_to_output_table(spark, odd_data, tmp_path):
    args = [
        "--name",
        "label_threshold_sweep",
        "--data",
        odd_data,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["query", *args]) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 8


def test_query_accepts_table_path_and_date_overrides(spark, tmp_path):
    windows = [(at(day * 1440), at(day * 1440 + 5), "a", 8.0, 2, 4.0) for day in (0, 1)]
    add_parquet_file(tmp_path / "store" / "batch_id=3", windows, schemas.FEATURE_ROW)
    command = (
        f"query --name feature_drift --table feature_store={tmp_path}/store"
        f" --argument baseline_end=2026-09-22 --output {tmp_path}/drift"
    )
    assert cli.main(command.split()) == 0
    drift_df = spark.read.parquet(f"{tmp_path}/drift").select(
        "window_day", "stability_index"
    )
    assert_rows(drift_df, [(at(1440).date(), 0.0)] * 3)


@pytest.mark.parametrize(
    ("mistake", "complaint"),
    [
        ("", "No location was given for the table feature_store"),
        ("--table store=x", "store is not among"),
        ("--argument end=2026-09-22", "no parameter end"),
        ("--argument baseline_end=soon", "no valid value"),
    ],
)
def test_invalid_query_arguments_log_error_and_exit_nonzero(
    spark, caplog, mistake, complaint
):
    assert cli.main(["query", "--name", "feature_drift", *mistake.split()]) == 1
    assert complaint in caplog.text


def test_dropped_late_rows_are_logged(spark, tmp_path, caplog):
    command = (
        f"stream-features --source archive:{tmp_path}/payments --store {tmp_path}/store"
        f" --checkpoint {tmp_path}/checkpoint --start-at earliest --drain"
    )
    for minute, expected_warnings in ((60, 0), (0, 1)):
        add_parquet_file(tmp_path / "payments", [make_payment("a", 1, at(minute))])
        assert cli.main(command.split()) == 0
        assert caplog.text.count("dropped at least 1 late") == expected_warnings


def test_superseded_partitions_are_listed(spark, tmp_path, capsys):
    payments_df = create_df(spark, [make_payment("a", 1, at())]).selectExpr(
        "*", "DATE '2026-09-21' AS day"
    )
    for _ in range(2):
        VersionedTable(spark, str(tmp_path)).publish(payments_df, "day")
    assert cli.main(["show-superseded", "--table", str(tmp_path)]) == 0
    assert capsys.readouterr().out == f"{tmp_path}/table_version=1/day=2026-09-21\n"


def test_missing_store_logs_error_and_exits_nonzero(spark, tmp_path, caplog):
    assert (
        cli.main(
            ["train", "--store", f"{tmp_path}/store", "--model", f"{tmp_path}/model"]
        )
        == 1
    )
    assert "There is no data at" in caplog.text
