"""Tests for file I/O, table formats, topics and scratch directories."""

import csv
import gzip
import random
import uuid
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.support import (
    INF,
    NAN,
    add_parquet_file,
    assert_rows,
    at,
    create_df,
    make_payment,
    collect_rows,
    settings,
)
from tillwatch import schemas
from tillwatch.errors import MissingInputError, TillwatchError, UnsafeOutputError
from tillwatch.sources import files, storage, tables, topics, workspace
from tillwatch.sources.synthetic import DEVICES, LOCATIONS, generate_transactions

COUNT_SCHEMA = schemas.schema(key=schemas.STRING, count=schemas.LONG)

# Dummy broker addresses; the tests never connect to them.
BROKERS = "kafka://one:9092,two:9092?kafka.security.protocol=SSL"
BROKER_OPTIONS = {
    "kafka.bootstrap.servers": "one:9092,two:9092",
    "kafka.security.protocol": "SSL",
}


def create_failing_df(spark):
    return spark.range(3).select(
        raise_error("disk full").cast("string").alias("key"), col("id").alias("count")
    )


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, tmp_path
):
    user_ids = ["", " ", " a ", 'a,"b"', '""', '"', "\\", '\\"', "#a", "ü", "null"]
    user_ids += ["a\nb", "a\rb", "a\r\nb"]
    rows = [
        (user_id, total, 1)
        for user_id, total in zip(user_ids, [INF, NAN, 0.1 + 0.2, 1e300] * 4)
    ]
    files.write_csv(create_df(spark, rows, schemas.USER_SPEND), str(tmp_path))
    assert_rows(
        files.read_csv(spark, str(tmp_path), schemas.USER_SPEND), rows, tolerance=0
    )

    actual_ids = []
    for part_file in tmp_path.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            actual_ids += [record["user_id"] for record in csv.DictReader(csv_file)]
    assert sorted(actual_ids) == sorted(user_ids)


def test_read_jsonl_returns_one_row_per_line_with_or_without_schema(spark, tmp_path):
    # All lines after the first are deliberately malformed.
    lines = ['{"key": "a", "count": 1}', '[{"key": "b"}]', '{"key": "c"', ""]
    (tmp_path / "rows.jsonl").write_text("\n".join(lines) + "\n")
    expected = [("a", 1)] + [(None, None)] * 3
    assert_rows(files.read_jsonl(spark, str(tmp_path), COUNT_SCHEMA), expected)
    assert_rows(files.read_jsonl(spark, str(tmp_path)).select("key", "count"), expected)


@pytest.mark.parametrize(("line_count", "is_spread"), [(10, False), (50_000, True)])
def test_read_jsonl_repartitions_large_unsplittable_file(
    spark, tmp_path, monkeypatch, line_count, is_spread
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    rng = random.Random(6)
    rows = [(rng.randbytes(20).hex(), i) for i in range(line_count)]
    lines = "".join(f'{{"key": "{key}", "count": {count}}}\n' for key, count in rows)
    (tmp_path / "the 100% recording.jsonl.gz").write_bytes(
        gzip.compress(lines.encode())
    )
    parsed_df = files.read_jsonl(spark, str(tmp_path), COUNT_SCHEMA)
    assert parsed_df.rdd.getNumPartitions() == (8 if is_spread else 1)
    assert_rows(parsed_df, rows)


@pytest.fixture(params=["mounted", "remote"])
def any_folder(request, spark, tmp_path):
    """Return a temp directory as a local path, or as a ViewFS URI to exercise remote storage code."""
    if request.param == "mounted":
        return str(tmp_path)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    cluster_name = uuid.uuid4().hex
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{cluster_name}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{cluster_name}/data"


def test_write_json_overwrites_atomically(spark, any_folder):
    path = f"{any_folder}/model/document.json"
    for version in (1, 2):
        storage.write_json(spark, path, {"version": version})
    with pytest.raises(TypeError):
        storage.write_json(spark, path, {"version": object()})
    assert storage.read_json(spark, path) == {"version": 2}


def test_read_table_raises_clear_error_for_missing_columns_or_path(spark, tmp_path):
    assert tables.read_table(spark, str(tmp_path), COUNT_SCHEMA).isEmpty()
    with pytest.raises(MissingInputError, match="no column key, count"):
        tables.read_table(
            spark, add_parquet_file(tmp_path, [], schemas.USER_SPEND), COUNT_SCHEMA
        )
    with pytest.raises(MissingInputError, match="no data at"):
        tables.read_table(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("output", ["in", "in/", "in/totals", ".", "x/../in"])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, output):
    storage.require_no_path_overlap(spark, f"{tmp_path}/in-totals", f"{tmp_path}/in")
    with pytest.raises(UnsafeOutputError):
        storage.require_no_path_overlap(
            spark, f"{tmp_path}/{output}", f"file:{tmp_path}/in"
        )


@pytest.mark.parametrize("replace", [files.replace_table, files.write_csv])
def test_refuses_to_overwrite_unrelated_files(spark, tmp_path, replace):
    (tmp_path / "notes.txt").write_text("keep")
    for output_path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(UnsafeOutputError):
            replace(create_df(spark, [], COUNT_SCHEMA), str(output_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_since_filters_by_date_and_prunes_earlier_partitions(spark, tmp_path):
    old_payment = make_payment("a", 1, at(micros=-1))
    new_payment = make_payment("a", 2, at())
    unpartitioned_path = add_parquet_file(
        tmp_path / "plain", [old_payment, new_payment, make_payment("a", 3, None)]
    )
    add_parquet_file(tmp_path / "divided" / "event_day=2026-09-19", [old_payment])
    add_parquet_file(tmp_path / "divided" / "event_day=2026-09-21", [new_payment])
    corrupt_partition = Path(
        add_parquet_file(tmp_path / "divided" / "event_day=2026-09-20", [old_payment])
    )
    next(corrupt_partition.iterdir()).write_text("made up for the test: no Parquet")
    for path in (unpartitioned_path, f"{tmp_path}/divided"):
        assert_rows(
            tables.read_since(spark, path, schemas.TRANSACTION, at().date()),
            [new_payment],
        )


def test_batch_table_append_is_idempotent_and_rewrites_incomplete_batch(
    spark, tmp_path
):
    table = tables.BatchTable(spark, str(tmp_path), COUNT_SCHEMA)
    add_parquet_file(tmp_path / "batch_id=2", [("half-written", 0)], COUNT_SCHEMA)
    for key in ("first", "retried"):
        table.append(create_df(spark, [(key, 1)], COUNT_SCHEMA), 2)
    assert_rows(table.read(), [("first", 1, 2)])
    assert_rows(tables.read_table(spark, table.path, COUNT_SCHEMA), [("first", 1)])


def test_versioned_table_keeps_previous_version_when_publish_fails(spark, tmp_path):
    table = tables.VersionedTable(spark, str(tmp_path))
    today = lit(at().date())
    add_parquet_file(
        tmp_path / "table_version=1" / "day=2026-01-01",
        [("half-written", 0)],
        COUNT_SCHEMA,
    )
    with pytest.raises(MissingInputError, match="no finished version"):
        tables.read_table(spark, table.path)
    assert (
        table.publish(
            create_df(spark, [("a", 1)], COUNT_SCHEMA).withColumn("day", today), "day"
        )
        == 1
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.publish(create_failing_df(spark).withColumn("day", today), "day")
    assert_rows(tables.read_table(spark, table.path, COUNT_SCHEMA), [("a", 1)])

    assert (
        table.publish(
            table.read().selectExpr("key", "count + 1 AS count", "day"), "day"
        )
        == 2
    )
    assert_rows(tables.read_table(spark, table.path, COUNT_SCHEMA), [("a", 2)])
    assert table.superseded_folders() == [f"{tmp_path}/table_version=1/day=2026-09-21"]
    with pytest.raises(MissingInputError, match="no column user_id"):
        tables.read_table(spark, table.path, schemas.USER_SPEND)


def test_versioned_table_refuses_to_publish_into_unversioned_table(spark, tmp_path):
    unversioned_path = add_parquet_file(tmp_path, [("a", 1)], COUNT_SCHEMA)
    with pytest.raises(UnsafeOutputError):
        tables.VersionedTable(spark, unversioned_path).publish(
            create_df(spark, [], COUNT_SCHEMA), "key"
        )


def test_upsert_keeps_latest_value_per_key_across_compactions_and_retries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_FOLDERS", 3)
    table = tables.KeyedTable(spark, str(tmp_path), COUNT_SCHEMA, ["key"])
    expected = {}
    rng = random.Random(2)
    batch_ids = [0, 1, 2, 3, 5, 6, 7, 8, 9, 12, 13, 14]
    for batch_id in batch_ids:
        updates = dict.fromkeys(rng.sample([None, "", *"abcdefgh"], 2), batch_id)
        table.upsert(create_df(spark, updates.items(), COUNT_SCHEMA), batch_id)
        table.upsert(create_failing_df(spark), batch_id)
        expected |= updates
    assert_rows(tables.read_table(spark, table.path), expected.items())
    assert table.batch_ids() == batch_ids
    live_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert len(live_dirs) <= 4
    assert (
        superseded_dirs
        == {folder.name for folder in tmp_path.glob("batches=*")} - live_dirs
    )


def test_file_backed_topic_assigns_unique_offsets_and_publishes_batches_idempotently(
    spark, tmp_path
):
    topic = topics.open_topic(str(tmp_path))
    values_df = spark.range(0, 5, numPartitions=2).select(lit(b"x").alias("value"))
    for batch_id in (0, 0, None):
        topic.publish(values_df, batch_id)
    partition_offsets = collect_rows(
        topic.read(spark).select("msg_partition", "msg_offset")
    )
    assert len(partition_offsets) == len(set(partition_offsets)) == 10


def test_kafka_source_subscribes_and_maps_records_to_message_schema(spark):
    kafka_df = spark.sql(
        """SELECT NULL AS key, X'7b7d' AS value, 'payments' AS topic, 3 AS partition,
                  42L AS offset, TIMESTAMP '2026-09-21T00:00:00Z' AS timestamp"""
    )
    mock_spark = mock.Mock()
    mock_spark.sparkContext.defaultParallelism = 64
    mock_reader = mock_spark.readStream.format.return_value
    mock_reader.options.return_value.load.return_value = kafka_df

    messages_df = topics.stream_messages(
        mock_spark, BROKERS, "unused", topics.Intake(batch_limit=500)
    )
    assert messages_df.columns == schemas.MESSAGE.names
    assert_rows(messages_df, [(3, 42, at(), b"{}")])
    mock_spark.readStream.format.assert_called_once_with("kafka")
    mock_reader.options.assert_called_once_with(
        **BROKER_OPTIONS,
        subscribe="transaction_events",
        minPartitions="64",
        startingOffsets="latest",
        maxOffsetsPerTrigger="500",
    )


def test_kafka_publish_writes_only_value_column():
    mock_df = mock.Mock()
    topics.open_topic(BROKERS.replace("?", "/alerts?")).publish(mock_df)
    assert mock_df.mock_calls == (
        mock.call.select("value")
        .write.format("kafka")
        .options(**BROKER_OPTIONS, topic="alerts")
        .save()
        .call_list()
    )


def test_synthetic_transactions_are_in_range_and_deterministic_per_seed(spark):
    rows = collect_rows(generate_transactions(spark, at(), rows=2000))
    event_ids, user_ids, amounts, devices, locations, event_times = zip(*rows)
    assert event_ids == tuple(f"e{i}" for i in range(2000))
    assert event_times == tuple(at() + timedelta(seconds=i) for i in range(2000))
    assert set(user_ids) == {f"u{i}" for i in range(1, 101)}
    assert (set(devices), set(locations)) == (set(DEVICES), set(LOCATIONS))
    assert all(
        50 <= amount <= 5000 and round(amount, 2) == amount for amount in amounts
    )
    assert collect_rows(generate_transactions(spark, at(), rows=50)) == rows[:50]
    assert (
        collect_rows(generate_transactions(spark, at(), rows=50, seed=1)) != rows[:50]
    )


def make_session(master, checkpoint_dir):
    spark = mock.Mock()
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_path_requires_checkpoint_dir_except_in_local_mode():
    assert workspace.new_scratch_path(
        make_session("yarn", "hdfs:/work/"), "x"
    ).startswith("hdfs:/work/")
    assert workspace.new_scratch_path(make_session("local[2]", None), "x")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(TillwatchError, match="spark.checkpoint.dir"):
            workspace.new_scratch_path(make_session(master, None), "x")


def test_temporary_scratch_removes_only_directories_created_in_its_scope(
    spark, any_folder
):
    df = create_df(spark, [("a", 1)], COUNT_SCHEMA)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": any_folder}):
            earlier_df = workspace.materialize(df, "earlier")
            with pytest.raises(KeyError), workspace.temporary_scratch(spark):
                assert_rows(workspace.materialize(df, "within"), df)
                raise KeyError
    (remaining_path,) = storage.glob(spark, f"{any_folder}/tillwatch/*")
    assert "earlier" in remaining_path
    assert_rows(earlier_df, df)


def test_temp_dir_cleanup_logs_unreachable_path_and_continues(spark, tmp_path, caplog):
    temp_dirs = storage.TempDirManager(spark)
    temp_dirs.new("unmounted:/scratch", "lost")
    add_parquet_file(temp_dirs.new(str(tmp_path), "rows"), [])
    temp_dirs.remove()
    assert not list(tmp_path.iterdir()) and "Could not remove unmounted:" in caplog.text
