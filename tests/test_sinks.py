"""Tests for CSV exports, stored tables and shared storage."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from classmill.sinks import commits, csv_export, stored_table
from classmill.sinks.csv_export import export_predictions, read_export
from classmill.sinks.stored_table import StoredTable, sum_by_key
from classmill.sources.tables import create_local_df
from classmill.storage import materialize, shared_root, work_folder
from tests.support import collect_sorted_rows

# Synthetic strings that exercise CSV quoting, escaping and encoding.
EDGE_CASE_TEXTS = [
    " padded ",
    'a "quote", a comma',
    "l\nf",
    "cr\r\nlf",
    "c\rr",
    "back\\slash\\",
    '"',
    "#1",
    "é",
]


def test_export_round_trips_and_overwrites_previous_export(spark, tmp_path):
    rows = [
        (1, 7, 0, 1, [0.1 + 0.2, 1e-300]),
        (2, 7, None, None, None),
        (3, -8, 1, 1, [math.nan, None, -math.inf]),
        (4, 9, 1, 0, []),
    ]
    schema = "pred_id bigint, run_id bigint, actual int, predicted int, probability array<double>"
    predictions = create_local_df(spark, rows, schema)
    export_predictions(predictions.union(predictions), str(tmp_path), ["run_id"])
    files = list(
        Path(export_predictions(predictions, str(tmp_path), ["run_id"])).rglob("*.csv")
    )
    actual_df = read_export(spark, str(tmp_path), predictions.schema)
    assert repr(sorted(actual_df.collect())) == repr(predictions.collect())
    assert {file.parent.name for file in files} == {"run_id=7", "run_id=-8", "run_id=9"}
    assert {file.read_text().splitlines()[0] for file in files} == {
        "pred_id,Actual,Predicted,Probability"
    }


def test_overwrite_removes_stale_partitions_and_preserves_unrelated_files(
    spark, tmp_path
):
    predictions = spark.range(10).selectExpr(
        "id", "id % 5 AS run_id", "'a' AS predicted"
    )
    (tmp_path / "notes.txt").write_text("mine")
    export_predictions(predictions, str(tmp_path), ["run_id"])
    export_predictions(predictions.filter("id < 2"), str(tmp_path), ["run_id"])
    assert collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/predictions", header=True)
    ) == [("0", "a", 0), ("1", "a", 1)]
    unrelated_file = tmp_path / "other" / "predictions" / "kept.csv"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")
    with pytest.raises(FileExistsError):
        export_predictions(predictions, str(tmp_path / "other"))
    assert unrelated_file.read_text() == (tmp_path / "notes.txt").read_text() == "mine"


def test_mounted_export_writes_one_file_per_group_matching_partitioned_write(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n, n - 2 or None, text, [n / 7], text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "", None])
    ]
    schema = (
        "id int, run_id int, `a, b` string, probability array<double>, actual string"
    )
    predictions = create_local_df(spark, rows, schema)

    def export_and_read_files(output_dir: str) -> list[tuple[str, bytes]]:
        export_dir = Path(
            export_predictions(predictions, str(tmp_path / output_dir), ["run_id"])
        )
        assert (export_dir / "_SUCCESS").exists() and list(
            export_dir.parent.iterdir()
        ) == [export_dir]
        return sorted(
            (f"{file.parent.name}{file.suffix}", file.read_bytes())
            for file in export_dir.glob("*/*")
        )

    mounted_files = export_and_read_files("on disk")
    monkeypatch.setattr(
        csv_export, "mounted_path", lambda spark, path: None, raising=False
    )
    assert mounted_files == [
        file for file in export_and_read_files("elsewhere") if file[0].endswith(".csv")
    ]
    assert len(mounted_files) == len(rows)


def test_read_export_limits_partition_count_for_many_small_groups(spark, tmp_path):
    max_tasks = csv_export.TASKS_PER_CORE * max(
        2, spark.sparkContext.defaultParallelism
    )
    predictions = spark.range(50 * max_tasks).selectExpr("id", "id AS run_id")
    export_predictions(predictions, str(tmp_path), ["run_id"])
    actual_df = read_export(spark, str(tmp_path), predictions.schema)
    assert actual_df.rdd.getNumPartitions() <= max_tasks and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(predictions)
    export_predictions(predictions.filter("id < 0"), str(tmp_path), ["run_id"])
    assert read_export(spark, str(tmp_path), predictions.schema).isEmpty()


def test_export_preserves_class_names(spark, tmp_path):
    predictions = create_local_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "", None]), "id int, predicted string"
    )
    export_predictions(predictions, str(tmp_path))
    assert collect_sorted_rows(
        read_export(spark, str(tmp_path), predictions.schema)
    ) == collect_sorted_rows(predictions)


def test_stored_table_applies_committed_batches_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "BATCHES_PER_SNAPSHOT", 2)
    table = StoredTable(spark, str(tmp_path), sum_by_key(["key"]))

    def make_batch(n: int):
        return create_local_df(spark, [("all", n), (str(n), 1)], "key string, n bigint")

    with pytest.raises(FileNotFoundError):
        table.read()
    table.add(0, make_batch(1))
    table.add(1, make_batch(10))
    table.add(1, make_batch(10))
    with pytest.raises(PySparkException):
        table.add(
            2,
            make_batch(100).selectExpr(
                "key", "if(key = 'all', raise_error('made-up failure'), n) AS n"
            ),
        )
    assert table.next_batch() == 2
    table.add(2, make_batch(100))
    assert dict(table.read().collect()) == {"all": 111, "1": 1, "10": 1, "100": 1}
    input_dirs = {
        Path(file).parent.name.rpartition("-")[0] for file in table.read().inputFiles()
    }
    assert input_dirs == {"snapshot-00000001", "batch-00000002"}


def test_snapshot_interval_increases_as_append_only_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "BATCHES_PER_SNAPSHOT", 1)
    monkeypatch.setattr(stored_table, "BYTES_PER_BATCH", 5000)
    monkeypatch.setattr(commits, "MARKERS_PER_PAGE", 3)
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(10):
        table.add(
            batch_id,
            spark.range(5000 * batch_id, 5000 * (batch_id + 1), 1, 1).selectExpr(
                "xxhash64(id) AS value"
            ),
        )
    assert sorted(
        int(path.name.split("-")[1]) for path in tmp_path.glob("snapshot-*")
    ) == [0, 1, 3, 7]
    assert (
        table.read().distinct().count() == table.read().count() == 50_000
        and table.next_batch() == 10
    )


def test_checkpoints_and_work_dirs_use_shared_storage(spark):
    root = shared_root(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    materialized_df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.iterdir()) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert work_folder(spark, "a").startswith(root) and work_folder(
        spark, "a"
    ) != work_folder(spark, "a")


def test_shared_root_falls_back_to_local_warehouse_only_in_local_mode(spark):
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        conf = {"spark.sql.warehouse.dir": "file:/warehouse"}
        java_session = spark._jsparkSession
        return SimpleNamespace(
            sparkContext=context,
            conf=conf,
            _jvm=spark._jvm,
            _jsparkSession=java_session,
        )

    assert (
        shared_root(make_stub_session("local[2]"))
        == "file:/warehouse/classmill-checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_stub_session("yarn"))
