"""Tests for physical plans: column pruning, predicate pushdown, and scan, shuffle and job counts."""

import re
import uuid

import pytest

from classmill.operators import partitioning
from classmill.operators.examples import build_table_examples
from classmill.operators.prepare import Task
from classmill.operators.profile import category_domain
from classmill.queries import cleaning, evaluation, reading
from classmill.queries.datasets import OUTCOME_TASK, load_shipment_examples
from tests.support import (
    executed_plans,
    get_executed_plan,
    measure_row_io,
    shuffled_columns,
)


def get_file_scans(df, capsys) -> list[tuple[set[str], str]]:
    """Return the columns and pushed filters of each file scan."""
    df.explain("formatted")
    plan = capsys.readouterr().out
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    filters = re.findall(r"PushedFilters: (.*)", plan)
    return [
        (set(re.findall(r"(\w+):", schema)), pushed)
        for schema, pushed in zip(schemas, filters, strict=True)
    ]


def test_training_scan_prunes_columns_and_pushes_down_label_filter(
    spark, folder, capsys
):
    ((columns, filters),) = get_file_scans(
        load_shipment_examples(spark, folder, OUTCOME_TASK).train, capsys
    )
    assert columns == {"row_id", "outcome", *OUTCOME_TASK.features}
    assert "IsNotNull(outcome)" in filters


@pytest.mark.parametrize(
    ("query", "unread", "pushed"),
    [
        (cleaning.prepare_table, "remarks", "IsNotNull(outcome)"),
        (evaluation.per_class_f1, "probability", "IsNotNull(predicted)"),
        (evaluation.roc_auc, "predicted", "In(actual"),
    ],
)
def test_queries_scan_once_and_push_down_filters(
    spark, folder, capsys, query, unread, pushed
):
    ((columns, filters),) = get_file_scans(query(spark, folder), capsys)
    assert unread not in columns and pushed in filters


def test_job_count_is_independent_of_column_count(spark):
    def count_jobs(n_columns: int) -> int:
        numeric_exprs = [f"id % {i + 2} AS x{i}" for i in range(n_columns)]
        categorical_exprs = [f"string(id % {i + 2}) AS c{i}" for i in range(n_columns)]
        df = spark.range(200).selectExpr(
            "id", "id % 2 AS t", *numeric_exprs, *categorical_exprs
        )
        job_group = uuid.uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        build_table_examples(df, Task(["id"], "t", df.columns[2:]))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.range(1).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(20) == count_jobs(1)


@pytest.mark.parametrize(
    "query",
    [reading.csv_scan, reading.libsvm_scan, reading.excel_scan, reading.column_roles],
)
def test_small_uploads_are_scanned_once_without_shuffling_file_contents(
    spark, folder, tmp_path, monkeypatch, query
):
    small_uploads_df = spark.read.parquet(f"{folder}/uploads.parquet").filter(
        "length(file_bytes) < 15000"
    )
    small_uploads_df.write.parquet(f"{tmp_path}/uploads.parquet")
    monkeypatch.setattr(partitioning, "SMALL_BYTES_PER_CORE", 0)
    with executed_plans(spark) as plans:
        assert query(spark, str(tmp_path)).collect()
    assert sum(bool(re.search("ReadSchema:.*file_bytes", plan)) for plan in plans) == 1
    assert not any(
        columns & {"file_bytes", "lines", "line", "fragment"}
        for columns in shuffled_columns(plans)
    )


def test_classes_and_categories_are_counted_in_one_scan(spark, folder):
    shipments_df = spark.read.parquet(f"{folder}/shipments.parquet")
    with executed_plans(spark) as plans:
        build_table_examples(
            shipments_df, Task(["row_id"], "outcome", ["hub", "tracking_no"])
        )
    assert sum("Scan parquet" in plan for plan in plans) == 1
    assert any("category" in columns for columns in shuffled_columns(plans))


def test_category_domain_limits_values_per_partition_before_shuffle(spark):
    df = spark.range(0, 100_000, 1, 4).selectExpr(
        "string(id) AS unique", "string(id % 2) AS common"
    )
    assert measure_row_io(spark, category_domain(df, df.columns).collect)[1] < 2000


def test_reports_limit_and_aggregate_before_shuffle(spark, folder):
    preview_plan = get_executed_plan(evaluation.prediction_table(spark, folder))
    assert (
        re.search("WindowGroupLimit.*Partial", preview_plan)
        and preview_plan.count("Exchange hashpartitioning") == 1
    )
    assert get_executed_plan(evaluation.roc_auc(spark, folder)).count("Exchange") == 4
    binned_plan = get_executed_plan(evaluation.roc_auc_binned(spark, folder))
    assert binned_plan.count("Exchange") == 2 and "Generate" not in binned_plan
