"""Tests for classification metrics against hand-computed values and MLlib's evaluators."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from classmill.operators import metrics, roc, run_log
from classmill.operators.labels import Classes
from classmill.plans.classification import summarize_predictions
from classmill.sources.tables import create_local_df
from tests import brute_force
from tests.support import collect_sorted_rows

PREDICTION_SCHEMA = "actual int, predicted int, score double"


@pytest.fixture(scope="module")
def by_hand(spark):
    labeled_scores = [
        (1, 0.9),
        (1, 0.8),
        (0, 0.8),
        (1, 0.4),
        (0, 0.4),
        (0, 0.3),
        (0, 0.2),
        (0, 0.6),
    ]
    return create_local_df(
        spark,
        [(actual, int(score > 0.5), score) for actual, score in labeled_scores],
        PREDICTION_SCHEMA,
    )


def test_report_and_summary_match_hand_computed_metrics(by_hand):
    expected = {"rows_tested": 8, "accuracy": 0.625, "f1": 53 / 84, "auc": 0.8}
    assert metrics.metrics_report(by_hand).first().asDict() == pytest.approx(expected)
    predictions_df = by_hand.selectExpr(
        "actual", "predicted", "array(1 - score, score) AS probability"
    )
    summary = summarize_predictions(
        predictions_df, Classes("int", [0, 1], [1, 1], [5, 3])
    )
    assert {name: summary[name] for name in expected} == pytest.approx(expected)
    assert summary["confusion_matrix"] == {
        "classes": [0, 1],
        "rows_by_actual": [[3, 2], [1, 2]],
    }
    assert summary["predicted_counts"] == [
        {"predicted": 0, "n": 4},
        {"predicted": 1, "n": 4},
    ]


@pytest.mark.parametrize(("rows", "accuracy"), [("actual = 1", 2 / 3), ("false", None)])
def test_undefined_metrics_are_none(by_hand, rows, accuracy):
    predictions_df = by_hand.where(rows).selectExpr(
        "actual", "predicted", "array(1 - score, score) AS probability"
    )
    summary = summarize_predictions(
        predictions_df, Classes("int", [0, 1], [1, 1], [0, 3])
    )
    assert (summary["accuracy"], summary["auc"]) == (accuracy, None)


def test_actual_only_and_predicted_only_classes_appear_in_confusion_matrix_and_score_zero(
    spark,
):
    df = create_local_df(
        spark,
        [(0, 0, None), (0, 2, None), (1, 0, None), (None, 3, None), (4, None, None)],
        PREDICTION_SCHEMA,
    )
    assert [n for _, _, n in collect_sorted_rows(metrics.confusion_matrix(df))] == [
        1,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [row[4:] for row in collect_sorted_rows(metrics.class_scores(df))] == [
        (0.5, 0.5, 0.5),
        (0, 0, 0),
        (0, 0, 0),
    ]
    assert collect_sorted_rows(metrics.prediction_distribution(df)) == [
        (0, 2),
        (2, 1),
        (3, 1),
    ]


def test_weighted_f1_matches_mllib(spark):
    df = spark.range(500).selectExpr(
        "double(id % 7 % 4) AS actual", "double(id * id % 11 % 5) AS predicted"
    )
    expected = MulticlassClassificationEvaluator(
        labelCol="actual", predictionCol="predicted"
    ).evaluate(df)
    assert metrics.weighted_f1(df).first().f1 == pytest.approx(expected)


@pytest.mark.parametrize(
    ("measure", "tolerance"), [(roc.roc_auc, 1e-12), (roc.approximate_roc_auc, 0.003)]
)
def test_auc_handles_clustered_scores_ties_and_single_class_runs(
    spark, many_partitions, measure, tolerance
):
    rng = np.random.default_rng(7)
    actual = (rng.random(20_000) < 0.05).astype(int)
    signal = actual + rng.normal(size=20_000)
    runs = {
        "bunched": (actual, 0.3 + 1e-9 * signal),
        "tied": (actual[:3000], np.round(signal[:3000])),
        "equal": (actual[:200], np.zeros(200)),
        "negatives": (np.zeros(5, int), signal[:5]),
        "positives": (np.ones(5, int), signal[:5]),
    }
    run_pdfs = [
        pd.DataFrame({"run": name, "actual": run[0], "score": run[1]})
        for name, run in runs.items()
    ]
    invalid_rows = [
        ("tied", 2, 0.5),
        ("tied", 1, math.nan),
        ("tied", 0, math.inf),
        ("tied", None, 0.5),
        ("none", 1, None),
    ]
    df = create_local_df(spark, invalid_rows, "run string, actual int, score double")
    df = df.union(spark.createDataFrame(pd.concat(run_pdfs)))
    metrics_by_run = {run: values for run, *values in measure(df, ["run"]).collect()}
    assert set(metrics_by_run) == set(runs)
    for name, (labels, scores) in runs.items():
        expected_auc = brute_force.auc(labels, scores) if np.ptp(labels) else None
        assert metrics_by_run[name] == pytest.approx(
            [labels.sum(), len(labels) - labels.sum(), expected_auc], abs=tolerance
        )


def test_roc_curve_has_one_point_per_distinct_score(by_hand, many_partitions):
    expected = [
        (0.2, 1, 1),
        (0.3, 1, 0.8),
        (0.4, 1, 0.6),
        (0.6, 2 / 3, 0.4),
        (0.8, 2 / 3, 0.2),
        (0.9, 1 / 3, 0),
    ]
    assert np.array(sorted(roc.roc_curve(by_hand).collect())) == pytest.approx(
        np.array(expected)
    )


def test_run_log_reports_handle_unknown_runs_and_missing_class_names(spark):
    schema = (
        "pred_id int, run_id int, actual int, predicted int, probability array<double>"
    )
    log_rows = [
        (1, 1, 0, 0),
        (2, 2, 1, 1),
        (3, 2, 2, 2),
        (4, 2, -1, None),
        (5, 3, 0, 0),
        (6, 3, 0, 0),
        (7, 9, 0, 0),
    ]
    predictions_df = create_local_df(spark, [(*row, None) for row in log_rows], schema)
    runs = [
        (1, "d", "KNN", ["no"]),
        (2, "d", "KNN", ["no", None]),
        (3, "d", "KNN", None),
        (4, "e", "KNN", None),
    ]
    runs = create_local_df(
        spark,
        runs,
        "run_id int, dataset_name string, model_name string, class_names array<string>",
    )
    preview_rows = (
        run_log.preview_predictions(predictions_df, runs, 3)
        .orderBy("pred_id")
        .collect()
    )
    assert [row.actual_name for row in preview_rows] == [
        "no",
        "1",
        "2",
        "-1",
        "0",
        "0",
        "0",
    ]
    assert preview_rows[3].predicted_name is None
    assert collect_sorted_rows(run_log.get_best_runs(predictions_df, runs)) == [
        ("d", 3, 2, "KNN", 2, 1.0)
    ]
