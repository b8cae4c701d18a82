"""Tests for classifiers on small tables, covering class label edge cases and save/load round trips."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from classmill.models.group_regression import fit_per_group
from classmill.models.training import fit_classifier, load_classifier
from classmill.operators.encoding import DenseEncoder, SparseEncoder
from classmill.operators.examples import build_table_examples, build_vector_examples
from classmill.operators.prepare import Task
from classmill.operators.split import Split
from classmill.settings import KNN, MODEL_NAMES, REGRESSION, TREE, Settings
from classmill.sources.tables import create_local_df
from tests.brute_force import Logistic, Tree
from tests.support import collect_sorted_rows

TRAIN_ONLY_SPLIT = Split(ratio=1.0)
TASK = Task(["id"], "t")


@pytest.fixture(scope="module")
def with_untrained_class(spark):
    """Build examples where x determines the training label (``low`` or ``high``).

    Every test row is labeled ``unseen``, the most frequent class overall.
    """
    target_expr = f"CASE WHEN NOT {Split(0.5).trains(['id'])} THEN 'unseen' WHEN id < 70 THEN 'low' ELSE 'high' END AS t"
    return build_table_examples(
        spark.range(100).selectExpr("id", "id AS x", "id % 2 = 0 AS even", target_expr),
        TASK,
        Split(0.5),
    )


@pytest.mark.parametrize("model", MODEL_NAMES)
def test_loaded_model_predictions_match_fitted_model(
    spark, tmp_path, with_untrained_class, model
):
    classifier = fit_classifier(with_untrained_class, Settings(model, max_iter=15))
    classifier.save(spark, str(tmp_path))
    scoring_df = create_local_df(
        spark,
        [(1, 3.0, True), (2, 99.0, None), (3, None, False)],
        "id int, x double, even boolean",
    )
    predictions = collect_sorted_rows(
        load_classifier(spark, str(tmp_path)).score(scoring_df, ["id"])
    )
    assert predictions == collect_sorted_rows(classifier.score(scoring_df, ["id"]))
    assert classifier.classes.values == ["unseen", "low", "high"]
    assert [predicted for _, predicted, _ in predictions] == ["low", "high", "low"]
    assert all(
        probabilities[0] == 0 and sum(probabilities) == pytest.approx(1)
        for _, _, probabilities in predictions
    )


@pytest.mark.parametrize("model", MODEL_NAMES)
def test_single_class_is_always_predicted(spark, model):
    examples = build_table_examples(
        spark.range(30).selectExpr("id", "id AS x", "'only' AS t"), TASK
    )
    predictions_df = fit_classifier(examples, Settings(model)).test(examples)
    assert {row[1:] for row in collect_sorted_rows(predictions_df)} == {
        ("only", "only", (1.0,))
    }


@pytest.mark.parametrize(("positive", "sign"), [("only", 1), ("other", -1)])
def test_single_class_log_odds_are_finite(spark, positive, sign):
    df = spark.range(30).selectExpr("id", "id AS x", "'only' AS t")
    examples = build_table_examples(df, replace(TASK, positive=positive))
    assert dict(fit_classifier(examples).log_odds(spark).collect()) == {
        "(intercept)": sign * 37,
        "x": 0,
    }


@pytest.mark.parametrize("model", [REGRESSION, TREE])
def test_constant_features_predict_class_priors(spark, model):
    df = spark.range(40).selectExpr(
        "id", "double(NULL) AS x", "'same' AS c", "if(id < 30, 'a', 'b') AS t"
    )
    prediction = (
        fit_classifier(
            build_table_examples(df, TASK, TRAIN_ONLY_SPLIT), Settings(model)
        )
        .score(df, ["id"])
        .first()
    )
    assert prediction.probability == pytest.approx([0.75, 0.25])


def test_rejects_too_few_rows_and_invalid_targets(spark):
    df = spark.range(4).selectExpr("id", "id AS x", "string(id) AS t")
    with pytest.raises(ValueError, match="no training rows"):
        fit_classifier(build_table_examples(df.where("false"), TASK))
    with pytest.raises(ValueError, match="5 neighbours"):
        fit_classifier(build_table_examples(df, TASK, TRAIN_ONLY_SPLIT), Settings(KNN))
    with pytest.raises(ValueError, match="In 2 rows the target is no class"):
        build_table_examples(df.selectExpr("id", "x", "id / 2 AS t"), TASK)


def test_supports_high_cardinality_target(spark):
    df = spark.range(3000).selectExpr("id", "id DIV 2 AS x", "string(id DIV 2) AS t")
    classifier = fit_classifier(
        build_table_examples(df, TASK, TRAIN_ONLY_SPLIT), Settings(KNN, neighbors=2)
    )
    assert len(classifier.classes.values) == 1500
    assert (
        collect_sorted_rows(
            classifier.score(df.where("id > 2997"), ["t"]).drop("probability")
        )
        == [("1499", "1499")] * 2
    )


def test_saved_sparse_tree_matches_brute_force_on_signed_values(
    spark, tmp_path, many_partitions
):
    rng = np.random.default_rng(9)
    x = np.round(rng.normal(size=(1500, 12)), 2) * (rng.random((1500, 12)) < 0.4)
    y = np.digitize(x[:, 0] - x[:, 11] + rng.normal(size=1500) / 2, [-0.5, 0.5])
    indices = np.arange(12) * 195_000_000
    stored_mask = (x != 0) | (np.arange(12) == 3)
    vectors = [
        (n, int(y[n]), indices[row_mask].tolist(), x[n, row_mask].tolist())
        for n, row_mask in enumerate(stored_mask)
    ]
    df = create_local_df(
        spark,
        vectors,
        "id int, label int, indices array<int>, feature_values array<double>",
    )
    examples = build_vector_examples(
        df, ["id"], SparseEncoder.fit(df), TRAIN_ONLY_SPLIT
    )
    fit_classifier(examples, Settings(TREE, max_depth=3)).save(spark, str(tmp_path))
    predictions = sorted(
        load_classifier(spark, str(tmp_path)).score(df, ["id"]).collect()
    )
    assert np.array([row.probability for row in predictions]) == pytest.approx(
        Tree.fit(x, y, 3).shares(x)
    )


@pytest.mark.parametrize(
    "broken",
    [
        {"model": "Forest"},
        {"train_ratio": 1.0},
        {"reg_param": np.nan},
        {"neighbors": 0},
    ],
)
def test_rejects_invalid_settings(broken):
    with pytest.raises(ValueError, match=next(iter(broken))):
        Settings(**broken)


@pytest.mark.parametrize(
    ("k", "predicted", "shares"),
    [(1, 2, [1, 0, 0]), (2, 2, [1 / 2, 1 / 2, 0]), (3, 5, [1 / 3, 2 / 3, 0])],
)
def test_knn_breaks_ties_by_smallest_key_then_first_class(spark, k, predicted, shares):
    schema = "id int, features array<float>, label int"
    corners_df = create_local_df(
        spark, [(4, [2, 2], 7), (3, [0, 2], 5), (2, [2, 0], 5), (1, [0, 0], 2)], schema
    )
    examples = build_vector_examples(
        corners_df, ["id"], DenseEncoder(2), TRAIN_ONLY_SPLIT
    )
    classifier = fit_classifier(examples, Settings(KNN, neighbors=k))
    assert classifier.score(
        create_local_df(spark, [(0, [1, 1], None)], schema), ["id"]
    ).first() == (0, predicted, shares)


def test_sparse_encoder_keeps_only_indices_seen_in_training(spark, tmp_path):
    schema = "id int, label int, indices array<int>, feature_values array<double>"
    df = create_local_df(
        spark,
        [(n, n % 2, [2**31 - 2 if n % 2 else 5], [1.0]) for n in range(20)],
        schema,
    )
    examples = build_vector_examples(df, ["id"], SparseEncoder.fit(df))
    fit_classifier(examples, Settings(reg_param=0.1)).save(spark, str(tmp_path))
    classifier = load_classifier(spark, str(tmp_path))
    scoring_df = create_local_df(
        spark,
        [(0, None, [0, 5, 6], [9.0, 1.0, 9.0]), (1, None, [7, 2**31 - 2], [9.0, 1.0])],
        schema,
    )
    assert classifier.encoder.width == 2
    assert collect_sorted_rows(
        classifier.score(scoring_df, ["id"]).drop("probability")
    ) == [(0, 0), (1, 1)]


@pytest.mark.parametrize(
    "rows_per_task", [100_000, 100], ids=["within tasks", "heavy groups across tasks"]
)
def test_per_group_regression_converges_to_minimum_loss(spark, rows_per_task):
    rng = np.random.default_rng(8)
    groups = np.repeat(
        ["heavy", "separable", "small", "pair", "one class", "single"],
        [900, 300, 40, 2, 150, 1],
    )
    n_rows = len(groups)
    features = np.column_stack(
        [rng.lognormal(5, 2, n_rows), rng.normal(size=n_rows), np.full(n_rows, 0.1)]
    )
    labels = (
        features[:, 1] + rng.normal(size=len(groups)) * (groups != "separable") > 0.5
    )
    labels[groups == "pair"], labels[groups == "one class"] = [True, False], True
    df = spark.createDataFrame(
        pd.DataFrame({"group": groups, "label": labels, "numbers": features.tolist()})
    )
    df = df.union(df.selectExpr("NULL", "label", "numbers"))
    models_by_group = {
        row.group: row for row in fit_per_group(df, 3, 0.01, rows_per_task).collect()
    }
    train_sizes = {name: row.n_train for name, row in models_by_group.items()}
    assert train_sizes == {"heavy": 900, "separable": 300, "small": 40, "pair": 2}
    for name, row in models_by_group.items():
        x = features[groups == name]
        y = labels[groups == name].astype(int)
        loss = Logistic.binary(row.intercept, row.coefficients).objective(x, y, 0.01)
        assert loss < Logistic.fit(x, y, 0.01).objective(x, y, 0.01) + 1e-8
        assert row.coefficients[2] == 0
