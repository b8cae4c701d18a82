"""Test model-fitting queries against converged regressions, exhaustive-search trees and brute-force KNN."""

from dataclasses import astuple, replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from classmill.operators.prepare import Roles, Task
from classmill.queries import comparisons, jobs, reading_sql, regression, streams, trees
from classmill.queries import datasets as data
from classmill.queries.shared_sql import VALID_LINES_SQL, parsed_lines_sql
from tests import brute_force as exact
from tests.brute_force import DesignMatrix, Logistic, Tree
from tests.support import parametrize_queries, expected_sheet_rows

ROW_KEYS = ("upload_id", "row_no")


def design_from_encoded_rows(rows: pd.DataFrame, keys: list[str]) -> SimpleNamespace:
    rows = rows.sort_values(keys, ignore_index=True)
    train = exact.trains(rows[keys])
    y = rows.label.to_numpy(int)
    x = np.vstack(rows.features).astype(float)
    return SimpleNamespace(
        rows=rows, x=x, y=y, train=train, test=~train, classes=list(range(y.max() + 1))
    )


def select_feature_values(lines: pd.DataFrame, indices: np.ndarray) -> np.ndarray:
    """Build a dense matrix from parsed LIBSVM lines for the given feature indices, which must be sorted."""
    x = np.zeros((len(lines), len(indices)))
    for row, line in zip(x, lines.itertuples(), strict=True):
        selected = np.isin(line.places, indices)
        row[np.searchsorted(indices, np.array(line.places)[selected])] = np.array(
            line.feature_values
        )[selected]
    return x


def split_train_test(design) -> tuple[np.ndarray, ...]:
    return (
        design.x[design.train],
        design.y[design.train],
        design.x[design.test],
        design.y[design.test],
    )


def fit_reference_model(design, *penalty: float) -> Logistic:
    return Logistic.fit(*split_train_test(design)[:2], *penalty)


def accuracy_and_auc(y: np.ndarray, probs: np.ndarray) -> tuple[float, float]:
    return exact.accuracy(y, probs), exact.auc(y, probs[:, 1])


def late_probability_error(
    actual: pd.DataFrame, late: DesignMatrix, requests: pd.DataFrame
) -> float:
    """Return the mean absolute error of ``p_late`` against the reference model.

    Requests with unseen categories are excluded because they have no single correct prediction.
    """
    errors = np.abs(
        actual.p_late - fit_reference_model(late).shares(late.encode(requests))[:, 1]
    )
    return errors[late.all_seen(requests)].mean()


def binary_model(coefficients: pd.DataFrame, design: DesignMatrix) -> Logistic:
    by_term = coefficients.set_index("term").coefficient
    assert sorted(by_term.index) == sorted(["(intercept)", *design.terms])
    return Logistic.binary(by_term["(intercept)"], by_term[design.terms])


@pytest.fixture(scope="module")
def late(table):
    return DesignMatrix(table("shipments"), data.LATE_TASK, data.SHIPMENT_ROLES)


@pytest.fixture(scope="module")
def outcome(table):
    return DesignMatrix(table("shipments"), data.OUTCOME_TASK, data.SHIPMENT_ROLES)


@pytest.fixture(scope="module")
def handling(table):
    return DesignMatrix(table("shipments"), data.HANDLING_TASK, data.SHIPMENT_ROLES)


@pytest.fixture(scope="module")
def boards(table):
    return DesignMatrix(table("board_tests"), data.BOARD_FAILURE_TASK, data.BOARD_ROLES)


@pytest.fixture(scope="module")
def requests(table):
    return (
        table("score_requests")
        .drop_duplicates("request_id")
        .sort_values("request_id", ignore_index=True)
    )


@pytest.fixture(scope="module")
def sensors(table):
    rows = table("sensor_vectors")
    is_complete = rows.features.map(
        lambda vec: vec is not None and len(vec) == 32 and np.isfinite(vec).all()
    )
    return design_from_encoded_rows(rows[is_complete & rows.label.notna()], ["vec_id"])


@pytest.fixture(scope="module")
def uploaded(duck, table):
    """Build a design matrix from the labelled upload rows for each file format."""
    columns = [*ROW_KEYS, *data.RENEWAL_COLUMNS]
    csv_df = pd.DataFrame(
        duck.sql(reading_sql.RENEWAL_ROWS_SQL).fetchall(), columns=columns
    )
    excel_df = pd.DataFrame(
        expected_sheet_rows(table("uploads"), "train", data.RENEWAL_COLUMNS),
        columns=columns,
    )
    libsvm_df = duck.sql(
        f"FROM ({reading_sql.DENSE_VECTORS_SQL}) WHERE label >= 0 AND label = trunc(label)"
    ).df()
    return {
        "csv": DesignMatrix(csv_df, Task(ROW_KEYS, "renewed"), data.RENEWAL_ROLES),
        "excel": DesignMatrix(
            excel_df, Task(ROW_KEYS, "support_tier"), data.RENEWAL_ROLES
        ),
        "libsvm": design_from_encoded_rows(libsvm_df, ["upload_id", "line_no"]),
    }


def validate_and_get_probabilities(predictions: pd.DataFrame, design) -> np.ndarray:
    """Check that a job's keys, labels and predictions are consistent, then return its class probabilities."""
    keys = list(predictions.columns[:2])
    probs = np.vstack(predictions.probability)
    assert (
        predictions[keys].values.tolist()
        == design.rows.loc[design.test, keys].values.tolist()
    )
    assert predictions.actual.tolist() == [
        design.classes[index] for index in design.y[design.test]
    ]
    assert predictions.predicted.tolist() == [
        design.classes[index] for index in probs.argmax(axis=1)
    ]
    assert probs.sum(axis=1) == pytest.approx(1)
    return probs


@pytest.mark.parametrize(
    ("query", "file_format", "number", "floor"),
    [
        (jobs.csv_logreg_job, "csv", "row_no", 0.73),
        (jobs.excel_logreg_job, "excel", "row_no", 0.68),
        (jobs.libsvm_logreg_job, "libsvm", "line_no", 0.78),
    ],
)
def test_logreg_jobs_match_reference_model(
    result, uploaded, file_format, number, floor
):
    design = uploaded[file_format]
    probs = validate_and_get_probabilities(result.by("upload_id", number), design)
    assert (
        np.abs(probs - fit_reference_model(design).shares(design.x[design.test])).mean()
        < 0.02
    )
    assert exact.accuracy(design.y[design.test], probs) > floor


@pytest.mark.parametrize(
    ("query", "file_format", "number", "floor"),
    [
        (jobs.csv_tree_job, "csv", "row_no", 0.68),
        (jobs.excel_tree_job, "excel", "row_no", 0.60),
        (jobs.libsvm_tree_job, "libsvm", "line_no", 0.67),
    ],
)
def test_tree_jobs_match_reference_tree(result, uploaded, file_format, number, floor):
    x, y, x_test, y_test = split_train_test(uploaded[file_format])
    probs = validate_and_get_probabilities(
        result.by("upload_id", number), uploaded[file_format]
    )
    assert len(np.unique(probs, axis=0)) <= 32
    expected_accuracy = exact.accuracy(y_test, Tree.fit(x, y, 5).shares(x_test))
    assert (
        floor
        < exact.accuracy(y_test, probs)
        == pytest.approx(expected_accuracy, abs=0.07)
    )


@parametrize_queries(jobs.excel_knn_job)
def test_excel_knn_job_matches_brute_force(result, uploaded):
    design = uploaded["excel"]
    actual = result.by(*ROW_KEYS)
    probs = exact.knn_probabilities(*split_train_test(design)[:3])
    assert actual.predicted.tolist() == [
        design.classes[index] for index in probs.argmax(axis=1)
    ]
    assert actual.probability_class_1.tolist() == probs[:, 1].tolist()


@parametrize_queries(jobs.classify_table)
def test_classify_table_matches_reference_confusion_matrix(result, outcome):
    actual, (_, _, x_test, y_test) = result.by("actual", "predicted"), split_train_test(
        outcome
    )
    predicted = fit_reference_model(outcome).shares(x_test).argmax(axis=1)
    assert len(actual) == len(outcome.classes) ** 2
    assert (
        actual.groupby("actual").n.sum().to_dict()
        == outcome.rows.outcome[outcome.test].value_counts().to_dict()
    )
    for cell in actual.itertuples():
        in_cell = (y_test == outcome.classes.index(cell.actual)) & (
            predicted == outcome.classes.index(cell.predicted)
        )
        assert abs(cell.n - in_cell.sum()) <= 0.01 * len(y_test)


@parametrize_queries(jobs.classify_vectors)
def test_classify_vectors_runs_all_three_models(result, sensors):
    x, y, x_test, y_test = split_train_test(sensors)
    actual = result.by("vec_id")
    predicted = {
        name: rows.predicted.to_numpy() for name, rows in actual.groupby("model_name")
    }
    assert (
        predicted["KNN"] == exact.knn_probabilities(x, y, x_test).argmax(axis=1)
    ).all()
    assert (
        exact.accuracy(
            predicted["Logistic Regression"],
            fit_reference_model(sensors).shares(x_test),
        )
        >= 0.97
    )
    assert (predicted["Logistic Regression"] == y_test).mean() > 0.80
    expected_tree_accuracy = exact.accuracy(y_test, Tree.fit(x, y, 5).shares(x_test))
    assert (
        0.58
        < (predicted["Decision Tree"] == y_test).mean()
        == pytest.approx(expected_tree_accuracy, abs=0.09)
    )


@parametrize_queries(jobs.run_saved_settings)
def test_runs_apply_saved_settings(result, table):
    runs = result.by("setting_id").merge(table("run_settings"), on="setting_id")
    assert runs.status.tolist() == ["done"] * 9 + ["rejected"] * 13
    assert (
        runs[runs.status == "rejected"][["n_train", "rows_tested", "accuracy"]]
        .isna()
        .all(axis=None)
    )
    defaults = {
        "train_ratio": 0.7,
        "split_salt": 42,
        "reg_param": 0,
        "elastic_net": 0,
        "max_depth": 5,
        "neighbors": 5,
    }
    for run in runs[runs.status == "done"].fillna(defaults).itertuples():
        features = (
            data.GRAIN_ROLES.features
            if run.feature_names is None
            else run.feature_names
        )
        roles = Roles(
            *(
                tuple(col for col in cols if col in features)
                for cols in astuple(data.GRAIN_ROLES)
            )
        )
        design = DesignMatrix(
            table("grain_samples"),
            data.VARIETY_TASK,
            roles,
            run.train_ratio,
            int(run.split_salt),
        )
        x, y, x_test, y_test = split_train_test(design)
        if run.model_name == "KNN":
            probs = exact.knn_probabilities(x, y, x_test, int(run.neighbors))
            tolerance = 1e-12
        elif run.model_name == "Decision Tree":
            probs = Tree.fit(x, y, int(run.max_depth)).shares(x_test)
            tolerance = 0.08
        else:
            probs = Logistic.fit(x, y, run.reg_param, run.elastic_net).shares(x_test)
            tolerance = 0.02
        assert (run.n_train, run.rows_tested) == (len(y), len(y_test))
        assert run.accuracy == pytest.approx(
            exact.accuracy(y_test, probs), abs=tolerance
        )


@parametrize_queries(jobs.score_records, streams.stream_score_records)
def test_saved_logreg_scores_each_request_once(result, late, requests, query):
    actual = result.by("request_id")
    assert actual.request_id.tolist() == requests.request_id.tolist()
    assert (actual.predicted_late == (actual.p_late > 0.5)).all()
    assert late_probability_error(actual, late, requests) < 0.01


@parametrize_queries(streams.stream_latest_prediction)
def test_keeps_latest_request_per_shipment(result, late, requests):
    actual = result.by("tracking_no")
    history = requests.sort_values(
        ["tracking_no", "sent_at", "request_id"], na_position="first"
    ).groupby("tracking_no")
    latest = history.tail(1)
    assert actual.request_id.tolist() == latest.request_id.tolist()
    assert actual.n_requests.tolist() == history.size().tolist()
    assert late_probability_error(actual, late, latest) < 0.01


@parametrize_queries(jobs.tree_score_records)
def test_saved_tree_scores_requests(result, handling, requests):
    actual = result.by("request_id")
    y_pred = np.vstack(actual.probability).argmax(axis=1)
    assert actual.predicted.tolist() == [handling.classes[index] for index in y_pred]
    assert (
        exact.accuracy(
            y_pred,
            Tree.fit(*split_train_test(handling)[:2], 5).shares(
                handling.encode(requests)
            ),
        )
        >= 0.9
    )


@parametrize_queries(jobs.score_unlabelled_rows)
def test_unlabelled_row_predictions_match_reference_model(result, handling, table):
    actual = result.by("row_id")
    rows = table("shipments").query("handling.isna()").sort_values("row_id")
    probs = fit_reference_model(handling).shares(handling.encode(rows))
    assert actual.row_id.tolist() == rows.row_id.tolist()
    assert (
        exact.accuracy(actual.predicted.map(handling.classes.index).to_numpy(), probs)
        >= 0.97
    )
    assert np.abs(actual.confidence - probs.max(axis=1)).mean() < 0.01


@parametrize_queries(regression.logreg_binary)
def test_binary_coefficients_minimize_loss(result, late):
    x, y, _, _ = split_train_test(late)
    model = binary_model(result.by("term"), late)
    assert model.objective(x, y) < fit_reference_model(late).objective(x, y) + 0.001


@parametrize_queries(regression.logreg_multinomial)
def test_multinomial_coefficients_minimize_loss(result, handling):
    x, y, _, _ = split_train_test(handling)
    weights = result.by("term").set_index(["class_name", "term"]).coefficient.unstack()
    model = Logistic(
        weights.loc[handling.classes, ["(intercept)", *handling.terms]].to_numpy()
    )
    assert model.objective(x, y) < fit_reference_model(handling).objective(x, y) + 0.002


@parametrize_queries(regression.logreg_elastic_net)
def test_elastic_net_converges_to_sparse_coefficients(result, boards):
    x, y, _, _ = split_train_test(boards)
    model = binary_model(result.by("term"), boards)
    assert (
        model.objective(x, y, 0.05, 0.5)
        < fit_reference_model(boards, 0.05, 0.5).objective(x, y, 0.05, 0.5) + 0.0005
    )
    assert (model.weights[1, 1:][np.ptp(x, axis=0) == 0] == 0).all()
    assert (model.weights[1] == 0).mean() > 0.5


@parametrize_queries(regression.logreg_ridge_wide_categories)
def test_ridge_with_high_cardinality_features_matches_reference_model(result, table):
    roles = replace(
        data.SHIPMENT_ROLES,
        categorical=(*data.SHIPMENT_ROLES.categorical, "lane", "shipper_id"),
    )
    design = DesignMatrix(table("shipments"), data.LATE_TASK, roles)
    predictions = result.by("row_id")
    assert (predictions.actual_late == design.y[design.test]).all()
    assert (
        np.abs(
            predictions.p_late
            - fit_reference_model(design, 0.05).shares(design.x[design.test])[:, 1]
        ).mean()
        < 0.01
    )


@parametrize_queries(regression.logreg_lasso_sparse)
def test_lasso_converges_on_sparse_features(result, duck):
    lines = duck.sql(f"FROM {VALID_LINES_SQL}").df()
    lines = lines[exact.trains(lines[["line_id"]])]
    actual = result.by("feature_index")
    feature_indices = np.unique(np.concatenate(lines.places.tolist()))
    x = select_feature_values(lines, feature_indices)
    y = (lines.label > 0).to_numpy(int)
    assert actual.feature_index.tolist() == [0, *feature_indices]
    actual_loss = Logistic.binary(
        actual.coefficient[0], actual.coefficient[1:]
    ).objective(x, y, 0.01, 1)
    assert actual_loss < Logistic.fit(x, y, 0.01, 1).objective(x, y, 0.01, 1) + 0.002


@parametrize_queries(jobs.libsvm_score_records)
def test_libsvm_scoring_ignores_unseen_feature_indices(result, uploaded, duck):
    parsed_sql = parsed_lines_sql(
        "(SELECT DISTINCT * FROM libsvm_requests WHERE line_text IS NOT NULL)",
        "line_text",
    )
    lines = duck.sql(
        f"FROM {parsed_sql} WHERE status = 'valid' ORDER BY request_id"
    ).df()
    design = uploaded["libsvm"]
    seen_indices = 1 + np.flatnonzero(design.x[design.train].any(axis=0))
    actual = result.by("request_id")
    assert actual.request_id.tolist() == lines.request_id.tolist()
    assert actual.n_unseen.tolist() == [
        np.isin(indices, seen_indices, invert=True).sum() for indices in lines.places
    ]
    probs = np.vstack(actual.probability)
    assert (
        np.abs(
            probs
            - fit_reference_model(design).shares(
                select_feature_values(lines, seen_indices)
            )
        ).mean()
        < 0.02
    )
    assert actual.n_unseen.any() and (actual.predicted == probs.argmax(axis=1)).all()


@parametrize_queries(jobs.csv_score_records)
def test_csv_scores_match_reference_model_trained_on_excel(result, uploaded, duck):
    rows = pd.DataFrame(
        duck.sql(reading_sql.RENEWAL_ROWS_SQL).fetchall(),
        columns=[*ROW_KEYS, *data.RENEWAL_COLUMNS],
    )
    rows = rows.merge(result.by(*ROW_KEYS), how="left", validate="one_to_one")
    design = uploaded["excel"]
    non_finite = ~np.isfinite(rows[list(data.RENEWAL_ROLES.numeric)].to_numpy(float))
    assert (
        rows.n_filled
        == non_finite.sum(axis=1)
        + rows[list(data.RENEWAL_ROLES.categorical)].isna().sum(axis=1)
    ).all()
    probs = np.vstack(rows.probability)
    assert (
        np.abs(probs - fit_reference_model(design).shares(design.encode(rows)))[
            design.all_seen(rows)
        ].mean()
        < 0.02
    )
    assert rows.predicted.tolist() == [
        design.classes[index] for index in probs.argmax(axis=1)
    ]


@parametrize_queries(jobs.libsvm_any_labels_job)
def test_signed_label_metrics_match_reference_models(result, duck):
    lines = duck.sql(f"FROM {VALID_LINES_SQL}").df()
    actual = result.by("model_name")
    train = exact.trains(lines[["line_id"]])
    y = (lines.label > 0).to_numpy(int)
    x = select_feature_values(
        lines, np.unique(np.concatenate(lines.places[train].tolist()))
    )
    models = (Tree.fit(x[train], y[train], 5), 0.07), (
        Logistic.fit(x[train], y[train], 0.01),
        0.01,
    )
    for row, (model, tolerance) in zip(actual.itertuples(), models, strict=True):
        probs = model.shares(x[~train])
        expected = [
            *accuracy_and_auc(y[~train], probs),
            exact.weighted_f1(y[~train], probs.argmax(axis=1)),
        ]
        assert (row.n_classes, row.rows_tested) == (2, len(probs))
        assert [row.accuracy, row.auc, row.f1] == pytest.approx(expected, abs=tolerance)


@parametrize_queries(regression.logreg_per_shipper)
def test_per_shipper_models_minimize_loss(result, late):
    actual = result.by("shipper_id").set_index("shipper_id")
    shippers = late.rows[late.train].groupby("shipper_id")
    groups = {
        shipper: rows.index for shipper, rows in shippers if np.ptp(late.y[rows.index])
    }
    assert actual.n_train.to_dict() == {
        shipper: len(rows) for shipper, rows in groups.items()
    }
    for shipper, rows in groups.items():
        x, y, (_, intercept, *weights) = (
            late.x[rows, :4],
            late.y[rows],
            actual.loc[shipper],
        )
        min_loss = Logistic.fit(x, y, 0.01).objective(x, y, 0.01)
        assert (
            Logistic.binary(intercept, weights).objective(x, y, 0.01) < min_loss + 1e-6
        )


@parametrize_queries(trees.decision_tree)
def test_tree_splits_partition_training_rows(result, outcome):
    x, y, _, _ = split_train_test(outcome)
    rows_by_node = {1: np.arange(len(y))}
    n_correct = 0
    for node in result.by("node_id").itertuples():
        rows = rows_by_node.pop(node.node_id)
        counts = np.bincount(y[rows], minlength=2)
        assert node.n_rows == len(rows) > 0 and node.node_id < 64
        assert counts[outcome.classes.index(node.predicted)] == counts.max()
        if node.term is None:
            n_correct += counts.max()
        else:
            left_mask = x[rows, outcome.terms.index(node.term)] <= node.threshold
            rows_by_node |= {
                2 * node.node_id: rows[left_mask],
                2 * node.node_id + 1: rows[~left_mask],
            }
    assert not rows_by_node
    assert n_correct / len(y) >= exact.accuracy(y, Tree.fit(x, y, 5).shares(x)) - 0.02


@parametrize_queries(trees.tree_wide_table)
def test_deep_tree_on_wide_table_predicts_failures(result, boards):
    predictions = result.by("test_id")
    assert (
        predictions.actual_failed == boards.y[boards.test]
    ).all() and predictions.p_failed.nunique() <= 256
    assert (predictions.predicted_failed == (predictions.p_failed > 0.5)).all()
    assert (predictions.predicted_failed == predictions.actual_failed).mean() > 0.67


def test_deep_tree_matches_reference_accuracy_on_larger_dataset(spark, folder):
    larger_dir = folder.removesuffix("sf0.01") + "sf0.1"
    x, y, x_test, y_test = split_train_test(
        DesignMatrix(
            pd.read_parquet(f"{larger_dir}/board_tests.parquet"),
            data.BOARD_FAILURE_TASK,
            data.BOARD_ROLES,
        )
    )
    actual = (
        trees.tree_wide_table(spark, larger_dir)
        .selectExpr("avg(int(predicted_failed = actual_failed))")
        .first()[0]
    )
    assert actual == pytest.approx(
        exact.accuracy(y_test, Tree.fit(x, y, 8).shares(x_test)), abs=0.04
    )


@pytest.fixture(scope="module")
def late_votes(late):
    return exact.knn_probabilities(*split_train_test(late)[:3])


@parametrize_queries(comparisons.model_comparison)
def test_models_are_compared_on_same_split(result, late, late_votes):
    x, y, x_test, y_test = split_train_test(late)
    actual = result.by("model_name").set_index("model_name")
    probs_by_model = {
        "Logistic Regression": fit_reference_model(late).shares(x_test),
        "Decision Tree": Tree.fit(x, y, 5).shares(x_test),
        "KNN": late_votes,
    }
    for name, probs in probs_by_model.items():
        accuracy, auc = accuracy_and_auc(y_test, probs)
        expected = (
            len(y_test),
            accuracy,
            exact.weighted_f1(y_test, probs.argmax(axis=1)),
            auc,
        )
        assert tuple(actual.loc[name]) == pytest.approx(expected, abs=0.02)


@parametrize_queries(comparisons.tree_depth_sweep)
def test_depth_sweep_matches_reference_tree(result, outcome):
    x, y, x_test, y_test = split_train_test(outcome)
    actual = result.by("max_depth")
    reference = Tree.fit(x, y, 20)
    assert (
        actual.max_depth.tolist() == [2, 3, 5, 8, 12, 20]
        and (actual.n_leaves <= 2**actual.max_depth).all()
    )
    for row in actual.itertuples():
        assert row.rows_tested == len(y_test)
        assert (
            abs(
                row.train_accuracy
                - exact.accuracy(y, reference.shares(x, row.max_depth))
            )
            <= 0.03
        )
        assert (
            abs(
                row.test_accuracy
                - exact.accuracy(y_test, reference.shares(x_test, row.max_depth))
            )
            <= 0.03
        )


@parametrize_queries(comparisons.logreg_penalty_grid)
def test_penalty_grid_converges_for_each_combination(result, late):
    x, y, x_test, y_test = split_train_test(late)
    actual = result.by("reg_param", "elastic_net")
    assert len(actual) == 9
    for row in actual.itertuples():
        reference = fit_reference_model(late, row.reg_param, row.elastic_net)
        probs = reference.shares(x_test)
        assert row.objective == pytest.approx(
            reference.objective(x, y, row.reg_param, row.elastic_net), abs=0.001
        )
        assert (row.accuracy, row.auc) == pytest.approx(
            accuracy_and_auc(y_test, probs), abs=0.01
        )


@parametrize_queries(comparisons.logreg_iteration_sweep)
def test_loss_decreases_as_max_iter_increases(result, sensors):
    x, y, x_test, y_test = split_train_test(sensors)
    actual = result.by("max_iter")
    reference = fit_reference_model(sensors)
    assert (
        actual.max_iter.tolist() == [10, 20, 50, 100, 300]
        and (actual.iterations <= actual.max_iter).all()
    )
    assert actual.train_loss.is_monotonic_decreasing
    assert actual.train_loss.iloc[-1] == pytest.approx(
        reference.objective(x, y), abs=0.002
    )
    assert actual.accuracy.iloc[-1] == pytest.approx(
        exact.accuracy(y_test, reference.shares(x_test)), abs=0.01
    )


@parametrize_queries(comparisons.train_ratio_sweep)
def test_fits_one_model_per_train_ratio(result, table):
    actual = result.by("train_percent")
    assert actual.train_percent.tolist() == list(range(50, 91, 5))
    for row in actual.itertuples():
        x, y, x_test, y_test = split_train_test(
            DesignMatrix(
                table("shipments"),
                data.LATE_TASK,
                data.SHIPMENT_ROLES,
                row.train_percent / 100,
            )
        )
        expected = (
            len(y),
            len(y_test),
            exact.accuracy(y_test, Logistic.fit(x, y).shares(x_test)),
        )
        assert (row.n_train, row.rows_tested, row.accuracy) == pytest.approx(
            expected, abs=0.005
        )


@parametrize_queries(comparisons.feature_drop_comparison)
def test_feature_ablation_matches_reference_models(result, late):
    x, y, x_test, y_test = split_train_test(late)
    actual = result.by("dropped")
    assert set(actual.dropped) == {"(none)", *data.SHIPMENT_ROLES.features}
    for row in actual.itertuples():
        feature_mask = [term.partition("=")[0] != row.dropped for term in late.terms]
        probs = Logistic.fit(x[:, feature_mask], y).shares(x_test[:, feature_mask])
        assert (row.accuracy, row.auc) == pytest.approx(
            accuracy_and_auc(y_test, probs), abs=0.005
        )


@parametrize_queries(comparisons.accuracy_by_shipper)
def test_results_are_aggregated_by_shipper(result, late):
    _, _, x_test, y_test = split_train_test(late)
    actual = result.by("shipper_id")
    predicted = fit_reference_model(late).shares(x_test).argmax(axis=1)
    counts = pd.DataFrame(
        {"rows_tested": 1, "n_late": y_test, "n_predicted_late": predicted}
    )
    counts["n_correct"] = predicted == y_test
    expected = counts.groupby(late.rows.shipper_id[late.test].to_numpy()).sum()
    assert actual.shipper_id.tolist() == expected.index.tolist()
    differences = np.abs(actual[expected.columns].to_numpy() - expected.to_numpy()).sum(
        axis=0
    )
    assert (differences <= [0, 0, 0.01 * len(y_test), 0.01 * len(y_test)]).all()
