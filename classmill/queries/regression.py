"""Logistic regression queries, ranging from dozens of features to millions and from one model to one per shipper."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from classmill.concurrency import run_concurrently
from classmill.functions.sql import array_of
from classmill.models.group_regression import fit_per_group
from classmill.models.regression import INTERCEPT, Regression
from classmill.operators.encoding import SparseEncoder
from classmill.operators.examples import Examples, build_vector_examples
from classmill.operators.labels import label_expr
from classmill.operators.medians import compute_median_fill_values
from classmill.operators.prepare import drop_missing_target, impute_numeric
from classmill.operators.split import Split
from classmill.plans.classification import summarize_predictions
from classmill.queries.datasets import (
    HANDLING_TASK,
    LATE_TASK,
    LATE_PREDICTION_EXPRS,
    SHIPMENT_ROLES,
    load_board_examples,
    load_shipment_examples,
    load_libsvm_lines,
)
from classmill.settings import Settings
from classmill.sinks.outputs import write_rejected, write_report
from classmill.sources.tables import load_table
from classmill.storage import materialize, work_folder


def _fit_and_report(examples: Examples) -> Regression:
    regression = Regression.fit(examples, Settings())
    write_report(
        examples.spark, work_folder(examples.spark, "regression"), regression.describe()
    )
    return regression


def logreg_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log-odds coefficients for late shipments and report the iteration count and final loss."""
    return _fit_and_report(load_shipment_examples(spark, folder, LATE_TASK)).log_odds(
        spark
    )


def logreg_multinomial(spark: SparkSession, folder: str) -> DataFrame:
    """Return the softmax coefficients for each handling class and report the iteration count and final loss."""
    return _fit_and_report(
        load_shipment_examples(spark, folder, HANDLING_TASK)
    ).coefficients(spark)


def logreg_elastic_net(spark: SparkSession, folder: str) -> DataFrame:
    """Return elastic net coefficients (L1 ratio 0.5) for board failure. Uninformative features shrink to 0."""
    return Regression.fit(
        load_board_examples(spark, folder), Settings(reg_param=0.05, elastic_net=0.5)
    ).log_odds(spark)


def logreg_ridge_wide_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return test predictions from a ridge logistic regression with one-hot encoded lanes and shippers."""
    task = replace(
        LATE_TASK,
        features=(*SHIPMENT_ROLES.features, "lane", "shipper_id"),
        as_categories={"shipper_id"},
    )
    examples = load_shipment_examples(spark, folder, task)
    predictions = Regression.fit(examples, Settings(reg_param=0.05)).test(examples)
    return predictions.selectExpr(
        "row_id", "actual AS actual_late", *LATE_PREDICTION_EXPRS
    )


def logreg_lasso_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lasso coefficient for each feature index of the large LIBSVM file, with the intercept at index 0.

    Malformed lines are quarantined, and test metrics are written to the report.
    """
    output = work_folder(spark, "lasso")
    settings = Settings(reg_param=0.01, elastic_net=1.0)
    keys = ["line_id"]
    scan = load_libsvm_lines(spark, folder)
    rows = scan.rows.selectExpr(
        *keys, "label > 0 AS label", "indices", "feature_values"
    )
    encoder, _ = run_concurrently(
        spark,
        lambda: SparseEncoder.fit(rows.filter(settings.split.trains(keys))),
        lambda: write_rejected(scan.rejected, output),
    )
    examples = build_vector_examples(rows, keys, encoder, settings.split)
    regression = Regression.fit(examples, settings)
    test_metrics = summarize_predictions(
        materialize(regression.test(examples)), examples.classes
    )
    write_report(spark, output, regression.describe() | test_metrics)
    index_expr = f"if(term = '{INTERCEPT}', 0, int(term)) AS feature_index"
    return regression.log_odds(spark).selectExpr(index_expr, "coefficient")


def logreg_per_shipper(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a ridge logistic regression for lateness on the four numeric features, for each shipper with both classes."""
    labelled = drop_missing_target(
        load_table(spark, folder, "shipments"), LATE_TASK.target
    )
    train = impute_numeric(
        labelled, compute_median_fill_values(labelled, SHIPMENT_ROLES.numeric)
    ).filter(Split().trains(LATE_TASK.keys))
    rows = train.selectExpr(
        "shipper_id AS group",
        f"{label_expr(train, LATE_TASK)} AS label",
        f"{array_of(SHIPMENT_ROLES.numeric, 'double')} AS numbers",
    )
    models = fit_per_group(rows, len(SHIPMENT_ROLES.numeric), ridge=0.01)
    weight_exprs = [
        f"coefficients[{index}] AS w_{name}"
        for index, name in enumerate(SHIPMENT_ROLES.numeric)
    ]
    return models.selectExpr(
        "group AS shipper_id", "n_train", "intercept", *weight_exprs
    )
