"""End-to-end classification pipeline for one dataset: clean, split, encode, fit, predict, evaluate and export.

Each job writes ``report.json`` and the ``predictions`` CSV export to its output folder. Jobs that can
reject rows also write a ``rejected`` table.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.concurrency import map_concurrently, run_concurrently
from classmill.functions.vectors import is_complete
from classmill.models.classifier import Classifier
from classmill.models.training import build_examples, fit_classifier
from classmill.operators.encoding import DenseEncoder
from classmill.operators.examples import Examples, build_vector_examples
from classmill.operators.labels import Classes
from classmill.operators.metrics import confusion_counts, weighted_f1
from classmill.operators.prepare import Task, has_target
from classmill.operators.roc import roc_auc
from classmill.settings import KNN, MODEL_NAMES, Settings
from classmill.sinks.csv_export import export_predictions
from classmill.sinks.outputs import write_rejected, write_report
from classmill.sources.tables import create_local_df
from classmill.sources.uploads import Scan
from classmill.storage import materialize, require_empty_folder


@dataclass(frozen=True)
class Run:
    """A fitted classifier, its test set ``predictions``, and a report of model metadata and metrics."""

    classifier: Classifier
    predictions: DataFrame
    report: dict

    def reporting(self, metadata: dict) -> "Run":
        """Return a copy of the run with ``metadata`` prepended to its report."""
        return replace(self, report=metadata | self.report)

    def confusion_matrix(self) -> DataFrame:
        """Return the report's confusion matrix with columns ``actual``, ``predicted`` and ``n``."""
        labels, counts = (
            self.report["confusion_matrix"][key]
            for key in ("classes", "rows_by_actual")
        )
        cells = [
            (labels[i], labels[j], n)
            for i, row in enumerate(counts)
            for j, n in enumerate(row)
        ]
        class_type = self.classifier.classes.data_type
        schema = f"actual {class_type}, predicted {class_type}, n bigint"
        return create_local_df(self.predictions.sparkSession, cells, schema)


def summarize_predictions(predictions: DataFrame, classes: Classes) -> dict:
    """Compute accuracy, weighted F1, AUC, the confusion matrix and predicted class counts for one model.

    Undefined metrics are None; AUC requires exactly two training classes, both present in the test set. Only
    aggregates are collected to the driver. The predictions are read three times, so materialize them first.
    """
    auc_exprs = (
        f"{classes.trained_index('actual')} AS actual",
        f"{classes.score('probability')} AS score",
    )
    count_rows, metrics, auc = run_concurrently(
        predictions.sparkSession,
        confusion_counts(predictions).collect,
        weighted_f1(predictions).first,
        lambda: (
            roc_auc(predictions.selectExpr(*auc_exprs)).first().auc
            if len(classes.trained) == 2
            else None
        ),
    )
    cells, n_predicted = Counter(), Counter()
    for actual, predicted, n in count_rows:
        cells[actual, predicted] = n
        n_predicted[predicted] += n
    labels = sorted({name for pair in cells for name in pair})
    matrix = [[cells[actual, predicted] for predicted in labels] for actual in labels]
    return metrics.asDict() | {
        "auc": auc,
        "confusion_matrix": {"classes": labels, "rows_by_actual": matrix},
        "predicted_counts": [
            {"predicted": name, "n": n} for name, n in sorted(n_predicted.items())
        ],
    }


def train_and_test(examples: Examples, settings: Settings, output: str) -> Run:
    """Fit one model, then evaluate and export its test predictions, which are computed only once."""
    classifier = fit_classifier(examples, settings)
    predictions = classifier.test(examples)
    if settings.model == KNN:
        class_1_probability = f"get({examples.classes.for_trained('probability')}, 1)"
        predictions = predictions.withColumn(
            "probability_class_1", F.expr(class_1_probability)
        )
    predictions = materialize(predictions)
    metrics, model_summary, _ = run_concurrently(
        examples.spark,
        lambda: summarize_predictions(predictions, examples.classes),
        classifier.describe,
        lambda: export_predictions(predictions, output),
    )
    metadata = {
        "settings": asdict(settings),
        "classes": examples.classes.values,
        "n_train": examples.n_train,
    }
    return Run(classifier, predictions, metadata | model_summary | metrics)


def train_and_test_models(
    examples: Examples, settings: Settings, models: Sequence[str], output: str
) -> tuple[DataFrame, dict[str, dict]]:
    """Fit models concurrently and export their predictions. Return the predictions and metrics by ``model_name``."""

    def evaluate_model(model: str) -> tuple[DataFrame, dict]:
        predictions = materialize(
            fit_classifier(examples, replace(settings, model=model)).test(examples)
        )
        return predictions.select(
            F.lit(model).alias("model_name"), "*"
        ), summarize_predictions(predictions, examples.classes)

    prediction_dfs, metrics = zip(
        *map_concurrently(examples.spark, evaluate_model, models), strict=True
    )
    predictions = reduce(DataFrame.union, prediction_dfs)
    export_predictions(predictions, output)
    return predictions, dict(zip(models, metrics, strict=True))


def run_table_classification(
    df: DataFrame, task: Task, settings: Settings, output: str
) -> Run:
    """Run the :func:`classify_table` pipeline without writing the report, so that callers can extend it."""
    examples = build_examples(df, task, settings)
    column_metadata = {"target": task.target, **examples.encoder.roles.describe()}
    return train_and_test(examples, settings, output).reporting(column_metadata)


def classify_table(
    df: DataFrame, task: Task, output: str, settings: Settings = Settings()
) -> Run:
    """Train and evaluate any of the three models on a table of numeric and categorical features."""
    require_empty_folder(df.sparkSession, output)
    run = run_table_classification(df, task, settings, output)
    write_report(df.sparkSession, output, run.report)
    return run


def validate_vectors(df: DataFrame, n_features: int) -> Scan:
    """Separate valid rows, which have a ``label`` and exactly ``n_features`` finite ``features``, from rejected rows.

    The ``features`` column may be a numeric array or an MLlib vector.
    """
    if isinstance(df.schema["features"].dataType, VectorUDT):
        df = df.withColumn("features", vector_to_array(F.col("features")))
    has_label = has_target(df, "label")
    is_valid = f"({has_label} AND {is_complete('features', n_features)})"
    reason = (
        f"if({has_label}, 'not {n_features} finite features', 'no label') AS reason"
    )
    return Scan(
        df.filter(is_valid), df.filter(f"NOT {is_valid}").selectExpr("*", reason)
    )


def classify_vectors(
    df: DataFrame,
    keys: Sequence[str],
    n_features: int,
    output: str,
    settings: Settings = Settings(),
    models: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Train several models on precomputed ``label`` and ``features``; return their predictions by ``model_name``."""
    spark = df.sparkSession
    scan = validate_vectors(df, n_features)
    require_empty_folder(spark, output)
    examples = build_vector_examples(
        scan.rows, keys, DenseEncoder(n_features), settings.split
    )
    (predictions, metrics), _ = run_concurrently(
        spark,
        lambda: train_and_test_models(examples, settings, models, output),
        lambda: write_rejected(scan.rejected, output),
    )
    write_report(spark, output, metrics)
    return predictions
