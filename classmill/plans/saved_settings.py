"""Validate and run a table of saved settings, persisting results so an interrupted job can resume."""

import math
import threading
import uuid
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from classmill.concurrency import map_concurrently, run_concurrently
from classmill.functions.sql import array_literal, literal
from classmill.functions.values import is_finite
from classmill.models.training import build_examples, fit_classifier
from classmill.operators.medians import compute_median_fill_values
from classmill.operators.metrics import accuracy
from classmill.operators.prepare import Task, drop_missing_target
from classmill.settings import KNN, MODEL_NAMES, Settings
from classmill.sinks.csv_export import export_predictions
from classmill.sinks.stored_table import StoredTable
from classmill.sources.tables import create_local_df
from classmill.storage import materialize

# Maps each saved-setting column to its Settings field. A null value falls back to the field's default.
COLUMN_TO_FIELD = {
    "model_name": "model",
    "train_ratio": "train_ratio",
    "split_salt": "seed",
    "reg_param": "reg_param",
    "elastic_net": "elastic_net",
    "max_iter": "max_iter",
    "max_depth": "max_depth",
    "neighbors": "neighbors",
}

# Inclusive (min, max) bounds for each numeric setting.
SETTING_BOUNDS = {
    "train_ratio": (0.5, 0.9),
    "split_salt": (1, math.inf),
    "reg_param": (0.0, math.inf),
    "elastic_net": (0.0, 1.0),
    "max_iter": (10, 300),
    "max_depth": (2, 20),
    "neighbors": (1, 25),
}

SETTINGS_PER_FETCH = 1000

_RESULT_SCHEMA = """setting_id bigint, fingerprint string, status string, reason string,
             n_train bigint, rows_tested bigint, accuracy double, export string"""


def validate_settings(settings_df: DataFrame, features: list[str]) -> DataFrame:
    """Apply defaults and add a ``fingerprint`` and a ``reason`` listing all validation errors (null if valid)."""
    allowed_features = array_literal(features, "string")
    defaults = {
        column: literal(getattr(Settings, name))
        for column, name in COLUMN_TO_FIELD.items()
    }
    defaults["feature_names"] = allowed_features
    rules = {
        "model_name is not a known model": f"array_contains({array_literal(MODEL_NAMES, 'string')}, model_name)",
        "feature_names is empty": "size(feature_names) > 0",
        "feature_names has an unknown feature": f"size(array_except(feature_names, {allowed_features})) = 0",
        "feature_names has a feature twice": "size(array_distinct(feature_names)) = size(feature_names)",
    }
    for column, (low, high) in SETTING_BOUNDS.items():
        allowed_range = (
            f"finite and {low} or more" if high == math.inf else f"from {low} to {high}"
        )
        in_range = f"{column} BETWEEN {literal(low)} AND {literal(high)}"
        rules[f"{column} must be {allowed_range}"] = (
            f"{in_range} AND {is_finite(f'double({column})')}"
        )
    error_exprs = ", ".join(
        f"if({condition}, NULL, {literal(message)})"
        for message, condition in rules.items()
    )
    coalesce_exprs = [
        f"coalesce({column}, {default}) AS {column}"
        for column, default in defaults.items()
    ]
    return settings_df.selectExpr("setting_id", *coalesce_exprs).selectExpr(
        "*",
        "md5(to_json(struct(*))) AS fingerprint",
        f"nullif(concat_ws('; ', {error_exprs}), '') AS reason",
    )


def _get_latest_results(results: DataFrame) -> DataFrame:
    return (
        results.groupBy("setting_id")
        .agg(F.expr("max_by(struct(*), revision) AS latest"))
        .select("latest.*")
    )


def _run_setting(
    setting: Row, table: DataFrame, task: Task, fills: dict[str, float], output: str
) -> dict:
    """Train and evaluate a model for one valid setting, export its predictions and return its result row."""
    settings = Settings(
        **{name: setting[column] for column, name in COLUMN_TO_FIELD.items()}
    )
    examples = build_examples(
        table, replace(task, features=setting.feature_names), settings, fills
    )
    result = setting.asDict() | {
        "status": "done",
        "n_train": examples.n_train,
        "rows_tested": examples.n_test,
    }
    if examples.n_train < (settings.neighbors if settings.model == KNN else 1):
        return result | {"reason": "too few training rows"}
    predictions = materialize(fit_classifier(examples, settings).test(examples))
    export_path = export_predictions(
        predictions, f"{output}/exports/setting-{setting.setting_id}/{uuid.uuid4().hex}"
    )
    return result | {
        "accuracy": accuracy(predictions).first().accuracy,
        "export": export_path,
    }


def run_saved_settings(
    settings_df: DataFrame, table: DataFrame, task: Task, output: str
) -> DataFrame:
    """Run every valid setting on ``table`` and return one result per ``setting_id``, ``done`` or ``rejected``.

    A setting may select a subset of the task's features. Each completed run is upserted into the ``results`` table
    after its predictions are written to its ``export`` path. A rerun with the same ``output`` processes only
    new, changed or interrupted settings.
    """
    spark = table.sparkSession
    results = StoredTable(spark, f"{output}/results", _get_latest_results)
    lock = threading.Lock()

    def upsert(df: DataFrame) -> None:
        with lock:
            revision = results.next_batch()
            results.add(revision, df.withColumn("revision", F.lit(revision)))

    pending_df = validate_settings(settings_df, task.chosen_features(table.columns))
    if results.next_batch():
        pending_df = pending_df.join(
            results.read(), ["setting_id", "fingerprint"], "left_anti"
        )
    rejected_df = pending_df.filter("reason IS NOT NULL").withColumn(
        "status", F.lit("rejected")
    )
    fills, _ = run_concurrently(
        spark,
        lambda: compute_median_fill_values(
            drop_missing_target(table, task.target), task.roles(table).numeric
        ),
        lambda: upsert(rejected_df.to(StructType.fromDDL(_RESULT_SCHEMA))),
    )

    def run_and_upsert(setting: Row) -> None:
        upsert(
            create_local_df(
                spark,
                [_run_setting(setting, table, task, fills, output)],
                _RESULT_SCHEMA,
            )
        )

    # Each setting runs as a separate Spark job, so this driver loop only dispatches work.
    for batch in batched(
        pending_df.filter("reason IS NULL").toLocalIterator(), SETTINGS_PER_FETCH
    ):
        map_concurrently(spark, run_and_upsert, batch)
    return results.read().drop("fingerprint", "revision")
