"""Feature roles, classification tasks and loaders for the service's tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from classmill.operators.encoding import DenseEncoder
from classmill.operators.examples import (
    Examples,
    build_table_examples,
    build_vector_examples,
)
from classmill.operators.partitioning import repartition_if_small
from classmill.operators.prepare import Roles, Task
from classmill.plans.classification import validate_vectors
from classmill.sources.libsvm import parse_vectors, split_valid_and_malformed
from classmill.sources.tables import load_table
from classmill.sources.uploads import ROW_KEYS, Scan
from classmill.storage import materialize

# shipments
SHIPMENT_ROLES = Roles(
    ("weight_kg", "distance_km", "declared_value", "pieces"),
    ("ship_mode", "hub", "packaging", "fragile"),
)
SHIPMENT_NUMERIC_COLUMNS = (*SHIPMENT_ROLES.numeric, "temp_c", "surcharge")
OUTCOME_TASK = Task(("row_id",), "outcome", SHIPMENT_ROLES.features)
LATE_TASK = replace(OUTCOME_TASK, positive="late")
HANDLING_TASK = replace(OUTCOME_TASK, target="handling")

# grain_samples, and the form submissions in manual_entries
GRAIN_ROLES = Roles(
    ("length_mm", "width_mm", "moisture_pct", "protein_pct"), ("husk", "irrigated")
)
VARIETY_TASK = Task(("sample_id",), "variety", GRAIN_ROLES.features)

# board_tests
BOARD_ROLES = Roles(
    tuple(f"m{number:02d}" for number in range(1, 81)),
    tuple(f"c{number:02d}" for number in range(1, 21)),
)
BOARD_FAILURE_TASK = Task(("test_id",), "failed", BOARD_ROLES.features, positive=1)

# sensor_vectors
SENSOR_VECTOR_SIZE = 32

# Uploaded renewal files
RENEWAL_SHEET = "train"
RENEWAL_ROLES = Roles(
    numeric=("tenure_months", "monthly_fee", "calls_week", "late_payments"),
    categorical=("tariff", "district", "auto_pay", "cohort"),
)
RENEWAL_TASK = Task(ROW_KEYS, "renewed", RENEWAL_ROLES.features)
SUPPORT_TIER_TASK = replace(RENEWAL_TASK, target="support_tier")
RENEWAL_COLUMNS = {
    "tenure_months": "int",
    "monthly_fee": "double",
    "calls_week": "double",
    "late_payments": "int",
    "tariff": "string",
    "district": "string",
    "auto_pay": "boolean",
    "cohort": "date",
    "note": "string",
    "renewed": "string",
    "support_tier": "string",
}

# Output columns the service exposes for a LATE_TASK prediction.
LATE_PREDICTION_EXPRS = (
    "probability[1] AS p_late",
    "probability[1] > 0.5 AS predicted_late",
)


def load_shipment_examples(spark: SparkSession, folder: str, task: Task) -> Examples:
    return build_table_examples(load_table(spark, folder, "shipments"), task)


def load_grain_examples(spark: SparkSession, folder: str) -> Examples:
    return build_table_examples(
        load_table(spark, folder, "grain_samples"), VARIETY_TASK
    )


def load_board_examples(spark: SparkSession, folder: str) -> Examples:
    return build_table_examples(
        load_table(spark, folder, "board_tests"), BOARD_FAILURE_TASK
    )


def load_valid_sensor_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sensor vectors that have a label and no missing readings."""
    return validate_vectors(
        load_table(spark, folder, "sensor_vectors"), SENSOR_VECTOR_SIZE
    ).rows


def load_sensor_examples(spark: SparkSession, folder: str) -> Examples:
    return build_vector_examples(
        load_valid_sensor_vectors(spark, folder),
        ["vec_id"],
        DenseEncoder(SENSOR_VECTOR_SIZE),
    )


def load_libsvm_lines(spark: SparkSession, folder: str) -> Scan:
    """Load the large LIBSVM dataset, parse it once and split it into valid and malformed lines."""
    lines_df = repartition_if_small(load_table(spark, folder, "libsvm_lines"))
    return split_valid_and_malformed(
        materialize(parse_vectors(lines_df, "line_text")), "line_id"
    )
