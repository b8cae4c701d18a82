"""Feature selection, profiling, imputation, label encoding and train/test splits for the labelled tables."""

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.operators import labels, medians, prepare, profile
from classmill.operators.partitioning import repartition_if_small
from classmill.operators.prepare import Roles
from classmill.operators.split import Split, split_at_random, split_by_key
from classmill.plans.scoring import deduplicate_records
from classmill.queries.datasets import (
    BOARD_ROLES,
    BOARD_FAILURE_TASK,
    OUTCOME_TASK,
    SHIPMENT_ROLES,
    SHIPMENT_NUMERIC_COLUMNS,
)
from classmill.sinks.outputs import write_report, write_table
from classmill.sources.libsvm import IS_VALID, parse_lines
from classmill.sources.tables import load_table, create_local_df
from classmill.storage import work_folder

PREPARED_ROLES = Roles(
    SHIPMENT_NUMERIC_COLUMNS, (*SHIPMENT_ROLES.categorical, "booked_on")
)
TEXT_COLUMNS = (
    *SHIPMENT_ROLES.categorical,
    "lane",
    "tracking_no",
    "booked_on",
    "remarks",
)
REQUEST_CATEGORIES = (*SHIPMENT_ROLES.categorical, "lane", "shipper_id")


def _load_labelled_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.drop_missing_target(
        load_table(spark, folder, "shipments"), OUTCOME_TASK.target
    )


def _load_labelled_boards(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.drop_missing_target(
        load_table(spark, folder, "board_tests"), BOARD_FAILURE_TASK.target
    )


def _build_median_table(
    spark: SparkSession, medians_by_feature: dict[str, medians.Median]
) -> DataFrame:
    rows = [(name, *astuple(median)) for name, median in medians_by_feature.items()]
    return create_local_df(
        spark,
        rows,
        "feature string, n_values bigint, n_missing bigint, median_value double",
    )


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the shipment key, outcome and default features (the first eight remaining columns)."""
    return prepare.select_features(
        load_table(spark, folder, "shipments"), replace(OUTCOME_TASK, features=None)
    )


def drop_missing_target(spark: SparkSession, folder: str) -> DataFrame:
    """Drop shipments whose target, the damage grade, is null or NaN."""
    grades_df = load_table(spark, folder, "shipments").select("row_id", "damage_grade")
    return prepare.drop_missing_target(grades_df, "damage_grade")


def cast_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cast shipment features of nine data types to double or string, without imputing missing values."""
    table = load_table(spark, folder, "shipments").select(
        "row_id", *PREPARED_ROLES.features
    )
    return prepare.cast_features(
        table, prepare.infer_feature_roles(table.schema, PREPARED_ROLES.features)
    )


def impute_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Cast categorical shipment columns to string and fill missing values with ``Unknown``."""
    return prepare.impute_categorical(
        load_table(spark, folder, "shipments").select("row_id", *TEXT_COLUMNS),
        TEXT_COLUMNS,
    )


def prepare_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cast and impute eleven features of the labelled shipments, and report their roles and fill values."""
    task = replace(OUTCOME_TASK, features=PREPARED_ROLES.features)
    prepared = prepare.prepare_table(load_table(spark, folder, "shipments"), task)
    report = {
        "target": prepared.target,
        **prepared.roles.describe(),
        "fills": prepared.fills,
    }
    write_report(spark, work_folder(spark, "prepare"), report)
    return prepared.rows


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the labelled board tests with approximate medians, write them and return the imputed cells."""
    boards_df = _load_labelled_boards(spark, folder)
    fills = medians.compute_median_fill_values(
        boards_df, BOARD_ROLES.numeric, exact=False
    )
    write_table(
        prepare.impute_numeric(boards_df, fills), work_folder(spark, "filled-boards")
    )
    return prepare.find_imputed_cells(boards_df, BOARD_FAILURE_TASK.keys, fills)


def column_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate medians and exact missing-value counts for all 80 board measurements in one pass."""
    return _build_median_table(
        spark,
        medians.approximate_medians(
            _load_labelled_boards(spark, folder), BOARD_ROLES.numeric
        ),
    )


def column_median_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact medians and missing-value counts of the numeric shipment columns, for deterministic imputation."""
    return _build_median_table(
        spark,
        medians.exact_medians(
            _load_labelled_shipments(spark, folder), SHIPMENT_NUMERIC_COLUMNS
        ),
    )


def category_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 200 distinct values of each categorical shipment column, for use as form options."""
    return profile.category_domain(
        _load_labelled_shipments(spark, folder), TEXT_COLUMNS
    )


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each categorical shipment column's cardinality, i.e. how many encoded features it would add."""
    return profile.category_cardinality(
        _load_labelled_shipments(spark, folder), TEXT_COLUMNS
    )


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the score requests for each category that is absent from the training shipments."""
    train_df = _load_labelled_shipments(spark, folder).filter(
        Split().trains(OUTCOME_TASK.keys)
    )
    requests_df = deduplicate_records(
        load_table(spark, folder, "score_requests"), ["request_id"], REQUEST_CATEGORIES
    )
    unseen_df = profile.find_unseen_categories(
        train_df, requests_df, REQUEST_CATEGORIES
    )
    return unseen_df.withColumnRenamed("n_records", "n_requests")


def numeric_label(spark: SparkSession, folder: str) -> DataFrame:
    """Map damage grades to class IDs, and write counts of the invalid grades to a table."""
    shipments_df = load_table(spark, folder, "shipments")
    grades_df = labels.numeric_labels(
        shipments_df.select("row_id", "damage_grade"), "damage_grade"
    )
    write_table(
        grades_df.filter("class_id IS NULL").groupBy("damage_grade").count(),
        work_folder(spark, "invalid-grades"),
    )
    return grades_df


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each shipment's ``handling`` as a class index, and write the index-to-name mapping to a table."""
    indexed_df, class_names_df = labels.index_labels(
        load_table(spark, folder, "shipments").select("row_id", "handling"), "handling"
    )
    write_table(class_names_df, work_folder(spark, "class-names"))
    return indexed_df


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled shipments, with all columns, as training and test sets; return each row's assigned split."""
    split_df = split_by_key(
        repartition_if_small(_load_labelled_shipments(spark, folder)), OUTCOME_TASK.keys
    )
    return write_table(split_df, work_folder(spark, "split"), ["side"]).select(
        "row_id", "outcome", "side"
    )


def random_split_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Write a random train/test split of the valid LIBSVM lines; return the split counts per distinct line."""
    lines_df = parse_lines(
        load_table(spark, folder, "libsvm_lines").select("line_text"), "line_text"
    )
    split_df = split_at_random(
        lines_df.filter(IS_VALID).select("line_text"), work_folder(spark, "split")
    )
    count_exprs = (
        "count(*) AS n_lines",
        "count_if(side = 'train') AS n_train",
        "count_if(side = 'test') AS n_test",
    )
    return split_df.groupBy("line_text").agg(*map(F.expr, count_exprs))
