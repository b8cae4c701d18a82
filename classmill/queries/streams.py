"""Replay a stored table through each streaming job in micro-batches and return the final output table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from classmill.concurrency import run_concurrently
from classmill.queries.datasets import (
    LATE_TASK,
    LATE_PREDICTION_EXPRS,
    OUTCOME_TASK,
    RENEWAL_COLUMNS,
    RENEWAL_SHEET,
    SHIPMENT_ROLES,
    VARIETY_TASK,
)
from classmill.queries.jobs import ensure_saved_model
from classmill.settings import KNN, REGRESSION
from classmill.sources.tables import load_table, table_path
from classmill.storage import output_folder
from classmill.streaming import ingest, monitoring, scoring, vocabulary
from classmill.streaming.replay import replay_table

TRACKED_CATEGORIES_TASK = replace(
    OUTCOME_TASK, features=(*SHIPMENT_ROLES.categorical, "lane")
)


def _read_table_stream(
    spark: SparkSession, folder: str, table_name: str, output: str
) -> DataFrame:
    return replay_table(spark, table_path(folder, table_name), output=output)


def _prepare_model_and_requests(spark: SparkSession, folder: str, output: str) -> list:
    return run_concurrently(
        spark,
        lambda: ensure_saved_model(
            load_table(spark, folder, "shipments"), LATE_TASK, REGRESSION, output
        ),
        lambda: _read_table_stream(spark, folder, "score_requests", output),
    )


def stream_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all uploads into the renewal and vector tables and return the daily load report."""
    output = output_folder(spark, "ingest")
    stream_df = _read_table_stream(spark, folder, "uploads", output)
    ingest.ingest_uploads(
        stream_df, RENEWAL_SHEET, RENEWAL_COLUMNS, output
    ).awaitTermination()
    return ingest.read_load_report(spark, output)


def merge_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all uploads and return the renewal rows from the current version of each file."""
    output = output_folder(spark, "merge")
    stream_df = _read_table_stream(spark, folder, "uploads", output)
    ingest.merge_uploads(
        stream_df, RENEWAL_SHEET, RENEWAL_COLUMNS, output
    ).awaitTermination()
    return ingest.read_merged_uploads(spark, output)


def stream_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Score each request once on arrival and return the probability that its shipment is late."""
    output = output_folder(spark, "score-stream")
    model, requests_df = _prepare_model_and_requests(spark, folder, output)
    scoring.score_stream(requests_df, "request_id", model, output).awaitTermination()
    return scoring.read_scores(spark, output).selectExpr(
        "request_id", *LATE_PREDICTION_EXPRS
    )


def stream_knn_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Score manually entered grain records on arrival and return each predicted variety with its vote share."""
    output = output_folder(spark, "entry-stream")
    model, entries_df = run_concurrently(
        spark,
        lambda: ensure_saved_model(
            load_table(spark, folder, "grain_samples"), VARIETY_TASK, KNN, output
        ),
        lambda: _read_table_stream(spark, folder, "manual_entries", output),
    )
    scoring.score_entry_stream(entries_df, "entry_id", model, output).awaitTermination()
    scores_df = scoring.read_scores(spark, output)
    return scores_df.selectExpr(
        "entry_id", "predicted", "array_max(probability) AS vote_share"
    )


def stream_latest_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shipment's probability of being late from its latest request, handling out-of-order corrections."""
    output = output_folder(spark, "latest")
    model, requests_df = _prepare_model_and_requests(spark, folder, output)
    scoring.upsert_latest_predictions(
        requests_df, "request_id", "tracking_no", "sent_at", model, output
    ).awaitTermination()
    latest_df = scoring.read_latest_predictions(spark, output)
    return latest_df.selectExpr(
        "tracking_no", "request_id", "n_requests", "probability[1] AS p_late"
    )


def stream_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's confusion matrix counts, updated incrementally as predictions are logged."""
    output = output_folder(spark, "confusion")
    stream_df = _read_table_stream(spark, folder, "past_predictions", output)
    monitoring.upsert_confusion_counts(stream_df, output).awaitTermination()
    return monitoring.read_confusion_counts(spark, output)


def stream_daily_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return accuracy per model type and scoring date. Late-arriving rows update earlier dates."""
    output = output_folder(spark, "daily-accuracy")
    runs_df = load_table(spark, folder, "past_runs")
    stream_df = _read_table_stream(spark, folder, "past_predictions", output)
    monitoring.upsert_daily_accuracy(stream_df, runs_df, output).awaitTermination()
    return monitoring.read_daily_accuracy(spark, output)


def stream_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training vocabularies of five shipment features, updated incrementally as labelled rows arrive."""
    output = output_folder(spark, "vocabularies")
    stream_df = _read_table_stream(spark, folder, "shipments", output)
    vocabulary.upsert_category_counts(
        stream_df, TRACKED_CATEGORIES_TASK, output
    ).awaitTermination()
    return vocabulary.read_category_index(spark, output)
