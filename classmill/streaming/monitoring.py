"""Incrementally update metrics for a prediction log. See :mod:`classmill.operators.run_log` for its tables.

No watermark is used: each prediction is counted once, regardless of how late it or a duplicate arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from classmill.operators.metrics import IS_TESTED, accuracy, confusion_counts
from classmill.sinks.stored_table import StoredTable, sum_by_key
from classmill.storage import materialize
from classmill.streaming.batches import start_foreach_batch, deduplicate_stream

_DAILY_COUNTS_MERGE = sum_by_key(["model_name", "scored_on"])


def _deduplicate_labelled_predictions(
    predictions: DataFrame, *columns: str
) -> DataFrame:
    labelled_df = predictions.filter(IS_TESTED).selectExpr(
        "pred_id", "run_id", "actual", "predicted", *columns
    )
    return deduplicate_stream(labelled_df, "pred_id")


def _confusion_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/confusion", sum_by_key(["run_id", "actual", "predicted"])
    )


def upsert_confusion_counts(
    predictions: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the changed cells of each run's confusion matrix into the ``confusion`` table."""
    confusion_table = _confusion_table(predictions.sparkSession, output)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        confusion_table.add(batch_id, confusion_counts(batch_df, ["run_id"]))

    return start_foreach_batch(
        _deduplicate_labelled_predictions(predictions), upsert_batch, output, interval
    )


def read_confusion_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the current count ``n`` per run, actual class and predicted class."""
    return _confusion_table(spark, output).read()


def _daily_accuracy_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/daily_accuracy", _DAILY_COUNTS_MERGE)


def upsert_daily_accuracy(
    predictions: DataFrame, runs: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily counts per model name into the ``daily_accuracy`` table. Late rows update past dates."""
    daily_table = _daily_accuracy_table(predictions.sparkSession, output)
    dated_df = _deduplicate_labelled_predictions(
        predictions.filter("scored_at IS NOT NULL"), "date(scored_at) AS scored_on"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate before the join to reduce each run to one row per day. Materialize because Spark would
        # otherwise skip the batch when runs is empty, leaving its ids out of the deduplication state.
        per_run_df = materialize(accuracy(batch_df, ["run_id", "scored_on"])).join(
            runs, "run_id"
        )
        daily_table.add(
            batch_id,
            _DAILY_COUNTS_MERGE(
                per_run_df.select("model_name", "scored_on", "rows_tested", "n_correct")
            ),
        )

    return start_foreach_batch(dated_df, upsert_batch, output, interval)


def read_daily_accuracy(spark: SparkSession, output: str) -> DataFrame:
    """Return the current counts and ``accuracy`` per model name and scoring date."""
    return (
        _daily_accuracy_table(spark, output)
        .read()
        .withColumn("accuracy", F.expr("n_correct / rows_tested"))
    )
