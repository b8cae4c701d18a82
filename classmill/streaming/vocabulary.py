"""Incrementally update the training vocabularies from a stream of labelled rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classmill.operators.prepare import Task, drop_missing_target, select_features
from classmill.operators.split import Split
from classmill.operators.vocabulary import category_counts, with_category_index
from classmill.sinks.stored_table import StoredTable, sum_by_key
from classmill.streaming.batches import start_foreach_batch


def _counts_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark, f"{output}/category_counts", sum_by_key(["feature", "category"])
    )


def upsert_category_counts(
    df: DataFrame,
    task: Task,
    output: str,
    split: Split = Split(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the training-set counts of the task's feature values into the ``category_counts`` table."""
    features = task.chosen_features(df.columns)
    counts_table = _counts_table(df.sparkSession, output)
    train_df = drop_missing_target(select_features(df, task), task.target).filter(
        split.trains(task.keys)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.add(batch_id, category_counts(batch_df, features))

    return start_foreach_batch(train_df, upsert_batch, output, interval)


def read_category_index(spark: SparkSession, output: str) -> DataFrame:
    """Return the current vocabularies. Indices are computed on read because one new row can shift all of them."""
    return with_category_index(_counts_table(spark, output).read())
