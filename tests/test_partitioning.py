"""Tests for the skew-handling operators that keep a hot key from overloading a single task."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from classmill.operators import partitioning, vocabulary
from classmill.operators.partitioning import (
    Lookup,
    range_partition,
    with_running_totals,
)
from classmill.operators.profile import top_n_per_group
from tests.support import get_executed_plan


def make_skewed_rows(spark, n_rows: int = 3000):
    """Build a skewed DataFrame in which about half of the rows have key 0."""
    return spark.range(n_rows).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 101) AS key", "id % 7 AS amount"
    )


def test_running_totals_carry_across_range_partitions(spark, many_partitions):
    df = make_skewed_rows(spark)
    assert (
        range_partition(df, ["key"], ["id"])
        .where("key = 0")
        .select("_range")
        .distinct()
        .count()
        >= 3
    )
    result = (
        with_running_totals(df, ["key"], [F.desc("id")], ["amount"])
        .toPandas()
        .sort_values("id", ascending=False)
    )
    amounts_by_key = result.groupby("key").amount
    assert result.amount_through.equals(
        amounts_by_key.cumsum()
    ) and result.amount_total.equals(amounts_by_key.transform("sum"))
    assert len(result) == 3000


def test_running_totals_work_without_group_keys(spark, many_partitions):
    result = (
        with_running_totals(make_skewed_rows(spark, 100), [], ["id"], ["amount"])
        .toPandas()
        .sort_values("id")
    )
    assert result.amount_through.tolist() == np.cumsum(np.arange(100) % 7).tolist()


def test_large_lookup_join_distributes_hot_keys_across_partitions(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    df = make_skewed_rows(spark).repartition(32, "id")
    lookup = Lookup.measure(
        df.where("key < 50").groupBy("key").count(), ["key"], "count"
    )
    result = lookup.join(df).withColumn("task", F.spark_partition_id()).toPandas()
    expected = result.groupby("key").id.transform("size").where(result.key < 50)
    assert len(result) == 3000
    pd.testing.assert_series_equal(result["count"], expected, check_names=False)
    assert result.task.value_counts().max() < 3000 / 4


@pytest.mark.parametrize("flood", ["unseen", "rare", "usual"])
def test_vocabulary_lookup_distributes_hot_key_regardless_of_training_frequency(
    spark, monkeypatch, many_partitions, flood
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(vocabulary, "MAX_LISTED", 10)
    train_df = spark.range(200).selectExpr(
        "if(id = 0, 'rare', if(id < 100, string(id), 'usual')) AS lane"
    )
    vocab = vocabulary.Vocabulary.fit(train_df, ["lane"])
    skewed_df = spark.range(0, 3000, 1, 32).selectExpr(
        f"if(id % 2 = 0, '{flood}', string(id % 151)) AS lane"
    )
    joined_df, [level_expr] = vocab.look_up(skewed_df)
    rows = joined_df.selectExpr(
        "lane", f"{level_expr} AS level", "spark_partition_id() AS task"
    ).collect()
    index_by_category = dict(
        vocab.entries(spark).select("category", "category_index").collect()
    )
    assert len(rows) == 3000 and all(
        row.level == index_by_category.get(row.lane) for row in rows
    )
    assert np.bincount([row.task for row in rows]).max() < 3000 / 4


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    assert (
        get_executed_plan(
            top_n_per_group(make_skewed_rows(spark), ["key"], ["id"], 200)
        ).count("WindowGroupLimit")
        == 2
    )
