"""Find the best single Gini split of each numeric feature by evaluating every threshold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.sql import array_literal, literal
from classmill.operators.partitioning import with_running_totals


def find_best_splits(
    train_df: DataFrame, features: Sequence[str], class_counts: Mapping[object, int]
) -> DataFrame:
    """Return the ``threshold`` with the highest ``gain`` for each non-constant feature, taking the lowest on ties.

    ``train_df`` has a ``label`` column and the ``features`` in ``point.numbers``. The ``n_left`` rows at or
    below the threshold go left. ``class_counts`` maps each label to its row count.
    """
    count_cols = {f"class_{i}": label for i, label in enumerate(class_counts)}
    count_aggs = [
        F.expr(f"count_if(label = {literal(label)}) AS {name}")
        for name, label in count_cols.items()
    ]
    value_counts_df = (
        train_df.selectExpr("label", "posexplode(point.numbers) AS (slot, threshold)")
        .groupBy("slot", "threshold")
        .agg(F.expr("count(*) AS n"), *count_aggs)
    )
    left = " + ".join(["0D", *(f"pow({name}_through, 2)" for name in count_cols)])
    right = " + ".join(
        ["0D", *(f"pow({name}_total - {name}_through, 2)" for name in count_cols)]
    )
    # Divide only once so that equally pure splits produce identical doubles and tie exactly.
    purity = f"(({left}) * (n_total - n_through) + ({right}) * n_through) / (double(n_through) * (n_total - n_through))"
    n_rows = max(1, sum(class_counts.values()))
    parent_purity = sum(count**2 for count in class_counts.values()) / n_rows
    return (
        with_running_totals(
            value_counts_df, ["slot"], ["threshold"], ["n", *count_cols]
        )
        .filter("n_through < n_total")
        .groupBy("slot")
        .agg(F.expr(f"min(struct(-{purity} AS loss, threshold, n_through)) AS best"))
        .selectExpr(
            f"{array_literal(features, 'string')}[slot] AS feature",
            "best.threshold",
            "best.n_through AS n_left",
            f"(-best.loss - {literal(parent_purity)}) / {n_rows} AS gain",
        )
    )
