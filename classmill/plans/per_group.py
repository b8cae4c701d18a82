"""KNN classification for many independent datasets at once, such as one per uploaded file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.concurrency import run_concurrently
from classmill.functions.sql import quoted, struct_of
from classmill.functions.vectors import majority_vote, text_point
from classmill.neighbors.search import Limits, build_index
from classmill.operators.labels import label_expr
from classmill.operators.medians import group_medians
from classmill.operators.partitioning import Lookup
from classmill.operators.prepare import Task, drop_missing_target, select_features
from classmill.settings import KNN, Settings
from classmill.sinks.outputs import write_table
from classmill.storage import materialize


def _build_group_examples(
    table: DataFrame, group_col: str, task: Task, settings: Settings
) -> DataFrame:
    """Build labelled points, imputed with per-group medians. Labels sort in each group's class order."""
    roles = task.roles(table)
    labelled_df = drop_missing_target(select_features(table, task), task.target)
    df = labelled_df.withColumn(
        "_class", F.expr(label_expr(table, task, truncate=True))
    ).filter("_class IS NOT NULL")
    df = materialize(df)

    def build_class_size_lookup() -> Lookup:
        sizes_df = df.groupBy(quoted(group_col), "_class").agg(
            F.expr("count(*) AS _class_size")
        )
        return Lookup.measure(sizes_df, [group_col, "_class"], "_class_size")

    def build_median_lookup() -> Lookup:
        medians_df = group_medians(df, group_col, roles.numeric).toDF(
            group_col, "_group_size", "_medians"
        )
        return Lookup.measure(medians_df, [group_col], "_group_size")

    class_size_lookup, median_lookup = run_concurrently(
        table.sparkSession, build_class_size_lookup, build_median_lookup
    )
    fill_exprs = (f"_medians[{i}]" for i in range(len(roles.numeric)))
    rank_expr = "-_class_size" if dict(df.dtypes)["_class"] == "string" else "0L"
    return median_lookup.join(class_size_lookup.join(df)).selectExpr(
        f"{quoted(group_col)} AS group",
        f"{struct_of(task.keys)} AS row_key",
        f"struct({rank_expr} AS rank, _class AS class) AS label",
        f"{text_point(roles.numeric, fill_exprs, roles.categorical)} AS point",
        f"{settings.split.trains(task.keys)} AS trains",
    )


def classify_each_group(
    table: DataFrame,
    group_col: str,
    task: Task,
    output: str,
    settings: Settings = Settings(KNN),
    limits: Limits = Limits(),
) -> DataFrame:
    """Classify each group's test rows using only that group's training rows, medians and class sizes.

    ``group_col`` must be one of the task's keys. Predictions are written to the ``predictions`` table. Returns each
    group's ``n_train``, ``rows_tested`` and ``accuracy``; a group with too few training rows has no
    predictions and a null accuracy.
    """
    if group_col not in task.keys:
        raise ValueError(f"The group column {group_col!r} must be one of the keys")
    examples = materialize(_build_group_examples(table, group_col, task, settings))
    index = build_index(
        examples.filter("trains").drop("trains"),
        settings.neighbors,
        settings.reach,
        limits,
    )
    predictions = (
        index.search(examples.filter("NOT trains").drop("trains"))
        .filter(f"size(neighbors) = {settings.neighbors}")
        .selectExpr(
            "row_key.*",
            "label.class AS actual",
            f"{majority_vote('neighbors.label')}.class AS predicted",
        )
    )
    return (
        write_table(predictions, f"{output}/predictions")
        .selectExpr(
            quoted(group_col), "NULL AS trains", "double(actual = predicted) AS hit"
        )
        .union(examples.selectExpr("group", "trains", "NULL AS hit"))
        .groupBy(quoted(group_col))
        .agg(
            F.expr("count_if(trains) AS n_train"),
            F.expr("count_if(NOT trains) AS rows_tested"),
            F.expr("avg(hit) AS accuracy"),
        )
    )
