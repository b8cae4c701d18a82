"""Hyperparameter sweeps and model comparisons on one dataset. Each returns one row per trial.

Work shared across trials is done once: the medians, a regression's passes over the data, the deepest tree
and the neighbour search for the largest k.

Binary logistic regression variants are fitted to convergence by Newton's method, whose memory use is quadratic
in the number of encoded features. With thousands of features, set ``separately=True`` to fit each with MLlib.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce
from itertools import accumulate, product

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.concurrency import map_concurrently
from classmill.functions.sql import literal, struct_of
from classmill.functions.vectors import argmax_class, text_point, vote_shares
from classmill.models.regression_family import RegressionFamily, Variant
from classmill.models.training import fit_classifier
from classmill.models.tree import Tree
from classmill.neighbors.search import build_index
from classmill.operators.examples import Examples, build_table_examples
from classmill.operators.metrics import accuracy, metrics_report
from classmill.operators.prepare import Task
from classmill.operators.roc import SCORE_EXPR
from classmill.operators.split import Split
from classmill.settings import MODEL_NAMES, REGRESSION, TREE, Settings
from classmill.sources.tables import create_local_df
from classmill.storage import materialize

_EMPTY_METRICS = {"rows_tested": 0, "n_correct": 0}


def _collect_trial_metrics(
    metrics_df: DataFrame, trial_ids: Sequence[int]
) -> list[dict]:
    """Collect each trial's metrics from a DataFrame with at most one row per ``trial``."""
    metrics_by_trial = {row.trial: row.asDict() for row in metrics_df.collect()}
    return [metrics_by_trial.get(trial_id, _EMPTY_METRICS) for trial_id in trial_ids]


def _add_test_metrics(
    train_metrics: Sequence[dict], predictions: DataFrame, with_auc: bool
) -> list[dict]:
    """Compute test metrics for all trials in one query and merge them with the training metrics."""
    metrics_df = (metrics_report if with_auc else accuracy)(predictions, ["trial"])
    return [
        train | test
        for train, test in zip(
            train_metrics,
            _collect_trial_metrics(metrics_df, range(len(train_metrics))),
            strict=True,
        )
    ]


def _run_trials(
    trials: Sequence[tuple[Examples, Settings]], with_auc: bool
) -> list[dict]:
    """Run the trials concurrently and return the metrics for each."""

    def run_trial(trial_id: int) -> tuple[dict, DataFrame]:
        examples, settings = trials[trial_id]
        classifier = fit_classifier(examples, settings)
        classes = examples.classes.as_array()
        index_exprs = [
            f"array_position({classes}, {column}) - 1 AS {column}"
            for column in ("actual", "predicted")
        ]
        predictions = materialize(
            classifier.test(examples).selectExpr(
                f"{trial_id} AS trial", *index_exprs, SCORE_EXPR
            )
        )
        return classifier.describe() | {"n_train": examples.n_train}, predictions

    train_metrics, predictions = zip(
        *map_concurrently(trials[0][0].spark, run_trial, range(len(trials))),
        strict=True,
    )
    return _add_test_metrics(
        train_metrics, reduce(DataFrame.union, predictions), with_auc
    )


def _run_regression_trials(
    examples: Examples, variants: Sequence[Variant], separately: bool, with_auc: bool
) -> list[dict]:
    """Return each variant's parameters and metrics. Binary models share data passes unless ``separately`` is set."""
    if not separately and RegressionFamily.suits(examples):
        family = RegressionFamily(examples, variants)
        train_metrics = [
            {"n_train": n, "objective": value}
            for n, value in zip(family.n_train, family.objectives, strict=True)
        ]
        results = _add_test_metrics(train_metrics, family.test(), with_auc)
    else:
        results = _run_trials(
            [variant.on_its_own(examples) for variant in variants], with_auc
        )
    return [
        asdict(variant) | result
        for variant, result in zip(variants, results, strict=True)
    ]


def _tag_results(results: Sequence[dict], column: str, values: Sequence) -> list[dict]:
    return [
        result | {column: value} for result, value in zip(results, values, strict=True)
    ]


def compare_models(
    examples: Examples,
    settings: Settings = Settings(),
    models: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Compare accuracy, weighted F1 and AUC across model types on the same split."""
    results = _run_trials(
        [(examples, replace(settings, model=model)) for model in models], with_auc=True
    )
    schema = (
        "model_name string, rows_tested bigint, accuracy double, f1 double, auc double"
    )
    return create_local_df(
        examples.spark, _tag_results(results, "model_name", models), schema
    )


def sweep_penalties(
    examples: Examples,
    strengths: Sequence[float],
    lasso_shares: Sequence[float],
    separately: bool = False,
) -> DataFrame:
    """Return a regression's final objective, accuracy and AUC over a grid of penalty strengths and L1 ratios."""
    grid = [
        Variant(examples.split.ratio, reg_param, l1_ratio)
        for reg_param, l1_ratio in product(strengths, lasso_shares)
    ]
    schema = "reg_param double, elastic_net double, rows_tested bigint, objective double, accuracy double, auc double"
    return create_local_df(
        examples.spark,
        _run_regression_trials(examples, grid, separately, with_auc=True),
        schema,
    )


def sweep_iterations(examples: Examples, limits: Sequence[int]) -> DataFrame:
    """Return an unregularised regression's training loss and test accuracy for each iteration limit.

    The highest limit is fitted first, and its result is reused for every limit at or above its iteration count.
    """

    def fit_with_limits(max_iters: Sequence[int]) -> list[dict]:
        return _run_trials(
            [(examples, Settings(REGRESSION, max_iter=limit)) for limit in max_iters],
            with_auc=False,
        )

    limits = sorted(limits)
    (longest_run,) = fit_with_limits(limits[-1:])
    refit_limits = [limit for limit in limits if limit < longest_run["iterations"]]
    results = (fit_with_limits(refit_limits) if refit_limits else []) + [
        longest_run
    ] * (len(limits) - len(refit_limits))
    # Summation order across tasks is nondeterministic, so rounding error can give a longer run a higher loss than
    # a shorter one. The shorter run also satisfies the higher limit, so use its result in that case.
    running_best = accumulate(
        results,
        lambda best, current: (
            current if current["objective"] <= best["objective"] else best
        ),
    )
    schema = "max_iter int, rows_tested bigint, iterations int, objective double, accuracy double"
    results_df = create_local_df(
        examples.spark, _tag_results(list(running_best), "max_iter", limits), schema
    )
    return results_df.withColumnRenamed("objective", "train_loss")


def sweep_train_percent(
    table: DataFrame,
    task: Task,
    percents: Sequence[int],
    seed: int = Split.seed,
    separately: bool = False,
) -> DataFrame:
    """Return a regression's test accuracy per training percentage, each with its own split, encoding and model."""
    examples = build_table_examples(table, task, Split(max(percents) / 100, seed))
    results = _run_regression_trials(
        examples,
        [Variant(percent / 100) for percent in percents],
        separately,
        with_auc=False,
    )
    schema = "train_percent int, n_train bigint, rows_tested bigint, accuracy double"
    return create_local_df(
        examples.spark, _tag_results(results, "train_percent", percents), schema
    )


def run_feature_ablation(examples: Examples, separately: bool = False) -> DataFrame:
    """Return a regression's accuracy and AUC with each feature dropped in turn; ``(none)`` uses all features."""
    features = examples.encoder.columns
    if len(features) < 2:
        raise ValueError("Dropping a feature needs at least two of them")
    variants = [
        Variant(examples.split.ratio, dropped=name) for name in (None, *features)
    ]
    schema = "dropped string, rows_tested bigint, accuracy double, auc double"
    results = _run_regression_trials(examples, variants, separately, with_auc=True)
    return create_local_df(examples.spark, results, schema).fillna("(none)")


def sweep_tree_depth(
    examples: Examples, depths: Sequence[int], settings: Settings = Settings(TREE)
) -> DataFrame:
    """Return leaf counts and accuracies per max depth. One fit suffices: shallower greedy trees are its truncations."""
    spark = examples.spark
    nodes = Tree.fit(examples, replace(settings, max_depth=max(depths))).nodes(spark)
    predictions_by_depth = nodes.predictions_by_depth(
        spark, vector_to_array(F.col("vector")), depths
    )
    predictions = (
        examples.encoder.vectors(examples.test)
        .select(
            F.expr(f"{examples.classes.trained_index('label')} AS actual"),
            predictions_by_depth.alias("by_depth"),
        )
        .selectExpr("actual", "posexplode_outer(by_depth) AS (trial, predicted)")
    )
    results = []
    for depth, metrics in zip(
        depths,
        _collect_trial_metrics(accuracy(predictions, ["trial"]), range(len(depths))),
        strict=True,
    ):
        counts = nodes.class_counts[nodes.leaves(depth)]
        train_accuracy = counts.max(axis=1).sum() / counts.sum()
        results.append(
            metrics
            | {
                "max_depth": depth,
                "n_leaves": len(counts),
                "train_accuracy": train_accuracy,
            }
        )
    schema = "max_depth int, rows_tested bigint, n_leaves int, train_accuracy double, accuracy double"
    return create_local_df(spark, results, schema).withColumnRenamed(
        "accuracy", "test_accuracy"
    )


def sweep_neighbors(examples: Examples, max_neighbors: int) -> DataFrame:
    """Return test accuracy for every ``k`` up to ``min(max_neighbors, n_train)``, using a single KNN search."""
    k_values = range(1, min(max_neighbors, examples.n_train) + 1)
    results = []
    class_index_expr = f"int({examples.classes.trained_index('label')})"
    n_classes = len(examples.classes.trained)
    # Encode each vote as a sort key: its class's running vote count (descending), then the class index to break ties.
    # The minimum key among the first k votes identifies the predicted class.
    running_count_expr = (
        "rank + 1 - size(array_remove(slice(votes, 1, rank + 1), vote))"
    )
    sort_keys_expr = (
        f"transform(votes, (vote, rank) -> vote - {n_classes} * ({running_count_expr}))"
    )
    if k_values:
        predictions = (
            build_index(
                examples.train.withColumn("label", F.expr(class_index_expr)),
                k_values[-1],
            )
            .search(examples.test.selectExpr(f"{class_index_expr} AS actual", "point"))
            .selectExpr("actual", "neighbors.label AS votes")
            .selectExpr("actual", f"{sort_keys_expr} AS standings")
            .selectExpr("*", f"explode(sequence(1, {k_values[-1]})) AS trial")
            .selectExpr(
                "trial",
                "actual",
                f"pmod(array_min(slice(standings, 1, trial)), {n_classes}) AS predicted",
            )
        )
        results = _collect_trial_metrics(accuracy(predictions, ["trial"]), k_values)
    schema = "k int, rows_tested bigint, n_correct bigint, accuracy double"
    return create_local_df(examples.spark, _tag_results(results, "k", k_values), schema)


def sweep_split_seeds(
    examples: Examples, seeds: Sequence[int], k: int = Settings.neighbors
) -> DataFrame:
    """Return KNN accuracy on tabular data for each split seed, using a single search grouped by seed."""
    roles = examples.encoder.roles
    fill_exprs = map(literal, examples.encoder.fills.values())
    split_exprs = [
        f"struct({seed}, {replace(examples.split, seed=seed).trains(examples.keys)})"
        for seed in seeds
    ]
    df = examples.source.selectExpr(
        f"{struct_of(examples.keys)} AS row_key",
        f"{examples.label} AS label",
        f"{text_point(roles.numeric, fill_exprs, roles.categorical)} AS point",
        f"array({', '.join(split_exprs)}) AS sides",
    ).selectExpr("row_key", "label", "point", "inline_outer(sides) AS (group, trains)")
    df = materialize(df)
    index = build_index(df.filter("trains").drop("trains"), k)
    neighbors_df = index.search(
        df.filter("NOT trains").select("group", "label", "point")
    )
    classes = examples.classes.as_array()
    metrics_df = (
        neighbors_df.selectExpr(
            "group AS trial",
            "label",
            f"if(size(neighbors) = {k}, neighbors.label, NULL) AS votes",
        )
        .withColumn("shares", F.expr(vote_shares("votes", classes)))
        .withColumn("hit", F.expr(f"double({argmax_class('shares', classes)} = label)"))
        .groupBy("trial")
        .agg(F.expr("count(*) AS rows_tested"), F.expr("avg(hit) AS accuracy"))
    )
    n_labelled = examples.n_train + examples.n_test
    results = [
        metrics | {"n_train": n_labelled - metrics["rows_tested"]}
        for metrics in _collect_trial_metrics(metrics_df, seeds)
    ]
    schema = "split_seed int, n_train bigint, rows_tested bigint, accuracy double"
    return create_local_df(
        examples.spark, _tag_results(results, "split_seed", seeds), schema
    )
