"""Greedy Gini decision trees for sparse vectors of any dimension, with exact split finding.

MLlib's tree bins every feature of every row, including zeros. This one grows level by level from Spark aggregations
over the stored entries only. A split separates the values of one feature that lie at or beyond a ``bound``, moving
away from zero, so implicit zeros never need to be materialised.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from classmill.functions.sql import array_of, array_literal, once
from classmill.models.classifier import Classifier
from classmill.operators.examples import Examples
from classmill.operators.labels import Classes
from classmill.operators.partitioning import with_running_totals
from classmill.settings import Settings
from classmill.storage import materialize, read_text, write_text

# Relative purity gain that a split must exceed, so that rounding error alone cannot trigger one.
MIN_GAIN = 1e-12


class Node(NamedTuple):
    """Training class counts and, for internal nodes, a split. Rows at or beyond the bound go to ``child + 1``."""

    counts: list[int]
    index: int | None = None
    bound: float | None = None
    child: int | None = None


def _leaf_index_expr(nodes: list[Node], depth: int) -> str:
    """Build a SQL expression for the index of the leaf that a ``point`` reaches."""
    index, bound, child = (
        f"{array_literal((getattr(node, name) for node in nodes), data_type)}[at]"
        for name, data_type in (("index", "int"), ("bound", "double"), ("child", "int"))
    )
    value = f"coalesce(get(point.values, int(array_position(point.indices, {index})) - 1), 0)"
    next_node = f"coalesce({child} + int({value} * sign({bound}) >= abs({bound})), at)"
    return f"aggregate(array_repeat(0, {depth}), 0, (at, level) -> {next_node})"


def _node_counts_expr(nodes: list[Node], node_id_expr: str) -> str:
    return f"{array_of((array_literal(node.counts, 'double') for node in nodes), 'array<double>')}[{node_id_expr}]"


def _find_best_splits(
    train_df: DataFrame, nodes: list[Node], frontier: list[int], depth: int
) -> list[Row]:
    """Return each frontier leaf's best split and right-child class counts. Ties go to the lowest feature index."""
    count_cols = [f"class_{i}" for i in range(len(nodes[0].counts))]
    value_counts_df = (
        train_df.selectExpr(
            "label", "point", f"{once(_leaf_index_expr(nodes, depth))} AS node"
        )
        .filter(F.col("node").isin(frontier))
        .selectExpr(
            "label",
            "node",
            "point.values",
            "posexplode(point.indices) AS (entry, index)",
        )
        .selectExpr(
            "label",
            "node",
            "index",
            "sign(values[entry]) AS side",
            "abs(values[entry]) AS size",
        )
        .filter("size > 0")
        .groupBy("node", "index", "side", "size")
        .agg(
            *[
                F.expr(f"count_if(label = {i}) AS {name}")
                for i, name in enumerate(count_cols)
            ]
        )
    )

    def purity_expr(counts: list[str]) -> str:
        return f"try_divide({' + '.join(f'pow({count}, 2)' for count in counts)}, {' + '.join(counts)})"

    right = [f"{name}_through" for name in count_cols]
    left = [f"(counts[{i}] - {count})" for i, count in enumerate(right)]
    return (
        with_running_totals(
            value_counts_df, ["node", "index", "side"], [F.desc("size")], count_cols
        )
        .withColumn("counts", F.expr(_node_counts_expr(nodes, "node")))
        .withColumn("loss", F.expr(f"-{purity_expr(right)} - {purity_expr(left)}"))
        .filter("loss IS NOT NULL")
        .groupBy("node")
        .agg(
            F.expr(
                f"min(struct(loss, index, side * size AS bound, array({', '.join(right)}) AS beyond)) AS best"
            )
        )
        .selectExpr("node", "-best.loss", "best.index", "best.bound", "best.beyond")
        .collect()
    )


class SparseTree(Classifier):
    """A decision tree stored as a list of nodes. Probabilities are the training class proportions in each leaf."""

    @staticmethod
    def _fit_model(examples: Examples, settings: Settings) -> list[Node]:
        train_df = materialize(
            examples.train.selectExpr(
                f"{examples.classes.trained_index('label')} AS label", "point"
            )
        )
        nodes, level = [
            Node([count for count in examples.classes.n_train if count])
        ], range(1)
        for depth in range(settings.max_depth):
            frontier = [
                node_id
                for node_id in level
                if max(nodes[node_id].counts) < sum(nodes[node_id].counts)
            ]
            if not frontier:
                break
            for node_id, purity, index, bound, right in sorted(
                _find_best_splits(train_df, nodes, frontier, depth)
            ):
                counts = nodes[node_id].counts
                if purity > (1 + MIN_GAIN) * sum(count**2 for count in counts) / sum(
                    counts
                ):
                    nodes[node_id] = Node(counts, index, bound, len(nodes))
                    nodes += [
                        Node(
                            [
                                n - n_right
                                for n, n_right in zip(counts, right, strict=True)
                            ]
                        ),
                        Node(right),
                    ]
            level = range(level.stop, len(nodes))
        return nodes

    def _with_probability(self, points_df: DataFrame) -> DataFrame:
        prob_nodes = [
            Node([count / sum(node.counts) for count in node.counts])
            for node in self.model
        ]
        scored_df = points_df.withColumn(
            "shares",
            F.expr(
                _node_counts_expr(
                    prob_nodes, _leaf_index_expr(self.model, self.settings.max_depth)
                )
            ),
        )
        return scored_df.withColumn(
            "probability", F.expr(self.classes.for_all("shares"))
        )

    def describe(self) -> dict:
        return {"n_nodes": len(self.model)}

    def _save_model(self, spark: SparkSession, folder: str) -> None:
        write_text(
            spark,
            f"{folder}/nodes.json",
            json.dumps([node._asdict() for node in self.model]),
        )

    @staticmethod
    def load_model(spark: SparkSession, folder: str, classes: Classes) -> list[Node]:
        return [
            Node(**fields)
            for fields in json.loads(read_text(spark, f"{folder}/nodes.json"))
        ]
