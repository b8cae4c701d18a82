"""Connected components of a graph with 64-bit integer node IDs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.llm.rows import broadcast_if_small, required_group_count, hash_group
from classmill.operators.partitioning import BYTES_PER_ENTRY
from classmill.storage import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with one edge from every other node to the component's smallest node."""
    nodes, endpoints = np.unique(np.append(src, dst), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_child = nodes[roots] != nodes
    return nodes[is_child], nodes[roots[is_child]]


def _contract(links: pa.Table) -> pa.Table:
    return pa.table(
        list(contract_to_stars(links["node"].to_numpy(), links["root"].to_numpy())),
        ["node", "root"],
    )


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root node to its component's smallest node, given edges from ``node`` to a smaller ``root``.

    Each iteration contracts bounded groups of edges into stars, then repoints every edge to its root's parent.
    Edges are grouped by their larger endpoint, so the centre of a huge component does not skew one task, and the
    edge count never grows. Every iteration is checkpointed, and the loop runs until convergence.
    """
    links = materialize(links)
    n_edges = links.count()
    while n_edges:
        grouped = links.withColumn(
            "group", hash_group(required_group_count(n_edges, links_per_task), "node")
        ).groupBy("group")
        stars_df = materialize(grouped.applyInArrow(_contract, EDGE_SCHEMA))
        parents_df = materialize(
            stars_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        joined_df = stars_df.join(
            broadcast_if_small(parents_df, n_edges * BYTES_PER_ENTRY), "root", "left"
        )
        n_edges, n_nodes, n_repointed = joined_df.agg(
            F.count("*"), F.count_distinct("node"), F.count("above")
        ).first()
        if n_edges == n_nodes and not n_repointed:
            return stars_df
        links = joined_df.select("node", F.coalesce("above", "root").alias("root"))
    return links
