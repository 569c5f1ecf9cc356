"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.functions.sql import aliased_columns
from marketlens.llm.tasks import Columns, map_batches
from marketlens.llm.workspace import Workspace

BATCHES_PER_CONTRACTION = 50


def label_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0 .. size - 1 with the smallest node in their component, given undirected edges (src, dst)."""
    roots = np.arange(size)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Contract each chunk of edges into stars that link every node to the smallest node in its local component."""
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        parents = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        yield {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-root `node` with its `component`, identified by the smallest reachable node (the root).

    `edges_df` has two bigint columns. Each iteration contracts edges within tasks, merges the parents that
    different tasks assigned to a node, and applies pointer jumping. A chain therefore converges in a logarithmic
    number of iterations, and a high-degree node's edges are never shuffled to a single task. The result is
    stored in `workspace`.
    """
    while True:
        stars_df = map_batches(
            edges_df, _contract_to_stars, "node bigint, parent bigint"
        )
        nodes_df = workspace.store(
            stars_df.groupBy("node").agg(
                *aliased_columns(component="min(parent)", parents="collect_set(parent)")
            )
        )
        grandparents_df = nodes_df.selectExpr(
            "node AS component", "component AS grandparent"
        )
        labels_df = workspace.store(nodes_df.join(grandparents_df, "component", "left"))
        workspace.release(nodes_df)
        if (
            labels_df.filter("grandparent IS NOT NULL OR size(parents) > 1").count()
            == 0
        ):
            return labels_df.select("node", "component")
        edges_df = labels_df.selectExpr(
            "explode(array_append(parents, node)) AS node",
            "coalesce(grandparent, component)",
        )
