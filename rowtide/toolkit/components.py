"""Connected components for graphs of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.session import MAX_TASK_ROWS, get_tuning_setting
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` that has an edge with a representative of its `component`.

    `edges` has string endpoints `a` and `b`, and a `scope`; no path may span multiple scopes. The
    graph is contracted with joins until every scope fits in a single task, which labels it locally
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    max_task_rows = get_tuning_setting(edges.sparkSession, MAX_TASK_ROWS)
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while (
        not edges.groupBy("scope")
        .count()
        .where(F.col("count") > max_task_rows)
        .isEmpty()
    ):
        leaders = materialize(_choose_leaders(edges, len(contractions)))
        contractions.append(leaders)
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = skew_join(
                contracted,
                leaders.withColumnRenamed("node", endpoint),
                [endpoint],
                like=edges,
            )
            contracted = contracted.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialize(_normalize_edges(contracted))

    labels = _label_small_scopes(edges)
    for leaders in reversed(contractions):
        joined = skew_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select("scope", *endpoints).distinct()


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's lowest-ranked neighbour, counting the node itself.

    The first iteration ranks by name, which collapses a star around its smallest member in one
    step. Later iterations rank pseudo-randomly, which shrinks any graph by a constant factor.
    """

    def with_rank(node: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), node) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    best = F.least(with_rank("a"), with_rank("b")).alias("best")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), best)
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _label_small_scopes(edges: DataFrame) -> DataFrame:
    def label_scope(scope: pa.Table) -> pa.Table:
        nodes = pa.concat_arrays(
            scope["a"].chunks + scope["b"].chunks
        ).dictionary_encode()
        a, b = np.split(nodes.indices.to_numpy(), 2)
        root = np.arange(len(nodes.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table(
            {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
        )

    return edges.groupBy("scope").applyInArrow(
        label_scope, "node string, component string"
    )
