"""Resolve chains of any length by pointer jumping, in a logarithmic number of joins."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join


def follow_chains(links: DataFrame) -> DataFrame:
    """Return each node with the columns of its chain's terminal node and the distance in `steps`.

    `links` has a unique `node`, a `next` that is another node or null, and any other columns. It
    must be acyclic. Each iteration doubles the distance covered by the unresolved nodes and writes
    only those nodes.
    """
    payload_columns = [
        column for column in links.columns if column not in ("node", "next")
    ]
    has_next = F.col("next").isNotNull()
    active = materialize(links.withColumn("steps", has_next.cast("bigint")))
    resolved: list[DataFrame] = []
    while not active.where(has_next).isEmpty():
        all_nodes = reduce(DataFrame.unionByName, resolved, active)
        resolved.append(active.where(~has_next))
        unresolved = (
            active.where(has_next)
            .select("node", "steps", "next")
            .toDF("_walker", "_walked", "node")
        )
        active = materialize(
            skew_join(unresolved, all_nodes, ["node"]).select(
                F.col("_walker").alias("node"),
                "next",
                *payload_columns,
                (F.col("_walked") + F.col("steps")).alias("steps"),
            )
        )
    return reduce(DataFrame.unionByName, resolved, active).drop("next")
