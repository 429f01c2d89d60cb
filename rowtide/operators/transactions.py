"""Source transactions that span the change feeds of multiple tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import source_day
from rowtide.model import EDIT_OPS
from rowtide.operators.change_feed import ChangeFeed
from rowtide.toolkit.components import connected_components
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join


def group_independent_transactions(feeds: Sequence[ChangeFeed]) -> DataFrame:
    """Group each day's transactions so that no two groups modify the same row.

    Every transaction that modifies a row is linked to the one with the lowest GTID for that row.
    This gives the same connected components as linking all pairs, with only one edge per change.
    """
    modified_rows = reduce(
        DataFrame.unionByName,
        [_get_modified_rows(feed, index) for index, feed in enumerate(feeds)],
    )
    txn_days = materialize(
        modified_rows.groupBy("gtid").agg(source_day(F.min("ts_ms")).alias("day"))
    )
    rows_with_day = materialize(
        skew_join(modified_rows, txn_days, ["gtid"]).drop("ts_ms")
    )
    daily_row_key = ["day", "table", "row_key"]
    min_gtids = rows_with_day.groupBy(*daily_row_key).agg(F.min("gtid").alias("hub"))
    joined = skew_join(rows_with_day, min_gtids, daily_row_key, match_nulls=True)
    edges = joined.select("day", "hub", "gtid").toDF("scope", "a", "b")

    members = materialize(connected_components(edges).toDF("gtid", "component"))
    groups = members.groupBy("component").agg(
        F.min("gtid").alias("smallest"), F.count("*").alias("size")
    )
    return txn_days.join(
        skew_join(members, groups, ["component"]), "gtid", "left"
    ).select(
        "gtid",
        "day",
        F.coalesce("smallest", "gtid").alias("group_gtid"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _get_modified_rows(feed: ChangeFeed, table_index: int) -> DataFrame:
    changes = feed.changes(EDIT_OPS).where(F.col("source.gtid").isNotNull())
    key_columns = F.lit(table_index).alias("table"), F.col(feed.key).cast(
        "string"
    ).alias("row_key")
    return changes.select("source.gtid", "source.ts_ms", *key_columns)
