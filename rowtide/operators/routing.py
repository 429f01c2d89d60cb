"""Match tables to capture configurations using their include lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import is_capturing
from rowtide.operators.envelopes import events
from rowtide.toolkit.scratch import materialize, materialize_all
from rowtide.toolkit.skew import (
    many_to_many_join,
    materialize_for_size_stats,
    skew_join,
)

_TABLE_KEY = ["db", "tbl"]


def match_include_lists(
    tables: DataFrame, configs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the `config_id` and `extra_columns` of every configuration that includes each table.

    An include list is '<db>.<tbl>' split on commas. Each entry is either a fully qualified table
    name or a prefix pattern ending in '.*'. To match patterns with an equi-join too, each table
    name is exploded into its prefixes, one per distinct pattern length in its database.
    """
    entry = F.col("entry")
    columns = ["config_id", *extra_columns]
    is_pattern = entry.endswith(".*")
    match_text = F.when(is_pattern, F.left(entry, F.length(entry) - 2)).otherwise(entry)
    entries = (
        configs.withColumnRenamed("id", "config_id")
        .withColumn("entry", F.explode(F.split(_qualified_table_name(), ",")))
        .withColumn("entry", F.trim(entry))
        .select(
            *columns, "db", is_pattern.alias("is_pattern"), match_text.alias("text")
        )
    )
    patterns = entries.where("is_pattern").groupBy("db")
    pattern_lengths = patterns.agg(F.collect_set(F.length("text")).alias("lengths"))
    prefix_lengths = F.filter(
        F.coalesce("lengths", F.array()),
        lambda n: n <= F.length(_qualified_table_name()),
    )
    candidates = (
        skew_join(tables, pattern_lengths, ["db"], "left")
        .withColumn(
            "length", F.explode(F.array_append(prefix_lengths, F.lit(None).cast("int")))
        )
        .select(
            *_TABLE_KEY,
            F.col("length").isNotNull().alias("is_pattern"),
            F.coalesce(
                F.left(_qualified_table_name(), F.col("length")),
                _qualified_table_name(),
            ).alias("text"),
        )
    )
    matches = many_to_many_join(candidates, entries, ["db", "is_pattern", "text"])
    return matches.select(*_TABLE_KEY, *columns).distinct()


def route(records: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per event and matching configuration; `config_id` is null if none matches."""
    event_rows = materialize(events(records).select("record_id", *_TABLE_KEY))
    tables = materialize_for_size_stats(event_rows.select(*_TABLE_KEY).distinct())
    matched = match_include_lists(tables, configs)
    unmatched = tables.join(matched.select(*_TABLE_KEY).distinct(), _TABLE_KEY, "anti")
    routes = materialize(matched.unionByName(unmatched, allowMissingColumns=True))
    return many_to_many_join(event_rows, routes, _TABLE_KEY, match_nulls=True).select(
        "record_id", "config_id", *_TABLE_KEY
    )


def compute_coverage(tables: DataFrame, configs: DataFrame) -> DataFrame:
    """Classify each table as captured once, multiple times or not at all, given current statuses."""
    include_lists = materialize(
        configs.select("id", *_TABLE_KEY, is_capturing().alias("is_live"))
    )
    counts = (
        match_include_lists(tables, include_lists, "is_live")
        .groupBy(*_TABLE_KEY)
        .agg(F.count("*").alias("configs"), F.count_if("is_live").alias("running"))
    )
    coverage = (
        F.when(F.col("configs") == 0, "UNCONFIGURED")
        .when(F.col("running") == 0, "IDLE")
        .when(F.col("running") == 1, "CAPTURED")
        .otherwise("DUPLICATED")
    )
    return (
        tables.join(counts, _TABLE_KEY, "left")
        .fillna(0)
        .withColumn("coverage", coverage)
    )


def find_affected_captures(
    column_changes: DataFrame, positions: DataFrame, records: DataFrame
) -> DataFrame:
    """Return one row per breaking DDL statement and capture that includes its table.

    `positions` holds the captures with their `connector` and `resume_pos`. In the result, `columns`
    lists the columns with breaking changes. Stored offsets can lag or be reset, so `reached_pos` is
    the greater of a capture's offset and its highest delivered position. `state` is PENDING if the
    statement is past `reached_pos`, REACHED if not, and UNKNOWN if the capture has neither value.
    """
    column_names = F.array_join(F.sort_array(F.collect_list("column_name")), ",").alias(
        "columns"
    )
    breaking = (
        column_changes.where("breaking").groupBy(*_TABLE_KEY, "pos").agg(column_names)
    )
    delivered = records.groupBy("connector").agg(F.max("pos").alias("delivered_pos"))
    breaking, positions, delivered = materialize_all(breaking, positions, delivered)
    positions = skew_join(positions, delivered, ["connector"], "left")
    positions = positions.withColumn(
        "reached_pos", F.greatest("resume_pos", "delivered_pos")
    )

    tables = breaking.select(*_TABLE_KEY).distinct()
    routes = materialize(match_include_lists(tables, positions, "reached_pos"))
    is_pending = F.col("pos") > F.col("reached_pos")
    state = (
        F.when(is_pending, "PENDING").when(~is_pending, "REACHED").otherwise("UNKNOWN")
    )
    affected = many_to_many_join(breaking, routes, _TABLE_KEY)
    return affected.select(
        "config_id", *breaking.columns, "reached_pos", state.alias("state")
    )


def _qualified_table_name() -> Column:
    return F.concat("db", F.lit("."), "tbl")
