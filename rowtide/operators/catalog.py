"""Derive table versions, column changes, renames and shard mismatches from the schema history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.naming import is_shard, logical_table
from rowtide.toolkit.asof import join_nearest
from rowtide.toolkit.chains import follow_chains
from rowtide.toolkit.keyed import earliest_by, latest_by
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.timeline import Timeline, following, previous, running_count

CREATE = "CREATE"
ALTER = "ALTER"
RENAME = "RENAME"
DROP = "DROP"

_TABLE_EVENT_KEY = ["db", "tbl", "pos"]


def get_parsed_statements(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the successfully parsed DDL statements, deduplicated by table and position.

    Large columns are dropped unless listed in `extra_cols`.
    """
    is_parsed = F.col("tbl").isNotNull() & F.col("change_type").isin(
        CREATE, ALTER, RENAME, DROP
    )
    columns = [
        *_TABLE_EVENT_KEY,
        "history_id",
        "change_type",
        "previous_tbl",
        *extra_cols,
    ]
    return earliest_by(
        history.where(is_parsed).select(columns), _TABLE_EVENT_KEY, "history_id"
    )


def versions(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each table name's schema versions, valid over [`from_pos`, `to_pos`).

    Every statement except DROP starts a version, which ends at the next statement on that name,
    including a rename away from it. `replaced` holds the `history_id` and `extra_cols` of the
    version that ended at this version's `from_pos`.
    """
    starts_version = F.col("opens")
    payload = F.struct("history_id", *extra_cols)
    events = _table_events(history, extra_cols)
    versioned = Timeline.of(
        _explode_affected_tables(history), ["db", "tbl"], "pos"
    ).scan(
        latest_by(events, _TABLE_EVENT_KEY, "is_own"),
        version_no=running_count(starts_version),
        to_pos=following(F.col("pos")),
        before=previous(F.struct(F.when(starts_version, payload).alias("version"))),
    )
    return versioned.where(starts_version).select(
        "db",
        "tbl",
        "version_no",
        "history_id",
        "change_type",
        F.col("pos").alias("from_pos"),
        "to_pos",
        *extra_cols,
        "previous_tbl",
        F.col("before.version").alias("replaced"),
    )


def current_tables(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `db`, `tbl` and `extra_cols` for the tables that exist at the end of the history."""
    latest_events = latest_by(
        _table_events(history, extra_cols), ["db", "tbl"], "pos", "is_own"
    )
    return latest_events.where("opens").select("db", "tbl", *extra_cols)


def declared_columns(defs: Column) -> Column:
    """Drop unnamed column definitions and deduplicate by name. Null input gives an empty array."""
    unique_defs = F.filter(
        defs,
        lambda column, index: F.array_position(defs["name"], column["name"])
        == index + 1,
    )
    return F.coalesce(unique_defs, F.array())


def find_column(defs: Column, name: Column) -> Column:
    """Return the first column definition with the given name, or null."""
    return F.get(defs, (F.array_position(defs["name"], name) - 1).cast("int"))


def column_changes(history: DataFrame) -> DataFrame:
    """Return each ALTER's column-level changes, flagging those that can break consumers."""
    old_defs = F.col("replaced.column_defs")
    new_defs = F.col("column_defs")
    name = F.col("column_name")
    names = F.array_union(
        declared_columns(old_defs)["name"], declared_columns(new_defs)["name"]
    )
    column_pairs = (
        versions(history, "column_defs")
        .where((F.col("change_type") == ALTER) & F.col("replaced").isNotNull())
        .withColumn("column_name", F.explode(names))
        .withColumns(
            {"old": find_column(old_defs, name), "new": find_column(new_defs, name)}
        )
    )
    old, new = F.col("old"), F.col("new")
    unchanged = {
        attr: old[attr].eqNullSafe(new[attr])
        for attr in ("type_name", "size", "scale", "optional")
    }
    change = (
        F.when(old.isNull(), "ADDED")
        .when(new.isNull(), "DROPPED")
        .when(
            ~(unchanged["type_name"] & unchanged["size"] & unchanged["scale"]),
            "RETYPED",
        )
        .when(~unchanged["optional"], "NULLABILITY")
    )
    is_newly_required = new["optional"].eqNullSafe(False) & ~unchanged["optional"]
    is_int_widened = (old["type_name"] == "INT") & (new["type_name"] == "BIGINT")
    is_size_widened = (
        unchanged["type_name"] & unchanged["scale"] & (new["size"] > old["size"])
    )
    is_lossy = (change == "RETYPED") & ~(is_int_widened | is_size_widened).eqNullSafe(
        True
    )
    return column_pairs.where(change.isNotNull()).select(
        "db",
        "tbl",
        F.col("from_pos").alias("pos"),
        name,
        change.alias("change"),
        old["type_name"].alias("old_type"),
        new["type_name"].alias("new_type"),
        (new.isNull() | is_newly_required | is_lossy).alias("breaking"),
    )


def find_shard_schema_mismatches(history: DataFrame) -> DataFrame:
    """Find columns that are missing or inconsistent across a logical table's current shards."""
    shards = current_tables(history, "column_defs").where(is_shard(F.col("tbl")))
    shards = materialize(
        shards.select(
            "db", logical_table(F.col("tbl")).alias("logical_tbl"), "column_defs"
        )
    )
    table_key = ["db", "logical_tbl"]
    column_stats = (
        shards.select(
            *table_key,
            F.explode(declared_columns(F.col("column_defs"))).alias("column"),
        )
        .groupBy(*table_key, F.col("column.name").alias("column_name"))
        .agg(
            F.count("*").alias("shards_with"),
            F.count_distinct("column").alias("definitions"),
        )
    )
    return (
        column_stats.join(
            shards.groupBy(*table_key).agg(F.count("*").alias("shards")), table_key
        )
        .where("shards_with < shards OR definitions > 1")
        .select(*table_key, "column_name", "shards", "shards_with", "definitions")
    )


def rename_lineage(history: DataFrame) -> DataFrame:
    """Trace each created table through renames and swaps to its final name or its drop."""
    change_type = F.col("change_type")
    statements = materialize(get_parsed_statements(history))
    removed_name = F.when(change_type == DROP, F.col("tbl")).otherwise(
        F.col("previous_tbl")
    )
    removals = statements.where(change_type.isin(RENAME, DROP)).select(
        "db", removed_name.alias("tbl"), "pos", "history_id", change_type
    )
    removals = earliest_by(removals, ["db", "tbl", "pos"], "history_id")
    additions = statements.where(change_type.isin(CREATE, RENAME))
    edges = join_nearest(
        additions, removals, ["db", "tbl"], "history_id", forward=True
    ).select(
        F.col("history_id").alias("node"),
        F.when(F.col("match.change_type") == RENAME, F.col("match.history_id")).alias(
            "next"
        ),
        F.col("tbl").alias("final_name"),
        F.col("match").isNotNull().alias("dropped"),
    )
    final_states = follow_chains(edges).withColumnsRenamed(
        {"node": "history_id", "steps": "renames"}
    )
    created = statements.where(change_type == CREATE).select(
        "history_id", "db", F.col("tbl").alias("created_as")
    )
    return created.join(
        final_states.select("history_id", "final_name", "renames", "dropped"),
        "history_id",
    )


def _table_events(history: DataFrame, extra_cols: Sequence[str]) -> DataFrame:
    """Return one row per statement and affected table name; `opens` marks a new version."""
    starts_version = F.col("is_own") & (F.col("change_type") != DROP)
    return _explode_affected_tables(
        get_parsed_statements(history, *extra_cols)
    ).withColumn("opens", starts_version)


def _explode_affected_tables(statements: DataFrame) -> DataFrame:
    """Emit a row for each statement's target table (`is_own`), plus one for a rename's old name."""
    old_name = F.when(F.col("change_type") == RENAME, F.col("previous_tbl"))
    names = F.create_map(F.lit(True), "tbl", F.lit(False), old_name)
    exploded = statements.select(
        *statements.drop("tbl").columns, F.explode(names).alias("is_own", "tbl")
    )
    return exploded.where(F.col("tbl").isNotNull())
