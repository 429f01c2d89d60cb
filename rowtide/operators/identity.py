"""Stable table and column IDs that persist across renames. A reused name gets a new ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.sqltypes import spark_type
from rowtide.operators import catalog
from rowtide.toolkit.chains import follow_chains
from rowtide.toolkit.scratch import materialize


def assign_schema_ids(
    history: DataFrame, renames: DataFrame | None = None
) -> DataFrame:
    """Return schema versions with a `table_id`, plus an `id` and `spark_type` for all `columns`.

    An ID refers to the statement that introduced the table or column, so it is stable as the
    history grows. It is resolved by linking each table and column to its previous version and
    tracing that lineage to the root. `renames` optionally lists the `old_name` and `new_name` of
    renamed columns.
    """
    derived_columns = {
        "columns": catalog.declared_columns(F.col("column_defs")),
        "renames_column": F.col("ddl").rlike(r"(?i)\b(RENAME\s+COLUMN|CHANGE)\s"),
    }
    versions = catalog.versions(
        history.withColumns(derived_columns), *derived_columns
    ).drop("replaced")
    versions = materialize(_with_renames(versions, renames))
    sorted_slots = F.sort_array(F.collect_list(F.struct("node.slot", "id")))
    ids = (
        follow_chains(_links(versions))
        .groupBy("node.history_id")
        .agg(sorted_slots["id"].alias("ids"))
    )

    def with_id_and_type(column: Column, index: Column) -> Column:
        typed_column = column.withField("spark_type", spark_type(column))
        return typed_column.withField("id", F.col("ids")[index + 1])

    return versions.join(ids, "history_id").select(
        "db",
        "tbl",
        "history_id",
        "from_pos",
        "to_pos",
        F.col("ids")[0].alias("table_id"),
        F.transform("columns", with_id_and_type).alias("columns"),
    )


def _with_renames(versions: DataFrame, renames: DataFrame | None) -> DataFrame:
    """Add `renamed`: the known column renames in each version's DDL statement, or null."""
    if renames is None:
        null_renames = F.lit(None).cast(
            "array<struct<new_name string, old_name string>>"
        )
        return versions.withColumn("renamed", null_renames)
    rename_pairs = F.sort_array(F.collect_set(F.struct("new_name", "old_name"))).alias(
        "renamed"
    )
    renames_by_version = renames.groupBy(
        "db", "tbl", F.col("pos").alias("from_pos")
    ).agg(rename_pairs)
    return versions.join(renames_by_version, ["db", "tbl", "from_pos"], "left")


def _links(versions: DataFrame) -> DataFrame:
    """Build a lineage node per version and slot. Slot 0 is the table and slot n its nth column."""
    change_type = F.col("change_type")
    slot = F.col("slot")
    parent_slot = F.col("parent_slot")
    # The explode copies each version's row once per slot, so prune column definitions to names.
    versions = versions.withColumn("names", F.col("columns.name")).drop("columns")
    parent = F.struct("history_id", "names")
    parent_versions = versions.select("db", "tbl", "to_pos", parent).toDF(
        "db", "was", "from_pos", "parent"
    )
    parent_table = F.when(
        change_type == catalog.RENAME, F.col("previous_tbl")
    ).otherwise(F.col("tbl"))
    has_parent = F.col("parent").isNotNull() & (change_type != catalog.CREATE)
    parent_node = F.struct("parent.history_id", parent_slot.alias("slot"))
    return (
        versions.withColumn("was", parent_table)
        .join(parent_versions, ["db", "was", "from_pos"], "left")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("names"))))
        .withColumn("parent_slot", F.when(has_parent, _previous_column_position(slot)))
        .select(
            F.struct("history_id", slot).alias("node"),
            F.when(parent_slot.isNotNull(), parent_node).alias("next"),
            F.concat_ws("#", "history_id", slot).alias("id"),
        )
    )


def _previous_column_position(slot: Column) -> Column:
    """Return a column's position in the previous schema version, or null if it is new.

    An explicit rename takes precedence. Rename lists can be incomplete, so a rename is also
    inferred if the statement renames a column and the previous name at this position is gone.
    """
    names = F.col("names")
    parent_names = F.col("parent.names")
    name = F.get(names, slot - 1)

    def find_parent_slot(old_name: Column) -> Column:
        return F.nullif(F.array_position(parent_names, old_name), F.lit(0)).cast("int")

    def was_renamed(old_name: Column) -> Column:
        return F.array_contains("renamed.old_name", old_name).eqNullSafe(True)

    renamed_from = F.get(F.filter("renamed", lambda pair: pair["new_name"] == name), 0)[
        "old_name"
    ]
    parent_name = F.get(parent_names, slot - 1)
    is_inferred_rename = (
        F.col("renames_column")
        & ~F.array_contains(names, parent_name)
        & ~was_renamed(parent_name)
    )
    same_name_slot = F.when(~was_renamed(name), find_parent_slot(name))
    return F.coalesce(
        find_parent_slot(renamed_from),
        same_name_slot,
        F.when((slot == 0) | is_inferred_rename, slot),
    )
