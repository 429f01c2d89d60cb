"""Detect missing records in the raw feed without requiring table schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.jsontext import restore_numbers
from rowtide.model import CREATE, DELETE, EDIT_OPS, ROW_OPS, TRUNCATE
from rowtide.operators.envelopes import events, with_field_texts
from rowtide.toolkit.asof import join_nearest
from rowtide.toolkit.keyed import earliest_by
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.timeline import Timeline, previous


def find_unpaired_deletes(records: DataFrame) -> DataFrame:
    """Find deletes without a tombstone and vice versa, matching on topic, key and position."""
    match_keys = ["topic", "record_key", "pos"]
    keyed = records.where(F.col("record_key").isNotNull())
    deletes_and_tombstones = (
        events(keyed, [DELETE])
        .select(keyed.columns)
        .union(keyed.where(F.isnull("value")))
    )
    delete_count = F.count("value")
    tombstone_count = F.count_if(F.isnull("value"))
    problem = F.when(delete_count == 0, "NO_DELETE").when(
        tombstone_count == 0, "NO_TOMBSTONE"
    )
    checked = deletes_and_tombstones.groupBy(*match_keys).agg(
        F.min("record_id").alias("record_id"), problem.alias("problem")
    )
    return checked.where(F.col("problem").isNotNull())


def missed_changes(records: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with earlier events from the same capture.

    Updating or deleting a row removed by a delete or truncate indicates a MISSED_CREATE. Creating a
    row that still exists indicates a MISSED_DELETE. A `before` image that differs from the previous
    `after` indicates a MISSED_UPDATE, with the mismatches listed in `fields`. Only fields present
    in both images are compared, and numbers are compared by value, so adding, dropping or retyping
    a column is not reported. A row's first event is reported only if the table is known to have
    been empty.
    """
    table_keys = ["connector", "db", "tbl"]
    row_keys = [*table_keys, "record_key"]
    op = F.col("op")
    is_keyed = op.isin(*ROW_OPS) & F.col("record_key").isNotNull()
    events_df = with_field_texts(
        events(records, having=table_keys).where(is_keyed | (op == TRUNCATE))
    )
    events_df = events_df.withColumn(
        "record_key", F.when(is_keyed, F.col("record_key"))
    )
    events_df = events_df.select("record_id", *row_keys, "pos", "op", "before", "after")
    deduplicated = materialize(earliest_by(events_df, [*row_keys, "pos"], "record_id"))

    changes = deduplicated.where(is_keyed)
    before = F.col("before")
    prior_after = F.col("prior.after")
    common_fields = F.array_intersect(F.map_keys(before), F.map_keys(prior_after))
    mismatched_fields = F.filter(
        common_fields, lambda name: ~_values_equal(before[name], prior_after[name])
    )
    with_prior = materialize(
        Timeline.of(changes, row_keys, "pos")
        .scan(changes, prior=previous(F.struct("pos", "op", "after")))
        .where(op.isin(*EDIT_OPS))
        .withColumn("differing", F.sort_array(mismatched_fields))
        .withColumn("prior", F.col("prior").dropFields("after"))
        .select("record_id", *row_keys, "pos", "op", "prior", "differing")
    )

    truncates = deduplicated.where(op == TRUNCATE).select(*table_keys, "pos")
    was_truncated = F.col("match").isNotNull() & (
        F.struct("match.pos") > F.struct("prior.pos")
    )
    was_removed = was_truncated | (F.col("prior.op") == DELETE)
    problem = (
        F.when(op == CREATE, F.when(~was_removed, "MISSED_DELETE"))
        .when(was_removed, "MISSED_CREATE")
        .when(F.array_size("differing") > 0, "MISSED_UPDATE")
    )
    gaps = join_nearest(with_prior, truncates, table_keys, "record_id").where(
        problem.isNotNull()
    )
    return gaps.select(
        "record_id",
        *row_keys,
        "pos",
        F.col("prior.pos").alias("previous_pos"),
        problem.alias("problem"),
        F.when(problem == "MISSED_UPDATE", F.array_join("differing", ",")).alias(
            "fields"
        ),
    )


def _values_equal(left: Column, right: Column) -> Column:
    """Check whether two field values are equal as strings or represent the same number."""
    left_raw = restore_numbers(left)
    right_raw = restore_numbers(right)
    # Compare as double for range and as decimal for precision.
    doubles_equal = left_raw.try_cast("double") == right_raw.try_cast("double")
    decimals_equal = left_raw.try_cast("decimal(38,18)").eqNullSafe(
        right_raw.try_cast("decimal(38,18)")
    )
    return left.eqNullSafe(right) | (
        ((left != left_raw) | (right != right_raw)) & doubles_equal & decimals_equal
    ).eqNullSafe(True)
