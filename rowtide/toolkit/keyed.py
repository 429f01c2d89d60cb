"""Per-key deduplication and aggregation, and null-safe joins.

The reductions use partial aggregation, so a hot key shrinks to one row per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` for each key; nulls sort lowest."""
    return _select_row_per_key(F.max_by, rows, keys, order_by)


def earliest_by(rows: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` for each key."""
    return _select_row_per_key(F.min_by, rows, keys, order_by)


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return rows.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in rows.columns if c not in keys]
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join on `keys`, preserving the left side's column order. Null-safe by default."""
    renamed = {key: f"_right_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(right_key)) for key, right_key in renamed.items()]
    conditions = [
        lhs.eqNullSafe(rhs) if match_nulls else lhs == rhs for lhs, rhs in key_pairs
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def _select_row_per_key(
    agg_fn: Callable, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_columns = [column for column in rows.columns if column not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*value_columns), F.struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(rows.columns)
