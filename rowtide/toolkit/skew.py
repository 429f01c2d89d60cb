"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and
the next operator does not rely on the join's partitioning. A join to an aggregate, the usual case
here, does not qualify, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.search import array_literal, count_at_most
from rowtide.session import MIN_HOT_KEY_ROWS, get_tuning_setting
from rowtide.toolkit.keyed import join_on
from rowtide.toolkit.parallel import estimate_size_bytes
from rowtide.toolkit.scratch import materialize

# Caps the sample size, the number of boundaries and all per-slice state, regardless of input size.
MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 32
_SLICES_PER_TASK = 4


class HotKeys:
    """Keys with too many rows for one task, each range-partitioned into slices by integer columns.

    A slice boundary is a list of the key's hash and one value per `order` column. Boundaries are
    sampled and affect only load balancing, never the results.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], boundaries: Sequence[Sequence]
    ):
        self.keys, self.order = list(keys), list(order)
        self._cuts = sorted(
            boundaries, key=lambda bound: [(x is not None, x) for x in bound]
        )
        self._cuts_per_key = dict(
            Counter(bound[0] for bound in self._cuts).most_common()
        )

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        smallest: int | None = None,
    ) -> HotKeys:
        """Detect hot keys by counting `rows` and sampling the key and order columns.

        If `keys` is empty, all rows are treated as one key. A key with fewer rows than `smallest`
        (default: `MIN_HOT_KEY_ROWS`) is never hot.
        """
        spark, row_count = rows.sparkSession, rows.count()
        if smallest is None:
            smallest = get_tuning_setting(spark, MIN_HOT_KEY_ROWS) if keys else 0
        threshold = max(
            row_count / int(spark.conf.get("spark.sql.shuffle.partitions")), smallest
        )
        if row_count <= threshold:
            return cls(keys, order, [])

        slice_size = max(threshold / _SLICES_PER_TASK, row_count / MAX_SLICES, 1)
        stride = min(_SAMPLES_PER_SLICE, int(slice_size))
        sample_df = rows.select(_sort_key(keys, order).alias("place")).sample(
            stride / slice_size, seed=0
        )
        rank = F.row_number().over(
            Window.partitionBy(F.col("place")[0]).orderBy("place")
        )
        boundaries_df = sample_df.withColumn("rank", rank).where(
            F.col("rank") % stride == 0
        )
        boundaries = [row.place for row in boundaries_df.collect()]
        slices_per_key = Counter(bound[0] for bound in boundaries)
        return cls(
            keys,
            order,
            [
                bound
                for bound in boundaries
                if slices_per_key[bound[0]] >= _SLICES_PER_TASK
            ],
        )

    def __bool__(self) -> bool:
        return bool(self._cuts)

    def is_hot(self) -> Column:
        hashes = ", ".join(f"{key_hash}L" for key_hash in self._cuts_per_key)
        return F.expr(f"{_key_hash(self.keys)} IN ({hashes})")

    def slice_number(self) -> Column:
        """Return each row's slice index, which increases with the sort order within a key."""
        slice_index = count_at_most(
            self._cuts, _sort_key(self.keys, self.order), "array<bigint>"
        )
        return F.when(self.is_hot(), slice_index).otherwise(0)

    def slice_count(self) -> Column:
        """Return the number of slices for each row's key."""
        boundary_counts = F.map_from_arrays(
            array_literal(self._cuts_per_key.keys(), "bigint"),
            array_literal(self._cuts_per_key.values(), "int"),
        )
        return F.when(
            self.is_hot(), boundary_counts[F.expr(_key_hash(self.keys))] + 1
        ).otherwise(1)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join skewed `rows` to a `table` with few rows per key (inner, left, semi or anti).

    If the table is small enough to broadcast, this is a plain join. Otherwise each hot key is
    salted across several tasks, and its rows in `table` are replicated for every salt value.
    Hot key detection scans `rows` two extra times, so if it is expensive to compute or streaming,
    pass a cheap DataFrame with the same key distribution as `like`.
    """
    salt_cols = []
    if not is_broadcastable(table) and (
        hot_keys := HotKeys.of(rows if like is None else like, keys)
    ):
        salt_cols = ["_salt"]
        rows, table = _add_salt(rows, table, hot_keys, "_salt")
    return join_on(rows, table, [*keys, *salt_cols], how, match_nulls).drop(*salt_cols)


def many_to_many_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], match_nulls: bool = False
) -> DataFrame:
    """Inner join two DataFrames, either or both of which may have hot keys."""
    salt_cols = []
    if not is_broadcastable(right_df) and (hot_keys := HotKeys.of(right_df, keys)):
        salt_cols = ["_share"]
        right_df, rows = _add_salt(right_df, rows, hot_keys, "_share")
    return skew_join(rows, right_df, [*keys, *salt_cols], match_nulls=match_nulls).drop(
        *salt_cols
    )


def materialize_for_size_stats(table: DataFrame) -> DataFrame:
    """Materialize an aggregate that looks too large to broadcast, to get accurate size statistics.

    Spark estimates an aggregate to be as large as its input, and would shuffle both join sides.
    """
    return table if is_broadcastable(table) else materialize(table)


def is_broadcastable(table: DataFrame) -> bool:
    """Check the estimated size against Spark's auto-broadcast threshold, ignoring join hints."""
    return (
        estimate_size_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _add_salt(
    skewed_df: DataFrame, replicated_df: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the partition ID spreads out exact duplicates. Unlike a random number or a row
    # counter, it is deterministic across task retries.
    bigint_cols = [
        name for name, data_type in skewed_df.dtypes if data_type == "bigint"
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *bigint_cols), hot_keys.slice_count()
    ).cast("int")
    key_casts = {
        key: F.col(key).cast(skewed_df.schema[key].dataType.simpleString())
        for key in hot_keys.keys
    }
    all_salts = F.explode(F.sequence(F.lit(0), hot_keys.slice_count() - 1))
    return skewed_df.withColumn(salt_col, salt), replicated_df.withColumns(
        key_casts
    ).withColumn(salt_col, all_salts)


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def _sort_key(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.array(
        F.expr(_key_hash(keys)), *[F.col(column).cast("bigint") for column in order]
    )
