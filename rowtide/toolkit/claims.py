"""First-come, first-served conflict resolution under two unique constraints.

Claims are processed in `id` order. A claim is granted only if both its `left` and `right` keys are
still free (greedy bipartite matching).
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import MAX_TASK_ROWS, get_tuning_setting
from rowtide.toolkit.components import connected_components
from rowtide.toolkit.scratch import materialize, new_scratch_path
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, running_count

_SIDES = ["left", "right"]
_CLAIM_SCHEMA = "id bigint, left bigint, right bigint"
# Repeat the parallel grant pass only while it leaves at most this fraction of the claims pending.
_REPEAT_THRESHOLD = 0.75
# Processing order in a block: keys taken by earlier blocks, claims, keys needed by later blocks.
_INHERITED, _CLAIMED, _NEEDED = range(3)


def encode_claim_keys(claims: DataFrame) -> DataFrame:
    """Replace each key with the id of the earliest claim on it.

    A claim with a null id represents keys that were taken before any claim was made. It is excluded
    from the result, and its keys are encoded as null.
    """
    keys = claims.unpivot("id", _SIDES, "side", "key")
    first_claims = keys.groupBy("side", "key").agg(
        F.when(F.bool_and(F.col("id").isNotNull()), F.min("id")).alias("first")
    )
    by_claim = skew_join(keys.dropna(), first_claims, ["side", "key"]).groupBy("id")
    return by_claim.agg(
        *[
            F.max(F.when(F.col("side") == side, F.col("first"))).alias(side)
            for side in _SIDES
        ]
    )


def resolve_claims(claims: DataFrame) -> DataFrame:
    """Return the claims from `encode_claim_keys` that are granted when processed sequentially."""
    return claims.join(materialize(_get_granted_ids(claims)), "id", "semi")


def _get_granted_ids(claims: DataFrame) -> DataFrame:
    """Return the `id` of each granted claim.

    A rejected claim takes neither key, so one decision can depend on a long chain of earlier ones.
    Claims that are first on both keys are granted in parallel, for as long as that shrinks the
    pending set quickly. The remaining dependency chains must be resolved sequentially.
    """
    max_block_rows = get_tuning_setting(claims.sparkSession, MAX_TASK_ROWS)
    granted, previous_count = [], None
    while True:
        decisions = claims.withColumn("granted", F.least(*_SIDES) == F.col("id"))
        granted.append(decisions.where("granted").select("id"))
        pending = materialize(_filter_viable_claims(decisions))
        count = pending.count()
        if count <= max_block_rows:
            granted.append(
                _resolve_block(pending.withColumn("component", F.lit(""))).select("id")
            )
        elif previous_count and count > _REPEAT_THRESHOLD * previous_count:
            granted.append(_resolve_components(pending, max_block_rows))
        else:
            claims = materialize(encode_claim_keys(pending))
            previous_count = count
            continue
        return reduce(DataFrame.union, granted)


def _filter_viable_claims(decisions: DataFrame) -> DataFrame:
    """Return pending claims sharing no key with a granted one, keeping the first per key pair."""
    pending = decisions.where("NOT granted")
    for side in _SIDES:
        taken_keys = decisions.where("granted").select(side)
        pending = skew_join(pending, taken_keys, [side], "anti", like=decisions)
    return pending.groupBy(*_SIDES).agg(F.min("id").alias("id"))


def _resolve_components(claims: DataFrame, max_block_rows: int) -> DataFrame:
    """Resolve all connected components of claims in parallel, each in blocks of bounded size.

    Every block is written once and read once. The only state passed forward is the set of taken
    keys that later blocks still need.
    """
    spark = claims.sparkSession
    endpoints = [F.concat(F.lit(side), side) for side in _SIDES]
    edges = claims.select(F.lit(0), *endpoints).toDF("scope", "a", "b")
    labels = materialize(connected_components(edges))
    labeled = materialize(
        skew_join(claims.withColumn("node", endpoints[0]), labels, ["node"])
    )
    ranked = Timeline.of(labeled, ["component"], "id").scan(
        labeled, turn=running_count()
    )
    block = F.floor((F.col("turn") - 1) / max_block_rows).alias("block")
    blocks = materialize(ranked.select("id", *_SIDES, "component", block))

    # For each key and block, a marker row with a null id records the next block that needs the key.
    next_block = F.lead("block").over(
        Window.partitionBy("side", "key").orderBy("block")
    )
    key_usage = blocks.unpivot(["component", "block"], _SIDES, "side", "key").distinct()
    side_columns = {
        side: F.when(F.col("side") == side, F.col("key")) for side in _SIDES
    }
    markers = key_usage.withColumns(side_columns | {"needed_in": next_block}).dropna(
        subset="needed_in"
    )

    path = new_scratch_path(spark, "claims")
    schema = f"{_CLAIM_SCHEMA}, component string, needed_in bigint"
    staged = blocks.unionByName(markers.drop("side", "key"), allowMissingColumns=True)
    staged.write.partitionBy("block").parquet(path)
    for block_id in range(blocks.agg(F.max("block")).first()[0] + 1):
        resolved = _resolve_block(
            spark.read.schema(schema).parquet(f"{path}/block={block_id}")
        )
        routed = resolved.withColumn("block", F.coalesce("needed_in", F.lit(-1))).drop(
            "needed_in"
        )
        routed.write.partitionBy("block").mode("append").parquet(path)
    return spark.read.schema("id bigint").parquet(f"{path}/block=-1")


def _resolve_block(rows: DataFrame) -> DataFrame:
    """Return the granted claims, plus the `needed_in` marker rows whose key ends up taken.

    A row with neither `id` nor `needed_in` represents a key taken by an earlier block.
    """

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_component = None
        for batch in batches:
            mask = []
            columns = batch.select(["component", "phase", *_SIDES]).to_pydict().values()
            for component, phase, left, right in zip(*columns):
                if component != current_component:
                    current_component = component
                    taken_left = set()
                    taken_right = set()
                is_free = left not in taken_left and right not in taken_right
                mask.append(phase == (_CLAIMED if is_free else _NEEDED))
                if is_free and phase != _NEEDED:
                    taken_left |= {left} - {None}
                    taken_right |= {right} - {None}
            yield batch.filter(mask).drop_columns("phase")

    is_needed = (
        F.col("needed_in").isNotNull() if "needed_in" in rows.columns else F.lit(False)
    )
    phase = (
        F.when(F.isnotnull("id"), _CLAIMED)
        .when(is_needed, _NEEDED)
        .otherwise(_INHERITED)
    )
    partitioned = rows.withColumn("phase", phase).repartition("component")
    return partitioned.sortWithinPartitions("component", "phase", "id").mapInArrow(
        resolve_partition, rows.schema
    )
