"""Count points by time and position range without a range join between points and queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.toolkit.keyed import sum_by
from rowtide.toolkit.scratch import materialize
from rowtide.toolkit.skew import skew_join
from rowtide.toolkit.timeline import Timeline, following, running_count, running_sum


def count_in_ranges(points: DataFrame, queries: DataFrame) -> DataFrame:
    """For each query, count its key's points at or before its `time` with `low < pos <= high`.

    `points` has `key`, `time` and `pos`; `queries` has `id`, `key`, `time`, `low` (null for no
    lower bound) and `high`. Times and positions are integers. Returns `id` and `points`.

    Each key's queries are numbered latest first, so a point contributes to queries 1 to n. As in a
    Fenwick tree, that range is the union of one block per set bit of n, and a query lies in one
    block per bit. Within a block, a prefix sum by position answers all of its queries at once.
    """
    queries = materialize(_number_queries(queries))
    key_bounds = queries.groupBy("key").agg(
        F.max("number").alias("asked"),
        F.max("time").alias("until"),
        F.max("high").alias("highest"),
    )
    point_counts = (
        skew_join(points, key_bounds, ["key"])
        .where((F.col("time") <= F.col("until")) & (F.col("pos") <= F.col("highest")))
        .groupBy("key", "time", "pos")
        .agg(F.count("*").alias("weight"))
    )
    weights = _with_first_query(point_counts, queries).select(
        "key",
        F.explode(_blocks_covering(F.col("number"))).alias("block"),
        "pos",
        "weight",
    )
    endpoints = F.array(
        F.struct(F.col("high").alias("pos"), F.lit(1).alias("sign")),
        F.struct(F.col("low").alias("pos"), F.lit(-1).alias("sign")),
    )
    probes = (
        skew_join(queries, key_bounds, ["key"])
        .withColumn(
            "block", F.explode(_blocks_containing(F.col("number"), F.col("asked")))
        )
        .select("id", "key", "block", F.inline(endpoints))
        .where(F.col("pos").isNotNull())
    )
    weights = sum_by(weights, ["key", "block", "pos"])
    combined = materialize(weights.unionByName(probes, allowMissingColumns=True))
    prefix_sums = Timeline.of(combined, ["key", "block"], "pos", "id").scan(
        combined, below=running_sum(F.col("weight"))
    )
    by_query = prefix_sums.where(F.col("id").isNotNull()).groupBy("id")
    return by_query.agg(F.sum(F.col("sign") * F.col("below")).alias("points"))


def _number_queries(queries: DataFrame) -> DataFrame:
    with_age = queries.withColumn("age", -F.col("time"))
    numbered = Timeline.of(with_age, ["key"], "age", "id").scan(
        with_age, number=running_count()
    )
    return numbered.select(*queries.columns, "number")


def _with_first_query(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the `number` of the earliest query at or after each point's `time`."""
    markers = queries.select("key", "time", "number", (-F.col("number")).alias("turn"))
    combined = materialize(points.unionByName(markers, allowMissingColumns=True))
    timeline = Timeline.of(combined, ["key"], "time", "turn", "pos")
    return timeline.scan(combined, number=following(F.col("number"))).where(
        F.col("turn").isNull()
    )


def _powers_of_two(limit: Column) -> Column:
    bits = F.sequence(F.lit(0), F.length(F.bin(limit)) - 1)
    return F.transform(
        bits, lambda bit: F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    )


def _blocks_covering(count: Column) -> Column:
    """Return the blocks that cover the range 1 to `count`, each identified by its upper bound."""
    sizes = F.filter(_powers_of_two(count), lambda size: count.bitwiseAND(size) > 0)
    return F.transform(sizes, lambda size: count - count % size)


def _blocks_containing(number: Column, count: Column) -> Column:
    """Return the blocks that contain `number` and end at or before `count`."""
    block_ends = F.transform(
        _powers_of_two(count), lambda size: number + F.pmod(-number, size)
    )
    return F.filter(F.array_distinct(block_ends), lambda end: end <= count)
