"""Tests for skew-safe utilities: correctness against brute force, and partition balance."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowtide.session import MIN_HOT_KEY_ROWS
from rowtide.toolkit import scratch, timeline
from rowtide.toolkit.asof import join_nearest
from rowtide.toolkit.chains import follow_chains
from rowtide.toolkit.claims import resolve_claims, encode_claim_keys
from rowtide.toolkit.components import connected_components
from rowtide.toolkit.keyed import join_on
from rowtide.toolkit.parallel import run_concurrently, repartition_small_scan
from rowtide.toolkit.range_counts import count_in_ranges
from rowtide.toolkit.skew import (
    HotKeys,
    many_to_many_join,
    materialize_for_size_stats,
    skew_join,
)
from rowtide.toolkit.timeline import Timeline
from tests.support import make_df, explain_plan, collect_rows, collect_values


@pytest.fixture(scope="module")
def lopsided(strained):
    """Return a skewed DataFrame where about a third of the keys are 'hot' and a third are null."""
    rng = Random(2)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(600)]
    values = [rng.choice([None] * 30 + [-2, 1, 5, 9]) for _ in keys]
    return make_df(
        strained,
        "key string, pos bigint, x bigint",
        zip(keys, range(-300, 300), values),
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 60,000 rows in 32 partitions. A third share hot key 0 and differ only in `pos`."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(MIN_HOT_KEY_ROWS, 1000)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return session.range(60_000, numPartitions=32).select(
        key.alias("key"), F.col("id").alias("pos")
    )


def largest_task_share(df) -> float:
    counts = collect_values(
        df.groupBy(F.spark_partition_id()).agg(F.count("x").alias("n")), "n"
    )
    return max(counts) / sum(counts)


def test_sliced_scan_matches_plain_window(lopsided):
    x = F.col("x")
    window = Window.partitionBy("key").orderBy("pos")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    window_exprs = {
        "previous": F.last(x, ignorenulls=True).over(preceding_window),
        "following": F.first(x, ignorenulls=True).over(following_window),
        "running_sum": F.sum(F.zeroifnull(x)).over(window),
        "running_max": F.max(x).over(window),
        "earlier_max": F.max(x).over(preceding_window),
        "earlier_min": F.min(x).over(preceding_window),
    }
    assert HotKeys.of(lopsided, ["key"], ["pos"])
    aggregates = {name: getattr(timeline, name)(x) for name in window_exprs}
    scanned_df = Timeline.of(lopsided, ["key"], "pos").scan(lopsided, **aggregates)
    assert collect_rows(scanned_df, "pos", *aggregates) == collect_rows(
        lopsided.withColumns(window_exprs), "pos", *aggregates
    )


def test_running_count_without_keys_numbers_rows_globally(lopsided):
    numbered_df = Timeline.of(lopsided, [], "pos").scan(
        lopsided, number=timeline.running_count()
    )
    assert collect_rows(numbered_df, "pos", "number") == [
        (pos, pos + 301) for pos in range(-300, 300)
    ]


def test_uniform_keys_use_plain_window(strained):
    uniform_df = strained.range(2000).withColumn("key", F.col("id") % 500)
    scanned_df = Timeline.of(uniform_df, ["key"], "id").scan(
        uniform_df, number=timeline.running_count()
    )
    assert "Join" not in explain_plan(scanned_df)


def test_scan_distributes_hot_key_across_partitions(crowd):
    plain_df = crowd.withColumn(
        "x", F.lag("pos").over(Window.partitionBy("key").orderBy("pos"))
    )
    sliced_df = Timeline.of(crowd, ["key"], "pos").scan(
        crowd, x=timeline.previous(F.col("pos"))
    )
    assert largest_task_share(plain_df) == 1
    assert largest_task_share(sliced_df) < 0.2


def test_skew_join_distributes_duplicate_rows_across_partitions(crowd):
    keys_df = crowd.select("key")
    lookup_df = crowd.groupBy("key").agg(F.max("pos").alias("x"))
    assert largest_task_share(keys_df.join(lookup_df, "key")) > 1 / 3
    assert largest_task_share(skew_join(keys_df, lookup_df, ["key"])) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_plain_join(strained, lopsided, how, match_nulls):
    lookup_df = make_df(
        strained, "key string, y int", [("hot", 1), ("hot", 2), (None, 3), ("k1", 4)]
    )
    salted_df = skew_join(lopsided, lookup_df, ["key"], how, match_nulls=match_nulls)
    assert "_salt" in explain_plan(salted_df)
    assert collect_rows(salted_df) == collect_rows(
        join_on(lopsided, lookup_df, ["key"], how, match_nulls)
    )


def test_many_to_many_join_handles_skew_on_both_sides(lopsided):
    targets_df = lopsided.where("pos < -200").select(
        "key", F.col("pos").alias("target")
    )
    assert collect_rows(
        many_to_many_join(lopsided, targets_df, ["key"])
    ) == collect_rows(lopsided.join(targets_df, "key"))


def test_small_table_is_broadcast_without_salting(spark):
    plan = explain_plan(
        skew_join(
            spark.range(10**5).select(F.lit(1).alias("n"), "id"), spark.range(5), ["id"]
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_small_aggregate_of_large_table_is_broadcast_once_materialized(spark):
    df = spark.range(3_000_000).withColumn("key", F.col("id") % 3)
    counts_df = df.groupBy("key").count()
    assert "BroadcastHashJoin" not in explain_plan(df.join(counts_df, "key"))
    assert "BroadcastHashJoin" in explain_plan(
        skew_join(df, materialize_for_size_stats(counts_df), ["key"])
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_version(strained, lopsided, forward):
    versions = [
        (key, pos) for key in ("hot", "k1", None) for pos in range(-250, 250, 70)
    ]
    versions_df = make_df(strained, "key string, pos bigint", versions)

    def find_nearest_pos(key, pos):
        candidates = [
            p for k, p in versions if key and k == key and (p > pos) == forward
        ]
        return (min if forward else max)(candidates, default=None)

    joined_df = join_nearest(lopsided, versions_df, ["key"], "pos", forward=forward)
    expected = [
        (key, pos, find_nearest_pos(key, pos)) for key, pos, _ in collect_rows(lopsided)
    ]
    assert collect_rows(joined_df, "key", "pos", "match.pos") == expected


def test_long_and_merging_chains_resolve_to_terminal_node(strained):
    successors = {node: node + 1 for node in range(70)} | {
        node: 60 for node in range(100, 160)
    }
    links = [(node, successors.get(node), node) for node in [*successors, 70, 99]]
    resolved_df = follow_chains(
        make_df(strained, "node bigint, next bigint, end bigint", links)
    )
    assert collect_rows(resolved_df, "node", "end", "steps") == [
        *[(node, 70, 70 - node) for node in range(71)],
        (99, 99, 0),
        *[(node, 70, 11) for node in range(100, 160)],
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_connected_components_match_brute_force(request, session):
    rng = Random(3)
    path_edges = [(f"p{n}", f"p{n + 1}") for n in range(80)]
    star_edges = [("s", f"s{n}") for n in range(80)]
    random_edges = [
        (f"r{rng.randrange(90)}", f"q{rng.randrange(90)}") for _ in range(80)
    ]
    edges = path_edges + star_edges + random_edges + star_edges[:5]
    groups = []
    for edge in edges:
        overlapping = [group for group in groups if not group.isdisjoint(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]

    edges_df = make_df(
        request.getfixturevalue(session), "a string, b string, scope date", edges
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
    )
    assert sorted(map(sorted, collect_values(components_df, "nodes"))) == sorted(
        map(sorted, groups)
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_resolve_claims_equals_sequential_greedy_matching(request, session):
    rng = Random(4)
    chain_pairs = [(f"l{(n + 1) // 2}", f"r{n // 2}") for n in range(70)]
    random_pairs = [
        (rng.choice(["hot", f"x{rng.randrange(30)}"]), f"y{rng.randrange(30)}")
        for _ in range(90)
    ]
    claims = [
        (claim_id, *keys) for claim_id, keys in enumerate(chain_pairs + random_pairs)
    ]
    claimed_keys, expected = {"x0", "y0"}, []
    for claim_id, *keys in claims:
        if claimed_keys.isdisjoint(keys):
            claimed_keys.update(keys)
            expected.append(claim_id)

    rows = [*claims, (None, "x0", "y0"), (None, None, None)]
    claims_df = make_df(
        request.getfixturevalue(session), "id bigint, left string, right string", rows
    )
    pending_df = scratch.materialize(encode_claim_keys(claims_df)).dropna()
    assert collect_values(resolve_claims(pending_df), "id") == expected


def test_multi_block_claim_chain_has_bounded_write_amplification(
    strained, tmp_path, monkeypatch
):
    def count_rows_written(length: int) -> int:
        monkeypatch.setattr(scratch, "shared_root", lambda _: f"{tmp_path}/{length}")
        chain = [(n, max(n - 1 + n % 2, 0), n - n % 2) for n in range(length)]
        granted_df = resolve_claims(
            make_df(strained, "id bigint, left bigint, right bigint", chain)
        )
        assert collect_values(granted_df, "id") == list(range(0, length, 2))
        return sum(
            pq.read_metadata(f).num_rows
            for f in tmp_path.glob(f"{length}/**/*.parquet")
        )

    assert count_rows_written(240) < 5 * count_rows_written(60)


def test_range_counts_match_brute_force(strained):
    rng = Random(5)

    def make_random_point():
        return rng.choice("aaab"), rng.randrange(30), rng.randrange(30)

    points = [make_random_point() for _ in range(400)]
    queries = [(-1, "unseen", 9, None, 9)]
    for query_id in range(70):
        key, time, high = make_random_point()
        queries.append(
            (query_id, key, time, rng.choice([None, high - 1, high - 9]), high)
        )

    def count_points(key, time, low, high):
        positions = [pos for k, t, pos in points if k == key and t <= time]
        return sum((low is None or low < pos) and pos <= high for pos in positions)

    counts_df = count_in_ranges(
        make_df(strained, "key string, time bigint, pos bigint", points),
        make_df(
            strained,
            "id bigint, key string, time bigint, low bigint, high bigint",
            queries,
        ),
    )
    assert collect_rows(counts_df) == [
        (query_id, count_points(*args)) for query_id, *args in queries
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: (
            str(tmp_path)
            if key == scratch.CHECKPOINT_DIR
            else original_get(key, *default)
        ),
    )
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.shared_root(spark)


@pytest.mark.parametrize(
    ("rows", "splits", "tasks"), [(10**6, 1, 4), (10**6, 3, 3), (10, 1, 1)]
)
def test_only_large_scans_with_few_splits_are_repartitioned(spark, rows, splits, tasks):
    assert (
        repartition_small_scan(
            spark.range(rows, numPartitions=splits)
        ).rdd.getNumPartitions()
        == tasks
    )


def test_failing_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(5).count()))
    assert results == [5]
