"""Tests comparing sketches, checksums and split points with exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from rowtide.operators import reconcile, snapshots, traffic
from rowtide.plans import audits, monitoring, statements
from tests.support import MONDAY_MS, make_envelope, make_df, collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_edits(data_dir: str, query: str) -> list[dict]:
    edits_sql = (
        f"SELECT * FROM ({statements.statement('handled')}) WHERE op IN ('c', 'u', 'd')"
    )
    return run_sql(data_dir, f"WITH edits AS ({edits_sql}) {query}")


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    query = "SELECT connector, list(epoch_us(received_at) // 1000 - ts_ms) AS lags FROM edits"
    lags_by_connector = {
        row["connector"]: sorted(row["lags"])
        for row in query_edits(data_dir, f"{query} WHERE ts_ms > 0 GROUP BY 1")
    }
    actual = collect_rows(monitoring.capture_lag_percentiles(spark, data_dir))
    assert len(actual) == len(lags_by_connector)
    for connector, count, min_lag, *percentiles, max_lag in actual:
        lags = lags_by_connector[connector]
        assert (count, min_lag, max_lag) == (len(lags), lags[0], lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            assert lag in lags
            assert (
                bisect_left(lags, lag) / count - 0.005
                <= quantile
                <= bisect_right(lags, lag) / count + 0.005
            )


def test_changed_row_estimates_are_exact_at_low_cardinality(spark, data_dir):
    query = """
        SELECT db, tbl, epoch_ms(ts_ms + 8 * 3600000)::DATE AS day, list(record_key) AS keys
        FROM edits WHERE db || tbl || record_key || ts_ms IS NOT NULL GROUP BY ALL
    """
    keys = {
        (row["db"], row["tbl"], row["day"]): row["keys"]
        for row in query_edits(data_dir, query)
    }
    expected = []
    for (db, tbl, day), day_keys in sorted(keys.items()):
        week_keys = [
            keys.get((db, tbl, day - timedelta(days)), []) for days in range(7)
        ]
        expected.append(
            (
                db,
                tbl,
                day,
                len(day_keys),
                len(set(day_keys)),
                len(set().union(*week_keys)),
            )
        )
    assert collect_rows(monitoring.distinct_rows_changed(spark, data_dir)) == expected


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    def make_changes(first_key: int, day: int):
        value = F.lit(make_envelope("u", ts_ms=MONDAY_MS + day * 86_400_000)).alias(
            "value"
        )
        return spark.range(first_key, first_key + 60_000).select(
            F.col("id").cast("string").alias("record_key"), value
        )

    changes_df = make_changes(0, 0).union(make_changes(30_000, 1))
    estimates = collect_rows(
        traffic.estimate_changed_rows(changes_df), "day", "rows_day", "rows_span"
    )
    replay_estimates_df = traffic.estimate_changed_rows(
        changes_df.union(make_changes(0, 0)).repartition(5)
    )
    assert estimates[1][1:] == pytest.approx((60_000, 90_000), rel=0.03)
    assert (
        collect_rows(replay_estimates_df, "day", "rows_day", "rows_span") == estimates
    )


@pytest.mark.parametrize("size", [0, 1, 5, 16, 17, 31, 200_000])
def test_splits_skewed_keys_into_balanced_chunks(spark, size):
    keys_df = spark.range(size).select(
        (2**63 - 1 - F.col("id") * F.col("id") * F.col("id")).alias("key")
    )
    chunks = collect_rows(snapshots.split_ranges(keys_df, "key", 16))
    assert [chunk[0] for chunk in chunks] == list(range(1, min(size, 16) + 1))
    assert sum(chunk[3] for chunk in chunks) == size
    assert all(previous[2] < current[1] for previous, current in pairwise(chunks))
    for *_, row_count in chunks:
        assert row_count == pytest.approx(size / len(chunks), rel=0.1, abs=2)


def test_checksum_mismatches_agree_with_row_level_diff(spark, data_dir):
    mismatched_rows = run_sql(data_dir, statements.statement("reconcile_with_source"))
    ranges = audits.range_checksums(spark, data_dir).collect()
    assert {key_range.range_start for key_range in ranges if not key_range.in_sync} == {
        row["invoice_id"] // 100 * 100 for row in mismatched_rows
    }
    assert sum(key_range.source_rows for key_range in ranges) == len(
        run_sql(data_dir, "FROM invoice_rescan")
    )


def test_checksums_detect_swapped_values_and_nulls_but_ignore_row_order(spark):
    schema = "id bigint, a string, b string"
    replica = [
        (-2, "x", "y"),
        (-1, None, ""),
        (1, "x", "y"),
        (11, "x", ""),
        (12, "y", ""),
        (21, "", ""),
    ]
    source = [
        (-1, None, ""),
        (-2, "x", "y"),
        (1, "y", "x"),
        (11, "y", ""),
        (12, "x", ""),
        (21, "", None),
        (31, None, None),
    ]
    ranges_df = reconcile.compute_checksums(
        make_df(spark, schema, replica), make_df(spark, schema, source), "id", 10
    )
    assert dict(collect_rows(ranges_df, "range_start", "in_sync")) == {
        -10: True,
        0: False,
        10: False,
        20: False,
        30: False,
    }
