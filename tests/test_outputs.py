"""Tests for job side outputs and rerun behavior."""

import gzip
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rowtide.operators import daily, envelopes, mirrors, privacy, retention, snapshots
from rowtide.operators.change_feed import ChangeFeed
from rowtide.plans import audits, capture, feed, replication, statements
from rowtide.plans.common import read_invoice_log, read_raw_records
from rowtide.session import MAX_BATCH_BYTES, get_tuning_setting
from rowtide.sinks.table import BatchId, KeyedTable, Table
from rowtide.sources.files import read_table, stream_table
from rowtide.streaming.capture import (
    ChangeLog,
    RunningCaptures,
    TableCapture,
    start_change_log,
)
from rowtide.streaming.delivery import RecordDeduplicator, OutboxRelay
from rowtide.streaming.job import append_to_parquet, read_overlapping_rows
from rowtide.streaming.monitors import MassDeleteAlerts, SilenceAlerts
from rowtide.streaming.views import JoinedView
from tests.support import (
    DAY_MS,
    MONDAY,
    MONDAY_MS,
    assert_same_rows,
    timestamp_at,
    make_envelope,
    form,
    make_df,
    explain_plan,
    make_record,
    collect_rows,
    run_sql,
    collect_values,
    write_table,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark):
    def apply_batch(job, batch_number: int, *rows: dict) -> None:
        job.apply(make_df(spark, "cdc_records", rows), BatchId("test", batch_number))

    return apply_batch


def test_change_log_accounts_for_every_record(spark, tmp_path, out):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES, 1)
    write_table(
        tmp_path,
        "cdc_records",
        [make_record(1, make_envelope()), make_record(2, None), make_record(3, "{ }")],
    )
    write_table(
        tmp_path,
        "cdc_records",
        [
            make_record(4, None),
            make_record(5, "{"),
            make_record(6, make_envelope(None)),
        ],
    )
    query = start_change_log(
        session, f"{tmp_path}/cdc_records.parquet", out, f"{tmp_path}/progress"
    )
    query.awaitTermination()
    log = ChangeLog(spark, out)
    assert log.entries.notes() == {f"stream:{query.id}": 1}
    assert collect_values(log.entries.read(), "record_id") == [1]
    assert collect_rows(log.dead_letters.read(), "record_id", "value", "field") == [
        (3, "{ }", "op")
    ]
    assert dict(collect_rows(log.skipped_by_reason())) == {
        "TOMBSTONE": 2,
        "NOT_OBJECT": 1,
        "NULL_OP": 1,
    }


@pytest.mark.parametrize(
    ("options", "batches"),
    [
        ({"latestFirst": True}, 3),
        ({"maxFilesPerTrigger": 2}, 2),
        ({"whole_backlog": True}, 1),
    ],
)
def test_batch_size_is_limited_unless_overridden(
    spark, tmp_path, out, options, batches
):
    assert get_tuning_setting(spark, MAX_BATCH_BYTES) > 0
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES, 1)
    for record_id in range(3):
        write_table(tmp_path, "cdc_records", [make_record(record_id, None)])
    stream = stream_table(session, str(tmp_path), "cdc_records", **options)
    query = append_to_parquet(stream, out, f"{tmp_path}/progress")
    query.awaitTermination()
    assert query.lastProgress.batchId == batches - 1


def test_replay_appends_recovered_records_to_change_log_exactly_once(
    spark, tmp_path, out
):
    values = [make_envelope(), json.dumps(make_envelope("u", after={"id": 1})), "{"]
    write_table(
        tmp_path,
        "cdc_records",
        [make_record(*id_and_value) for id_and_value in enumerate(values)],
    )
    capture.capture_change_log(spark, str(tmp_path), out)
    for _ in range(2):
        assert collect_rows(
            feed.replay_rejected(spark, str(tmp_path), out), "record_id"
        ) == [(1,)]
    entries = ChangeLog(spark, out).entries.read()
    assert collect_rows(entries, "record_id", "after_json") == [
        (0, None),
        (1, '{"id":1}'),
    ]
    assert collect_values(Table(spark, f"{out}/quarantine").read(), "value") == ["{"]


def test_dead_letter_job_is_idempotent(spark, awkward_dir, out):
    assert collect_rows(feed.dead_letter(spark, awkward_dir, out)) == collect_rows(
        feed.dead_letter(spark, awkward_dir, out)
    )


def test_running_captures_are_readable_per_config_and_do_not_leak_passwords(
    spark, tmp_path, out
):
    overrides = {"running_status": "RUNNING", "tbl": "item"}
    configs = [
        form("a", id=1),
        form("b", id=2),
        form("c", id=3, datasource_type="DORIS"),
    ]
    values = [make_envelope(after={"id": 1}), make_envelope(table="other"), "{}"]
    write_table(tmp_path, "cdc_config", [config | overrides for config in configs])
    write_table(tmp_path, "run_commands", [])
    write_table(
        tmp_path,
        "cdc_records",
        [make_record(*id_and_value) for id_and_value in enumerate(values)],
    )
    assert collect_values(
        capture.capture_running_configs(spark, str(tmp_path), out), "config_id"
    ) == [1, 2]

    captures = RunningCaptures(spark, out)
    assert collect_rows(
        captures.events.read(config_id=2), "record_id", "after_json"
    ) == [(0, '{"id":1}')]
    assert collect_values(captures.unrouted.read(), "record_id") == [1]
    assert collect_values(captures.dead_letters.read(), "record_id") == [2]
    assert collect_values(captures.unsupported(), "config_id") == [3]
    secret = configs[0]["password"].encode()
    assert not any(
        secret in file.read_bytes() for file in Path(out).rglob("*") if file.is_file()
    )


def test_applying_changes_before_snapshot_raises(spark, out):
    with pytest.raises(RuntimeError, match="snapshot"):
        TableCapture(spark, out, "invoice_id").apply(
            make_df(spark, "invoice_changes", []), BatchId("test", 0)
        )


def test_snapshot_envelopes_are_handled_and_round_trip_losslessly(strained):
    schema = "id bigint, text string, exact decimal(38,18), real double, day date, at timestamp_ntz"
    rows = [
        (-(2**63), None, None, None, None, None),
        (
            0,
            "",
            Decimal("1E-18"),
            float("-inf"),
            date.min,
            datetime(2025, 3, 9, 2, 30, 0, 1),
        ),
        (
            2**63 - 1,
            ' "\\\n\r 😀',
            Decimal("9" * 20),
            0.1 + 0.2,
            date.max,
            datetime(1969, 1, 1),
        ),
    ]
    source_df = make_df(strained, schema, rows)
    envelopes_df = snapshots.to_envelopes(source_df, "shop", "item", 1)
    assert (
        collect_values(envelopes.classify(envelopes_df), "outcome") == ["HANDLED"] * 3
    )
    assert (
        collect_rows(
            snapshots.from_envelopes(envelopes_df, source_df.schema), "after.*"
        )
        == rows
    )


def test_interrupted_database_snapshot_retries_only_incomplete_tables(spark, out):
    def read_with_failure_on_b(name):
        return spark.range(9).where(
            F.assert_true((F.col("id") < 8) | F.lit(name == "a")).isNull()
        )

    snapshot = snapshots.DatabaseSnapshot(spark, out, "shop", ["a", "b"])
    with pytest.raises(PySparkException):
        snapshot.take(read_with_failure_on_b, 1)
    assert snapshot.take(lambda name: spark.range(9), 1) == ["b"]
    assert collect_rows(snapshot.profile()) == [("a", "id", 9, 0), ("b", "id", 9, 0)]


def test_database_snapshot_writes_multiple_gzip_files_for_parallel_reads(spark, out):
    snapshot = snapshots.DatabaseSnapshot(spark, out, "shop", ["a"])
    snapshot.take(lambda name: spark.range(300_000, numPartitions=1), 1)
    files = list(Path(out).rglob("part-*"))
    uncompressed_bytes = snapshot.read().agg(F.sum(F.octet_length("value"))).first()[0]
    assert (
        len(files) > 1
        and sum(file.stat().st_size for file in files) < uncompressed_bytes / 5
    )
    lines = [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert sorted(json.loads(line)["after"]["id"] for line in lines) == list(
        range(300_000)
    )


def test_redelivered_records_are_counted_and_deduplicated(spark, out, deliver):
    deliver(
        RecordDeduplicator(spark, out),
        0,
        make_record(5, "x", pos=1),
        make_record(6, None, pos=1),
    )
    deduplicator = RecordDeduplicator(spark, out)
    deliver(
        deduplicator,
        1,
        make_record(2, "x", pos=1),
        make_record(7, "", pos=1),
        make_record(8, None, pos=1),
    )
    assert collect_values(deduplicator.records.read(), "value") == [None, "", "x"]
    assert collect_rows(deduplicator.tallies.read(), "record_id", "deliveries") == [
        (2, 2),
        (6, 2),
        (7, 1),
    ]


def test_late_record_does_not_trigger_full_log_scan(spark, out):
    log = Table(spark, out)
    log.append(spark.range(1000).toDF("pos"))
    overlapping_df = read_overlapping_rows(
        log, make_df(spark, "pos bigint", [(3,), (995,), (997,)])
    )
    assert collect_values(overlapping_df, "pos") == [3, 995, 996, 997]
    assert "PushedFilters: [Or(" in explain_plan(overlapping_df)


def test_joined_view_rewrites_rows_only_when_projected_parent_columns_change(
    spark, out
):
    def make_account_change(pos, **after):
        change = {"account_no": "A", "pos": pos, "op": "u", "after": after}
        return make_df(spark, "account_changes", [change])

    joined_view = JoinedView(spark, out, "invoice_id", [], "account_no", ["tier"])
    joined_view.load_snapshot(
        make_df(spark, "invoices", [(1, "A"), (2, "A")]), make_account_change(0)
    )
    changes = [
        make_account_change(5, tier="gold"),
        make_account_change(6, tier="gold", phone="0"),
        make_account_change(4, tier="old"),
    ]
    for batch_number, change in enumerate(changes):
        joined_view.apply(
            joined_view.interleave(make_df(spark, "invoice_changes", []), change),
            BatchId("test", batch_number),
        )
    assert collect_values(joined_view.view(), "tier") == ["gold", "gold"]
    assert KeyedTable(spark, f"{out}/view", ["invoice_id"]).versions().count() == 4


def test_outbox_messages_are_readable_per_destination(spark, out, deliver):
    def make_outbox_insert(record_id, pos, destination):
        return make_record(
            record_id,
            make_envelope(after={"aggregate_type": destination}, table="outbox"),
            pos=pos,
        )

    relay = OutboxRelay(spark, out)
    deliver(
        relay,
        0,
        make_outbox_insert(5, 1, "a"),
        make_outbox_insert(6, 2, "a"),
        make_outbox_insert(7, 3, None),
    )
    deliver(relay, 1, make_outbox_insert(8, 1, "a"), make_outbox_insert(4, 2, "b"))
    assert collect_values(relay.messages(destination="a"), "pos") == [1]
    assert collect_rows(relay.messages(), "pos", "destination") == [
        (1, "a"),
        (2, "b"),
        (3, "unrouted"),
    ]


def test_delete_counts_accumulate_across_batches_and_exclude_duplicates(
    spark, out, deliver
):
    monitor = MassDeleteAlerts(spark, out)
    deletes = [make_record(record_id, make_envelope("d")) for record_id in range(10)]
    deliver(monitor, 0, *deletes[:9])
    deliver(monitor, 1, *deletes[:9])
    assert monitor.alerts.read().isEmpty()
    deliver(monitor, 2, deletes[9])
    assert collect_rows(monitor.alerts.read(), "window_start", "deletes") == [
        (timestamp_at(minutes=-5), 10),
        (MONDAY, 10),
    ]


def test_silence_alert_opens_during_inactivity_and_closes_when_records_resume(
    spark, out, deliver
):
    def make_connector_record(connector, hours):
        return make_record(
            hours, None, connector=connector, received_at=timestamp_at(hours=hours)
        )

    monitor = SilenceAlerts(spark, out)
    deliver(
        monitor, 0, make_connector_record("quiet", 0), make_connector_record("busy", 24)
    )
    assert monitor.alerts.read().isEmpty()
    deliver(monitor, 1, make_connector_record("busy", 25))
    assert collect_rows(monitor.alerts.read()) == [("quiet", MONDAY, None, 25 * 3600)]
    deliver(monitor, 2, make_connector_record("quiet", 30))
    assert collect_rows(monitor.alerts.read()) == [
        ("quiet", MONDAY, timestamp_at(hours=30), 30 * 3600)
    ]


def test_changes_without_transaction_id_are_stored_separately(spark, awkward_dir, out):
    replication.transactions_stream(spark, awkward_dir, out)
    null_gtid_sql = "SELECT DISTINCT * FROM {}_changes WHERE op IN ('c', 'u', 'd') AND source.gtid IS NULL"
    expected = [
        (name, len(run_sql(awkward_dir, null_gtid_sql.format(name))))
        for name in ("account", "invoice")
    ]
    assert (
        collect_rows(
            Table(spark, f"{out}/without_transaction").read().groupBy("tbl").count()
        )
        == expected
    )


def test_rearchiving_overwrites_only_the_requested_day(spark, out):
    first_batch = [
        make_record(n, make_envelope(), received_at=timestamp_at(days=n % 2))
        for n in range(16)
    ]
    second_batch = [
        make_record(20, None, received_at=timestamp_at(days=1)),
        make_record(21, None, received_at=timestamp_at(days=2)),
    ]
    archive = retention.Archive(spark, out)
    archive.store(make_df(spark, "cdc_records", first_batch).repartition(8))
    manifest = archive.store(
        make_df(spark, "cdc_records", second_batch), days=[date(2025, 3, 4)]
    )
    assert collect_rows(manifest, "day", "outcome", "records") == [
        (date(2025, 3, 3), "HANDLED", 8),
        (date(2025, 3, 4), "SKIP_NON_STRUCT", 1),
    ]
    expected_df = make_df(spark, "cdc_records", first_batch[::2] + second_batch[:1])
    assert collect_rows(archive.records.read(), *expected_df.columns) == collect_rows(
        expected_df
    )
    assert len(archive.records.read().inputFiles()) == 2


def test_archiving_a_day_does_not_read_other_partitions(spark, out):
    archive = retention.Archive(spark, out)
    archive.store(make_df(spark, "cdc_records", [make_record(1, make_envelope())]))
    for file in Path(out, "records").rglob("*.parquet"):
        file.write_text("deliberately corrupted for the test")
    manifest = archive.store(
        make_df(
            spark,
            "cdc_records",
            [make_record(2, None, received_at=timestamp_at(days=1))],
        )
    )
    assert collect_rows(manifest, "day", "records") == [
        (date(2025, 3, 3), 1),
        (date(2025, 3, 4), 1),
    ]


def test_compaction_is_idempotent(spark, awkward_dir, out):
    feed.compact_topics(spark, awkward_dir, out)
    compacted_df = Table(spark, f"{out}/compacted").read()
    assert compacted_df.columns == read_raw_records(spark, awkward_dir).columns
    assert collect_rows(
        retention.compact_records(compacted_df), *compacted_df.columns
    ) == collect_rows(compacted_df)


def test_keyless_changes_and_rows_superseded_in_key_collisions_are_retained(spark):
    def make_change(pos, table, key, op="c"):
        return make_record(
            pos, make_envelope(op, after={}, table=table), record_key=key
        )

    changes = [
        make_change(1, "t_1", "a"),
        make_change(2, "t_2", "a"),
        make_change(3, "t_3", "a"),
        make_change(4, "t_3", None, "t"),
        make_change(5, "t_1", None),
    ]
    raw_df = make_df(spark, "cdc_records", changes)
    merged = mirrors.merge_shards(raw_df)
    assert collect_rows(merged.rows, "logical_tbl", "shard", "shards") == [
        ("t", "t_2", 2)
    ]
    assert collect_rows(merged.collision_losers, "shard", "lost_to") == [("t_1", "t_2")]
    assert collect_values(mirrors.build_mirror(raw_df).keyless_changes, "value") == [
        changes[4]["value"]
    ]


def test_daily_merge_resumes_from_last_loaded_day(spark, awkward_dir, out):
    log = read_invoice_log(spark, awkward_dir)
    daily.DailyMerge(spark, out, "invoice_id").run(*log, through=date(2025, 3, 12))
    merge = daily.DailyMerge(spark, out, "invoice_id")
    assert max(collect_values(merge.report(), "day")) == date(2025, 3, 12)
    merge.run(*log)
    assert_same_rows(
        merge.report(), run_sql(awkward_dir, statements.statement("daily_merge"))
    )
    assert_same_rows(
        merge.table(), run_sql(awkward_dir, statements.statement("current_state"))
    )
    files = sorted(Path(out).rglob("*"))
    merge.run(*log)
    assert sorted(Path(out).rglob("*")) == files


def test_daily_merge_rerun_ignores_duplicates_and_applies_new_changes(spark, out):
    def run_merge(*changes):
        rows = [
            {
                "invoice_id": key,
                "pos": pos,
                "op": op,
                "source": {"ts_ms": MONDAY_MS + day * DAY_MS},
            }
            for key, pos, op, day in changes
        ]
        snapshot = make_df(spark, "invoices", [(key,) for key in range(10, 60)])
        merge.run(
            snapshot, ChangeFeed(make_df(spark, "invoice_changes", rows), "invoice_id")
        )
        return [row[1:] for row in collect_rows(merge.report())]

    merge = daily.DailyMerge(spark, out, "invoice_id")
    initial_changes = [(1, 1, "c", 0), (2, 2, "c", 0), (3, 9, "u", 1), (10, 10, "d", 1)]
    assert (
        run_merge(*initial_changes)
        == run_merge(*initial_changes, initial_changes[0])
        == [(2, 0, 0, 0, 0, 52), (1, 0, 1, 0, 0, 52)]
    )
    # The first day has the same change count as before, but a different set of changes.
    assert run_merge(initial_changes[1], (3, 3, "c", 0)) == [
        (3, 0, 0, 0, 0, 53),
        (0, 1, 1, 0, 0, 52),
    ]
    merged_rows = collect_rows(merge.table(), "invoice_id", "last_pos")
    assert merged_rows[:4] == [(1, 1), (2, 2), (3, 9), (11, None)]
    last_write_df = spark.read.parquet(Table(spark, f"{out}/table").folders()[-1])
    assert collect_values(last_write_df, "invoice_id") == [2, 3]


def test_replica_repair_is_idempotent(spark, awkward_dir, out):
    replica = KeyedTable(spark, f"{out}/replica", ["invoice_id"])
    repair_count = audits.resnapshot_repair(spark, awkward_dir, out).count()
    initial_row_count = len(run_sql(awkward_dir, statements.statement("current_state")))
    assert repair_count and audits.resnapshot_repair(spark, awkward_dir, out).isEmpty()
    assert replica.versions().count() == initial_row_count + repair_count


def test_masked_feed_contains_no_pii(spark, awkward_dir, out):
    replication.mask_change_feed(spark, awkward_dir, out)
    published = repr(Table(spark, f"{out}/account_changes").read().collect())
    assert "gold" in published
    assert not [
        plaintext
        for plaintext in ("Made Up", "invalid", "(555)")
        if plaintext in published
    ]


def test_erasure_removes_only_pii_of_deleted_accounts(strained, awkward_dir, out):
    deleted_accounts = collect_values(
        replication.erase_deleted_accounts(strained, awkward_dir, out), "account_no"
    )
    assert deleted_accounts
    for table_name, pii_fields in {
        "account_changes": privacy.PERSONAL_COLUMNS,
        "invoice_changes": ["note"],
    }.items():
        expected = [
            row.asDict(True)
            for row in read_table(strained, awkward_dir, table_name).collect()
        ]
        for change in expected:
            for image in filter(None, (change["before"], change["after"])):
                if (change | image)["account_no"] in deleted_accounts:
                    image.update(dict.fromkeys(pii_fields))
        actual = [
            row.asDict(True)
            for row in Table(strained, f"{out}/{table_name}").read().collect()
        ]
        assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_erasure_rerun_lists_previous_versions_for_purging(spark, awkward_dir, out):
    replication.erase_deleted_accounts(spark, awkward_dir, out)
    to_purge = Table(spark, f"{out}/to_purge")
    previous_dirs = [
        Table(spark, f"{out}/{entity}_changes").folders()[0]
        for entity in ("account", "invoice")
    ]
    assert to_purge.read().isEmpty()
    replication.erase_deleted_accounts(spark, awkward_dir, out)
    assert collect_values(to_purge.read(), "folder") == previous_dirs


def test_erasure_verification_fails_on_residual_value(spark):
    deleted_accounts_df = make_df(spark, "account_no string", [("A",)])
    invoice_changes_df = make_df(
        spark, "invoice_changes", [{"before": {"account_no": "A", "note": ""}}]
    )
    with pytest.raises(privacy.IncompleteErasureError):
        privacy.verify_erased(
            deleted_accounts_df,
            make_df(spark, "account_changes", []),
            invoice_changes_df,
        )
