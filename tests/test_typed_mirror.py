"""Tests that TypedMirror tracks schema evolution in its source tables."""

import json
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

import pytest

from rowtide.sinks.table import BatchId
from rowtide.streaming import typed_mirror
from rowtide.streaming.typed_mirror import TypedMirror
from rowtide.toolkit.parallel import estimate_size_bytes
from rowtide.toolkit.scratch import cached
from tests.support import make_envelope, make_df, make_record, collect_rows


def statement(pos, change_type, table, columns, ddl="", previous=None):
    column_defs = [
        {"name": name, "type_name": type_name, "scale": 2}
        for name, type_name in columns.items()
    ]
    metadata = {
        "history_id": pos,
        "db": "shop",
        "tbl": table,
        "pos": pos,
        "previous_tbl": previous,
    }
    return metadata | {
        "change_type": change_type,
        "ddl": ddl,
        "column_defs": column_defs,
    }


def make_change_record(pos, table, op="c", **row):
    key = json.dumps({"id": row["id"]}) if "id" in row else None
    return make_record(
        pos, make_envelope(op, after=row or None, table=table), record_key=key
    )


DEEPLY_NESTED_JSON = json.loads('{"a":' * 990 + "1" + "}" * 990)
FINAL_COLUMN_TYPES = {
    "id": "BIGINT",
    "cost": "DECIMAL",
    "size": "VARCHAR",
    "seen": "DATETIME",
    "note": "DATE",
}
SCHEMA_HISTORY = [
    statement(
        10,
        "CREATE",
        "item",
        {"id": "INT", "fee": "DECIMAL", "size": "INT", "note": "TEXT"},
    ),
    statement(
        20, "ALTER", "item", {"id": "INT", "fee": "DECIMAL", "size": "INT"}, "DROP note"
    ),
    statement(
        30,
        "ALTER",
        "item",
        {"id": "INT", "cost": "DECIMAL", "size": "INT"},
        "rename column fee to cost",
    ),
    statement(40, "ALTER", "item", FINAL_COLUMN_TYPES),
    statement(50, "RENAME", "article", FINAL_COLUMN_TYPES, previous="item"),
    statement(60, "CREATE", "item", {"id": "INT"}),
]
EARLY_CHANGES = [
    make_change_record(5, "item", id=9),
    make_change_record(11, "item", id=1, fee="/w==", size=3, note="dropped later"),
    make_change_record(12, "item", id=2, fee="ZA==", size=4, note=None),
]
LATE_CHANGES = [
    make_change_record(41, "item", "d", id=2),
    make_change_record(
        51, "article", id=3, cost="?", size="L", seen=0, note=1, extra=True
    ),
    make_change_record(52, "article", size="keyless"),
    make_change_record(60, "item", id=2, undeclared=DEEPLY_NESTED_JSON),
    make_change_record(61, "item", id=1),
    make_change_record(62, "item", "t"),
    make_change_record(63, "item", id=4),
    EARLY_CHANGES[2],
]


@pytest.fixture(scope="module")
def mirror(spark, tmp_path_factory):
    mirror = TypedMirror(spark, str(tmp_path_factory.mktemp("mirror")))
    for batch_number, (history, changes) in enumerate(
        [(SCHEMA_HISTORY[:1], EARLY_CHANGES), (SCHEMA_HISTORY, LATE_CHANGES)]
    ):
        mirror.load_schemas(make_df(spark, "schema_history", history))
        mirror.apply(
            make_df(spark, "cdc_records", changes), BatchId("test", batch_number)
        )
    return mirror


def test_columns_use_latest_names_and_types(mirror):
    assert mirror.table("shop", "article").dtypes == [
        ("id", "bigint"),
        ("cost", "decimal(38,2)"),
        ("size", "string"),
        ("seen", "timestamp_ntz"),
        ("note", "date"),
        ("_rescued", "string"),
    ]


def test_values_carry_over_to_renamed_but_not_recreated_columns(mirror):
    assert collect_rows(mirror.table("shop", "article")) == [
        (None, None, "keyless", None, None, None),
        (1, Decimal("-0.01"), "3", None, None, None),
        (
            3,
            None,
            "L",
            datetime(1969, 12, 31, 16),
            date(1970, 1, 2),
            '{"cost":"?","extra":true}',
        ),
    ]


def test_table_with_reused_name_starts_empty_and_applies_truncates(mirror):
    assert collect_rows(mirror.table("shop", "item")) == [(4, None)]
    assert collect_rows(mirror.all_rows(), "tbl", "pos") == [
        ("article", 11),
        ("article", 51),
        ("article", 52),
        ("item", 63),
    ]


def test_unapplied_records_are_retained(mirror):
    assert collect_rows(mirror.unapplied.read(), "pos", "value") == [
        (5, EARLY_CHANGES[0]["value"])
    ]
    with pytest.raises(LookupError):
        mirror.table("shop", "unknown")


def build_typed_mirror(spark, output_dir, history, changes) -> TypedMirror:
    mirror = TypedMirror(spark, str(output_dir))
    mirror.load_schemas(make_df(spark, "schema_history", history))
    mirror.apply(make_df(spark, "cdc_records", changes), BatchId("test", 0))
    return mirror


def test_keyless_table_has_multiset_semantics(spark, tmp_path):
    events = [
        (2, "c", None, {"word": "before the snapshot"}),
        (3, "r", None, {"word": "read"}),
        (4, "d", {"word": "again"}, None),
        (5, "c", None, {"word": "again"}),
        *[(pos, "c", None, {"word": "thrice"}) for pos in (6, 7, 8, 8)],
        *[(9, "d", {"word": "thrice"}, None)] * 2,
        (21, "u", {"word": "read", "n": 0}, {"word": "edited", "n": 1}),
    ]
    changes = [
        make_record(n, make_envelope(*event), pos=pos)
        for n, (pos, *event) in enumerate(events)
    ]
    history = [
        statement(1, "CREATE", "item", {"word": "TEXT"}),
        statement(20, "ALTER", "item", {"word": "TEXT", "n": "INT"}),
    ]
    keyless_df = build_typed_mirror(spark, tmp_path, history, changes).table(
        "shop", "item"
    )
    assert collect_rows(keyless_df, "word", "n") == [
        ("again", None),
        ("edited", 1),
        ("thrice", None),
        ("thrice", None),
    ]


def test_unapplied_records_are_replayed_and_type_changes_are_lossless(spark, tmp_path):
    columns = {"id": "INT UNSIGNED", "big": "BIGINT UNSIGNED", "code": "VARCHAR"}
    changes = [
        make_change_record(2, "item", id=2**32 - 1, big=2**64 - 1, code="abc"),
        make_change_record(3, "item", id=1, big=0, code="12"),
    ]
    mirror = build_typed_mirror(spark, tmp_path, [], changes)
    assert mirror.unapplied.read().count() == 2

    new_columns = {"number": "INT", "id": "INT UNSIGNED", "big": "BIGINT UNSIGNED"}
    history = [
        statement(1, "CREATE", "item", columns),
        statement(9, "ALTER", "item", new_columns),
    ]
    renames_df = make_df(
        spark, "column_renames", [(1, "shop", "item", 9, "code", "number")] * 2
    )
    mirror.load_schemas(make_df(spark, "schema_history", history), renames_df)
    assert mirror.unapplied.read().isEmpty()
    assert collect_rows(mirror.table("shop", "item")) == [
        (None, 2**32 - 1, Decimal(2**64 - 1), '{"number":"abc"}'),
        (12, 1, Decimal(0), None),
    ]


def test_batch_cache_size_does_not_grow_with_payload_size(spark, tmp_path, monkeypatch):
    @contextmanager
    def cache_and_record_size(df):
        with cached(df):
            cached_sizes.append(estimate_size_bytes(df.select("*")))
            yield df

    cached_sizes = []
    monkeypatch.setattr(typed_mirror, "cached", cache_and_record_size)
    changes = [
        make_change_record(pos, "item", id=pos % 2, note=f"{pos} " * 10_000)
        for pos in range(1, 21)
    ]
    history = [statement(2, "CREATE", "item", {"id": "INT", "note": "TEXT"})]
    mirror = build_typed_mirror(spark, tmp_path, history, changes)
    assert collect_rows(mirror.table("shop", "item")) == [
        (0, "20 " * 10_000, None),
        (1, "19 " * 10_000, None),
    ]
    assert collect_rows(mirror.unapplied.read(), "tbl", "value") == [
        ("item", changes[0]["value"])
    ]
    assert 0 < sum(cached_sizes) < len(changes[0]["value"])
