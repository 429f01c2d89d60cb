"""Small random edge-case tables with nulls, ties, duplicates, conflicts and one hot key each.

All data here, including credentials, personal data and malformed JSON, is synthetic test data.
"""

import json
from datetime import date
from decimal import Decimal
from random import Random

from tests.support import MONDAY_MS, timestamp_at

_DATABASES = ["freight_main"] * 4 + ["Shop", None]
_TABLES = ["parcel"] * 4 + [
    "stock_1",
    "stock_02",
    "stock_1_2",
    "outbox",
    "outbox_9",
    "é表",
    None,
]
_FIELDS = [
    "id",
    "stage",
    "weight_g",
    "fee",
    "Fee",
    "aggregate_type",
    "payload",
    "a.b/c",
]
_CELLS = [
    None,
    0,
    -7,
    2**40,
    20150,
    1.5,
    True,
    "null",
    "",
    "12",
    "DoQ=",
    "/w==",
    "😀\n",
    [1, {"z": 1, "a": "b c"}],
]
_ACCOUNTS = ["A1"] * 5 + ["a1", "A1 ", "", "A2", "A3", "A4", "A5", "A6"]
_MESSAGES = [
    None,
    "",
    "  ",
    "lost 'db 1' after 30 s\nat x",
    "lost 'b'  after 4 s",
    "it's 9",
]
_STATUSES = ["INIT", "RUNNING", "RUNNING", "STOP", "SUCCESS", "ERROR", "running", None]
_CONNECTORS = [
    *["mysql_cdc_connector_a.freight_main.parcel"] * 4,
    "mysql_cdc_connector_b.freight_main.parcel",
    "mysql_cdc_connector_null.freight_main.parcel",
    "mysql_cdc_connector_a.Shop.parcel",
    "stray",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    gen = _DataGenerator(seed)
    return {
        "cdc_records": gen.cdc_records(),
        "cdc_config": [gen.config(config_id) for config_id in range(40)],
        "config_requests": [gen.request(request_id) for request_id in range(120)],
        "run_commands": [gen.command(seq) for seq in range(-5, 300)],
        "status_updates": gen.with_copies(
            [gen.report(update_id) for update_id in range(90)]
        ),
        "offset_commits": [gen.commit(commit_id) for commit_id in range(90)],
        "schema_history": [gen.statement(history_id) for history_id in range(160)],
        "service_restarts": [
            {"restart_id": n, "stopped_at": gen.time()} for n in range(3)
        ],
        "invoices": gen.invoices(),
        "invoice_rescan": gen.invoices(),
        "invoice_changes": gen.changes("invoice_id", gen.invoice_id, gen.invoice),
        "account_changes": gen.changes("account_no", gen.account_no, gen.account),
    }


class _DataGenerator(Random):
    def one_of(self, *options):
        return self.choice(options)

    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def time(self):
        """Return a timestamp within a microsecond of a 6-hour step; the range spans a DST change."""
        return timestamp_at(
            hours=6 * self.randint(-4, 110), microseconds=self.one_of(0, 0, 1, -1)
        )

    def millis(self):
        typical_ms = (
            MONDAY_MS
            + self.randint(0, 25) * 86_400_000
            + self.one_of(0, 299_999, 57_600_000)
        )
        return self.maybe(self.one_of(0, -1, *[typical_ms] * 12))

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def cdc_records(self) -> list[dict]:
        rows = self.with_copies([self.delivery() for _ in range(500)])
        return [
            row | {"record_id": 3 * n - 9, "received_at": self.time()}
            for n, row in enumerate(rows)
        ]

    def delivery(self) -> dict:
        return {
            "connector": self.choice(_CONNECTORS),
            "topic": self.one_of("t", "T"),
            "topic_partition": self.one_of(None, 0),
            "pos": self.randint(-3, 60),
            "record_key": self.one_of(
                None, "", '{"id":1}', f'{{"id":{self.randint(2, 12)}}}'
            ),
            "value": self.value(),
        }

    def value(self) -> str | None:
        source = {
            "db": self.choice(_DATABASES),
            "table": self.choice(_TABLES),
            "ts_ms": self.millis(),
        }
        op = self.one_of(*"rrrccccuuuuddd" * 2, "t", "C", "", None)
        event = {
            "before": self.image(),
            "after": self.image(),
            "source": source,
            "op": op,
        }
        if self.random() < 0.15:
            to_corrupt = self.one_of(event, source)
            key = self.choice(list(to_corrupt))
            to_corrupt[key] = self.choice(_CELLS)
            if self.random() < 0.4 or key == "ts_ms":
                del to_corrupt[key]
                event["ddl"] = self.one_of("DROP TABLE t", 5)
        text = json.dumps(
            event, ensure_ascii=self.random() < 0.5, indent=self.one_of(None, 1)
        )
        if self.random() < 0.85:
            return text
        wrapped = json.dumps({"payload": event})
        escaped = text.replace('"c"', '"\\u0063"')
        return self.one_of(
            None,
            "",
            "null",
            "[]",
            text[:-1],
            text + "}",
            json.dumps(text),
            wrapped,
            escaped,
        )

    def image(self) -> dict | None:
        names = self.sample(_FIELDS, self.randint(0, 5))
        return self.maybe({name: self.choice(_CELLS) for name in names})

    def form(self) -> dict:
        table_patterns = [
            "stock_.*",
            ".*",
            "parcel , freight_main.outbox,freight_main.par.*",
        ]
        return {
            "name": self.one_of(
                "a", "a", "a", "b", "\t", None, f"n{self.randint(0, 30)}"
            ),
            "datasource_type": self.one_of(*["MYSQL"] * 8, "mysql", "DORIS", None),
            "hostname": self.one_of("h", "h", "H", "　", None),
            "port": self.one_of("3306", "03306"),
            "db": self.choice(_DATABASES),
            "tbl": self.choice(_TABLES + table_patterns),
            "username": self.one_of("u", "u", "u", ""),
            "password": self.maybe("made-up-secret"),
        }

    def config(self, config_id: int) -> dict:
        state = {
            "running_status": self.choice(_STATUSES),
            "msg": self.choice(_MESSAGES),
        }
        timestamps = {
            f"{name}_at": self.maybe(self.time())
            for name in ("created", "updated", "deleted")
        }
        return {"id": config_id} | self.form() | state | timestamps

    def request(self, request_id: int) -> dict:
        return self.form() | {
            "request_id": request_id,
            "name": self.maybe(f"n{self.randint(0, 20)}"),
        }

    def config_id(self) -> int | None:
        return self.maybe(self.one_of(self.randint(1, 2), self.randint(0, 44)))

    def command(self, seq: int) -> dict:
        cmd = self.one_of(*["start_ok", "start_fail", "stop"] * 4, "STOP", None)
        row = {"seq": seq, "config_id": self.config_id(), "cmd": cmd}
        return row | {"msg": self.choice(_MESSAGES), "issued_at": self.time()}

    def report(self, update_id: int) -> dict:
        return {
            "update_id": update_id,
            "config_id": self.config_id(),
            "running_status": self.choice(_STATUSES),
            "msg": self.choice(_MESSAGES),
            "reported_at": self.maybe(self.time()),
        }

    def commit(self, commit_id: int) -> dict:
        return {
            "commit_id": commit_id,
            "connector": self.choice(_CONNECTORS[:-1]),
            "pos": self.maybe(self.randint(-3, 60)),
            "in_snapshot": self.one_of(False, False, None, True),
            "committed_at": self.time(),
        }

    def statement(self, history_id: int) -> dict:
        return {
            "history_id": history_id,
            "db": self.choice(_DATABASES[:-1]),
            "tbl": self.choice(_TABLES),
            "pos": self.randint(0, 60),
            "change_type": self.one_of(
                "CREATE", *["ALTER", "RENAME"] * 3, "DROP", "drop", None
            ),
            "previous_tbl": self.choice(_TABLES),
            "ddl": "",
            "column_defs": self.maybe(
                [self.column() for _ in range(self.randint(0, 6))]
            ),
        }

    def column(self) -> dict:
        definition = {
            "name": self.choice(_FIELDS),
            "type_name": self.one_of("INT", "BIGINT", "DECIMAL", "DATE", "DATETIME"),
            "size": self.one_of(10, 20),
            "scale": self.one_of(0, 2, 8),
            "optional": self.one_of(True, False),
        }
        return {field: self.maybe(value) for field, value in definition.items()}

    def invoice_id(self) -> int:
        return self.one_of(7, self.randint(-20, 40) * 7, self.randint(-20, 40) * 7)

    def account_no(self) -> str:
        return self.choice(_ACCOUNTS)

    def invoice(self) -> dict:
        fields = {
            "account_no": self.one_of(self.account_no(), "unknown"),
            "status": self.one_of("ISSUED", "OVERDUE", "issued", "PAID"),
            "amount": Decimal(self.one_of("-0.50", "0.00", "9999999999.99", "12.30")),
            "currency": self.one_of("EUR", "eur"),
            "due_date": date(2025, 3, self.randint(8, 9)),
            "note": self.one_of("", " ", "注\n"),
            "updated_at": timestamp_at(
                days=6, hours=2, microseconds=self.one_of(0, 120_000)
            ),
        }
        fields = {name: self.maybe(value) for name, value in fields.items()}
        return self.one_of(
            {}, {"account_no": "A1", "status": "ISSUED"}, fields, fields, fields
        )

    def account(self) -> dict:
        return {
            "holder": self.maybe("Made Up"),
            "email": self.one_of(
                None, "", " ", " Ab@Example.invalid", "ab@example.invalid", "É\t"
            ),
            "phone": self.one_of(None, "", "7", "+0 (555) 01-23 x", "٣٣123"),
            "tier": self.one_of(None, "gold", "Gold"),
            "credit_limit": self.maybe(Decimal("10.00")),
        }

    def invoices(self) -> list[dict]:
        return [
            {"invoice_id": 7 * n} | self.invoice()
            for n in self.sample(range(-25, 45), 45)
        ]

    def changes(self, key_col: str, make_key, make_image) -> list[dict]:
        changes = {}
        for _ in range(250):
            key, pos = make_key(), self.randint(-10, 400)
            ts_ms = self.maybe(MONDAY_MS + (pos + self.randint(-30, 30)) * 5_400_000)
            gtid = self.maybe(self.one_of("big", *[f"g{pos // 5}"] * 3))
            changes[key, pos] = {
                key_col: key,
                "pos": pos,
                "op": self.one_of(*"rcccuuuuddd" * 2, "x", None),
                "source": self.maybe({"ts_ms": ts_ms, "gtid": gtid}),
                "before": self.maybe(make_image()),
                "after": self.maybe(make_image()),
                "moved_to": self.one_of(None, make_key(), make_key()),
            }
        return self.with_copies(list(changes.values()))
