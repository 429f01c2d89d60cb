"""Constants and table schemas for the change data capture (CDC) service."""

# Operation codes in a change event envelope.
READ = "r"
CREATE = "c"
UPDATE = "u"
DELETE = "d"
TRUNCATE = "t"
EDIT_OPS = (CREATE, UPDATE, DELETE)
ROW_OPS = (READ, *EDIT_OPS)

# Sentinel position for snapshots taken by this library; sorts before every change.
SNAPSHOT_POS = -(2**63)

# Processing outcomes for a raw record.
HANDLED = "HANDLED"
SKIP_NON_STRUCT = "SKIP_NON_STRUCT"
SKIP_NULL_OP_OR_SOURCE = "SKIP_NULL_OP_OR_SOURCE"
FAULTY = "ERROR"

# Run statuses of a capture job.
INIT = "INIT"
RUNNING = "RUNNING"
STOPPED = "STOP"
SUCCESS = "SUCCESS"
FAILED = "ERROR"
STATUSES = (INIT, RUNNING, STOPPED, SUCCESS, FAILED)

# Command types in the command log: successful start, failed start and stop.
START_OK = "start_ok"
START_FAIL = "start_fail"
STOP = "stop"
START_COMMANDS = (START_OK, START_FAIL)

# Source types allowed in a configuration, and the subset that capture jobs support.
SOURCE_TYPES = (
    "MYSQL",
    "ORACLE",
    "POSTGRESQL",
    "CLICKHOUSE",
    "KAFKA",
    "MONGODB",
    "HBASE",
    "DORIS",
)
RUNNABLE_TYPES = ("MYSQL",)

# Time zone of the source databases.
SOURCE_ZONE = "Asia/Shanghai"
SOURCE_UTC_OFFSET_HOURS = 8

# Editable configuration fields, and the subset that identifies the source table.
FORM_FIELDS = (
    "name",
    "datasource_type",
    "hostname",
    "port",
    "db",
    "tbl",
    "username",
    "password",
)
LOCATION_FIELDS = ("hostname", "port", "db", "tbl")

_FORM_DDL = ", ".join(f"{field} string" for field in FORM_FIELDS)
_INVOICE_DDL = (
    "account_no string, status string, amount decimal(12,2), currency string, due_date date, "
    "note string, updated_at timestamp_ntz"
)
_ACCOUNT_DDL = (
    "holder string, email string, phone string, tier string, credit_limit decimal(12,2)"
)


def change_schema(key_ddl: str, image_ddl: str) -> str:
    """Build a typed change feed schema from the DDL of the key and non-key columns."""
    source_type = "struct<db string, table string, ts_ms bigint, gtid string>"
    image_fields = f"before struct<{image_ddl}>, after struct<{image_ddl}>"
    return f"{key_ddl}, pos bigint, op string, source {source_type}, {image_fields}"


SCHEMAS = {
    "cdc_records": (
        "record_id bigint, connector string, topic string, topic_partition int, pos bigint, "
        "record_key string, value string, received_at timestamp_ntz"
    ),
    "cdc_config": (
        f"id bigint, {_FORM_DDL}, running_status string, msg string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
    ),
    "config_requests": f"request_id bigint, {_FORM_DDL}, requested_at timestamp_ntz",
    "run_commands": "seq bigint, config_id bigint, cmd string, msg string, issued_at timestamp_ntz",
    "status_updates": (
        "update_id bigint, config_id bigint, running_status string, msg string, "
        "reported_at timestamp_ntz"
    ),
    "offset_commits": (
        "commit_id bigint, connector string, pos bigint, in_snapshot boolean, "
        "committed_at timestamp_ntz"
    ),
    "schema_history": (
        "history_id bigint, db string, tbl string, pos bigint, ts_ms bigint, change_type string, "
        "previous_tbl string, ddl string, column_defs "
        "array<struct<name string, type_name string, size int, scale int, optional boolean>>, "
        "key_columns array<string>"
    ),
    "column_renames": (
        "rename_id bigint, db string, tbl string, pos bigint, old_name string, new_name string"
    ),
    "service_restarts": (
        "restart_id bigint, stopped_at timestamp_ntz, started_at timestamp_ntz, clean boolean"
    ),
    "invoices": f"invoice_id bigint, {_INVOICE_DDL}",
    "invoice_rescan": f"invoice_id bigint, {_INVOICE_DDL}",
    "invoice_changes": change_schema("invoice_id bigint", _INVOICE_DDL)
    + ", moved_to bigint",
    "account_changes": change_schema("account_no string", _ACCOUNT_DDL),
}
