"""Names and labels derived from configurations and events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowtide.model import RUNNABLE_TYPES, RUNNING

# Change log labels by operation code. The parentheses and colon are full-width characters.
OPERATION_LABELS = {
    "c": "新增（CREATE）",
    "u": "更新（UPDATE）",
    "d": "删除（DELETE）",
    "r": "快照（SNAPSHOT）",
}
UNKNOWN_OPERATION_PREFIX = "未知操作（UNKNOWN）："

# Name formats used by deployed connectors and their topics. The placeholders are name, db and tbl.
UID_FORMAT = "mysql_cdc_connector_%s.%s.%s"
TOPIC_PREFIX_FORMAT = "mysql_cdc_%s.%s.%s"
OFFSET_TOPIC_PREFIX = "debezium-offsets-"

UNSUPPORTED = "UNSUPPORTED"

_SHARD_SUFFIX_PATTERN = r"_[0-9]+\z"
# Characters that Kafka does not allow in a topic name.
_INVALID_TOPIC_CHAR_PATTERN = "[^A-Za-z0-9._-]"


def operation_label(op: Column) -> Column:
    known_labels = [
        F.when(op == code, label) for code, label in OPERATION_LABELS.items()
    ]
    return F.coalesce(*known_labels, F.concat(F.lit(UNKNOWN_OPERATION_PREFIX), op))


def capture_uid() -> Column:
    """Return the connector name for a configuration row. Null parts are rendered as 'null'."""
    return F.format_string(UID_FORMAT, "name", "db", "tbl")


def topic_prefix() -> Column:
    return F.format_string(TOPIC_PREFIX_FORMAT, "name", "db", "tbl")


def sanitize_topic_name(name: Column) -> Column:
    """Replace invalid characters as connectors do, to match the topic name on the broker."""
    return F.regexp_replace(name, _INVALID_TOPIC_CHAR_PATTERN, "_")


def offset_topic() -> Column:
    return F.concat(F.lit(OFFSET_TOPIC_PREFIX), capture_uid())


def include_list() -> Column:
    return F.format_string("%s.%s", "db", "tbl")


def is_runnable() -> Column:
    """Return whether capture is supported for a configuration row's source type."""
    return F.coalesce(F.col("datasource_type").isin(*RUNNABLE_TYPES), F.lit(False))


def is_capturing() -> Column:
    """Return whether a configuration row is running and has a supported source type."""
    return is_runnable() & (F.col("running_status") == RUNNING)


def handler() -> Column:
    return F.when(is_runnable(), F.col("datasource_type")).otherwise(UNSUPPORTED)


def is_shard(table: Column) -> Column:
    """Return whether a table name has a shard suffix (underscore and digits), as in stock_07."""
    return table.rlike(_SHARD_SUFFIX_PATTERN)


def logical_table(shard: Column) -> Column:
    return F.regexp_replace(shard, _SHARD_SUFFIX_PATTERN, "")
