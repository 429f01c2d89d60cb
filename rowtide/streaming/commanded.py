"""Run all captures in a single stream that also processes their start and stop commands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.naming import is_runnable
from rowtide.functions.times import epoch_micros
from rowtide.model import RUNNING, STOPPED
from rowtide.operators.envelopes import events, with_image_json
from rowtide.operators.routing import match_include_lists
from rowtide.operators.run_control import CommandLog
from rowtide.sinks.table import BatchId, KeyedTable
from rowtide.streaming.job import StreamJob
from rowtide.toolkit.scratch import cached
from rowtide.toolkit.skew import many_to_many_join, skew_join
from rowtide.toolkit.timeline import Timeline, following, previous, running_max

LIVE = "LIVE"
CAUGHT_UP = "CAUGHT_UP"
WAITING = "WAITING"

_TABLE, _CONFIG = ["db", "tbl"], ["config_id"]
_COMMAND_COLUMNS = ["seq", "config_id", "cmd", "issued_at"]
_EVENT_COLUMNS = [
    "record_id",
    "received_at",
    *_TABLE,
    "pos",
    "record_key",
    "op",
    "ts_ms",
]
_DELIVERY_COLUMNS = ["state", "delivered_at", "start_seq"]


class CommandDrivenCaptures(StreamJob):
    """Delivers events from each configuration's included tables while it is running.

    An event that arrives while its capture is running is LIVE. Otherwise it is WAITING until the
    next start, when it becomes CAUGHT_UP. Commands must arrive in `seq` order, but may lag or lead
    the records: a new command recomputes the delivery state of the affected events.
    """

    def __init__(self, spark: SparkSession, output_dir: str, configs: DataFrame):
        columns = ["id", "datasource_type", "running_status", *_TABLE]
        self._configs = configs.where(is_runnable()).select(columns)
        self._calls = KeyedTable(
            spark, f"{output_dir}/calls", [*_CONFIG, "seq"], group_by=_CONFIG
        )
        self._events = KeyedTable(
            spark, f"{output_dir}/events", [*_CONFIG, "record_id"], group_by=_CONFIG
        )

    @staticmethod
    def interleave(commands: DataFrame, records: DataFrame) -> DataFrame:
        """Union the command and record streams so that they share a checkpoint."""
        command_structs = commands.select(F.struct(*_COMMAND_COLUMNS).alias("call"))
        record_structs = records.select(F.struct("*").alias("record"))
        return command_structs.unionByName(record_structs, allowMissingColumns=True)

    def delivered(self, config_id: int) -> DataFrame:
        """Return the events delivered to one configuration, including their row images."""
        return self._events.read(config_id=config_id).where(F.col("state") != WAITING)

    def ledger(self) -> DataFrame:
        """Return the events of all configurations, including WAITING events."""
        return self._events.read()

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        commands, records = (
            batch_df.dropna(subset=name).select(f"{name}.*")
            for name in batch_df.columns
        )
        batch_events = with_image_json(events(records, having=_TABLE))
        with (
            cached(
                commands.groupBy(_CONFIG).agg(F.min("seq").alias("first_new"))
            ) as first_new_seqs,
            cached(
                batch_events.select(*_EVENT_COLUMNS, "before_json", "after_json")
            ) as batch_events,
            cached(
                match_include_lists(
                    batch_events.select(_TABLE).distinct(), self._configs
                )
            ) as routes,
        ):
            if not self._calls.has(batch_id):
                self._calls.upsert(
                    self._effective(commands, first_new_seqs.select(_CONFIG)), batch_id
                )
            routed = many_to_many_join(batch_events, routes, _TABLE)
            if self._events.exists():
                routed = routed.unionByName(
                    self._revisable(first_new_seqs), allowMissingColumns=True
                )
            config_ids = (
                first_new_seqs.select(_CONFIG).union(routes.select(_CONFIG)).distinct()
            )
            self._events.upsert(
                _recompute_delivery_states(routed, self._moves(config_ids)), batch_id
            )

    def _effective(self, commands: DataFrame, config_ids: DataFrame) -> DataFrame:
        """Return the newly accepted commands with their `to_status` and effective time `at`."""
        commands = commands.withColumns({"is_new": F.lit(True), "msg": F.lit(None)})
        if self._calls.exists():
            stored_commands = self._calls.lookup(config_ids).select(_COMMAND_COLUMNS)
            commands = commands.unionByName(stored_commands, allowMissingColumns=True)
        log = CommandLog(
            commands, self._configs.join(config_ids.toDF("id"), "id", "semi")
        )
        timestamped = log.timeline.scan(
            log.effective(), at=running_max(F.col("issued_at"))
        )
        return timestamped.where("is_new").select(*_COMMAND_COLUMNS, "to_status", "at")

    def _moves(self, config_ids: DataFrame) -> DataFrame:
        """Return the status history for `config_ids`. Initial statuses have null `at` and `seq`."""
        initial_statuses = self._configs.select("id", "running_status").toDF(
            "config_id", "to_status"
        )
        transitions = self._calls.candidates(config_ids).unionByName(
            initial_statuses, allowMissingColumns=True
        )
        return skew_join(transitions, config_ids, _CONFIG, "semi")

    def _revisable(self, first_new_seqs: DataFrame) -> DataFrame:
        """Return the stored events that new commands may affect.

        These are all events received since the last stop at or before the first new command.
        """
        is_stop = (F.col("to_status") == STOPPED) & (F.col("seq") <= F.col("first_new"))
        commands = skew_join(
            self._calls.candidates(first_new_seqs), first_new_seqs, _CONFIG
        )
        last_stops = commands.groupBy(_CONFIG).agg(
            F.max(F.when(is_stop, F.col("at"))).alias("since")
        )
        stored = skew_join(self._events.candidates(first_new_seqs), last_stops, _CONFIG)
        recent = stored.where(~(F.col("received_at") < F.col("since")).eqNullSafe(True))
        return self._events.merged(recent.drop("since"))


def _recompute_delivery_states(routed: DataFrame, transitions: DataFrame) -> DataFrame:
    """Compute `_DELIVERY_COLUMNS` for each event, omitting stored events that are unchanged."""
    transition = F.struct("seq", "to_status", "at").alias("move")
    transition_rows = transitions.select(
        *_CONFIG, epoch_micros(F.col("at")).alias("time"), "seq", transition
    )
    event_rows = routed.withColumn("time", epoch_micros(F.col("received_at")))
    # Commands have a null record_id, so they sort before events with the same timestamp.
    combined = event_rows.unionByName(transition_rows, allowMissingColumns=True)
    is_start = F.col("move.to_status") == RUNNING
    with_transitions = Timeline.of(combined, _CONFIG, "time", "record_id", "seq").scan(
        combined,
        last=previous(F.col("move")),
        next_start=following(F.when(is_start, F.col("move"))),
    )

    def build_delivery(
        state: str, delivered_at_column: str, start_column: str
    ) -> Column:
        fields = F.lit(state), F.col(delivered_at_column), F.col(start_column)["seq"]
        return F.struct(
            *[field.alias(name) for field, name in zip(fields, _DELIVERY_COLUMNS)]
        )

    recomputed = with_transitions.where(F.col("record_id").isNotNull()).withColumn(
        "fate",
        F.when(
            F.col("last.to_status") == RUNNING,
            build_delivery(LIVE, "received_at", "last"),
        )
        .when(
            F.col("next_start").isNotNull(),
            build_delivery(CAUGHT_UP, "next_start.at", "next_start"),
        )
        .otherwise(build_delivery(WAITING, "next_start.at", "next_start")),
    )
    if "state" in routed.columns:
        recomputed = recomputed.where(F.col("fate") != F.struct(*_DELIVERY_COLUMNS))
    return recomputed.select(*routed.drop(*_DELIVERY_COLUMNS).columns, "fate.*")
