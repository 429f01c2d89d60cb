"""Service API for saving and listing configurations and for starting and stopping captures."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.naming import capture_uid
from rowtide.functions.times import from_millis
from rowtide.model import RUNNING, SCHEMAS, STATUSES, STOPPED
from rowtide.operators import configs, run_control
from rowtide.operators.snapshots import TableLoad
from rowtide.sinks.table import BatchId, Table
from rowtide.sources.files import stream_files
from rowtide.sources.live import LiveSource
from rowtide.streaming.capture import ChangeLog
from rowtide.streaming.lifecycle import CaptureManager, CaptureStatus, NotStartedError
from rowtide.streaming.live import LiveCapture

# Runs a configuration's initial load and starts its stream. Takes all configurations, the
# configuration id and the output directory. Returns None for a load-only capture.
Handler = Callable[[DataFrame, int, str], StreamingQuery | None]

_STATUS_WRITER = "service"


class ConfigNotFoundError(LookupError):
    """Raised when no configuration has the given id."""


class AlreadyRunningError(RuntimeError):
    """Raised when starting a capture that is already running."""


class UnsupportedSourceError(RuntimeError):
    """Raised when no handler is registered for a configuration's source type."""


class TooManyCapturesError(RuntimeError):
    """Raised when a request would exceed the service's limit on concurrent captures."""


def make_live_source_handler(
    brokers: str, trigger_interval: str = "10 seconds"
) -> Handler:
    """Create a handler that snapshots the configured tables and then streams their topics."""

    def launch(
        configs_df: DataFrame, config_id: int, output_dir: str
    ) -> StreamingQuery:
        capture = LiveCapture(
            configs_df.sparkSession,
            output_dir,
            LiveSource.configured(configs_df, config_id),
        )
        return capture.start(brokers, f"{output_dir}/progress", every=trigger_interval)

    return launch


def make_feed_handler(input_dir: str, trigger_interval: str = "10 seconds") -> Handler:
    """Create a handler that streams its connector's records from `input_dir` to a change log."""

    def launch(
        configs_df: DataFrame, config_id: int, output_dir: str
    ) -> StreamingQuery:
        spark = configs_df.sparkSession
        records = stream_files(spark, input_dir, SCHEMAS["cdc_records"])
        connector_records = records.where(
            F.col("connector") == _find_config(configs_df, config_id).uid
        )
        return ChangeLog(spark, output_dir).start(
            connector_records, f"{output_dir}/progress", trigger_interval
        )

    return launch


def make_table_load_handler(
    read_parts: Callable[[str], Iterable[DataFrame]], ts_ms: int
) -> Handler:
    """Create a load-only handler that runs a `TableLoad` on `read_parts(table_name)`."""

    def launch(configs_df: DataFrame, config_id: int, output_dir: str) -> None:
        config = _find_config(configs_df, config_id)
        load = TableLoad(configs_df.sparkSession, output_dir)
        load.run(read_parts(config.tbl), config.db, config.tbl, ts_ms)

    return launch


class CaptureService:
    """Manages a table of configurations and runs their captures in the background.

    `handlers` maps each source type to its handler. The service runs up to `max_captures` captures
    with independent lifecycles; `CommandDrivenCaptures` runs any number in a single query.
    """

    def __init__(
        self,
        spark: SparkSession,
        root_dir: str,
        handlers: Mapping[str, Handler],
        initial_configs: DataFrame | None = None,
        max_captures: int = 200,
    ):
        """Open the service's state in `root_dir`, seeding it with `initial_configs` if new."""
        self._spark = spark
        self._handlers = dict(handlers)
        self._max_captures = max_captures
        self._configs = Table(spark, f"{root_dir}/configs")
        self._refused = Table(spark, f"{root_dir}/refused")
        self._reports = Table(spark, f"{root_dir}/status_updates")
        self.captures = CaptureManager(spark, f"{root_dir}/captures")
        self._started: dict[int, str] = {}
        self._lock = RLock()
        if initial_configs is None:
            initial_configs = spark.createDataFrame([], SCHEMAS["cdc_config"])
        self._configs.seed(configs.to_saved_configs(initial_configs))

    def __enter__(self) -> CaptureService:
        return self

    def __exit__(self, *exc_info) -> None:
        self.shut_down()

    def save(self, requests: DataFrame) -> DataFrame:
        """Save submitted forms and return each one's `verdict` and new `config_id`."""
        with self._lock:
            return configs.save_requests(requests, self._configs, self._refused)

    def list_configs(self) -> DataFrame:
        """Return all configurations with their current status and with passwords masked."""
        with self._lock:
            self._record_endings()
            configs_df = self._configs.read().drop("deleted_at", "request_id")
            if self._reports.exists():
                configs_df = run_control.merge_reports(
                    configs_df, self._reports.read()
                ).drop("updates")
        with_status = configs_df.withColumn(
            "running_status", run_control.stored_status()
        )
        return configs.mask_passwords(with_status)

    def form(self, config_id: int) -> Row | None:
        """Return a configuration's editable fields, or None if the id does not exist."""
        matching_df = self._configs.read().where(F.col("id") == config_id)
        return configs.editable_forms(matching_df).first()

    def folder(self, config_id: int) -> str:
        """Return the output directory of a configuration's capture."""
        return self.captures.folder(_find_config(self._configs.read(), config_id).uid)

    def log(self, config_id: int) -> ChangeLog:
        """Return the change log of a configuration's capture."""
        return ChangeLog(self._spark, self.folder(config_id))

    def start(self, config_id: int) -> CaptureStatus:
        """Start or resume a capture without waiting for its initial load.

        It is marked RUNNING immediately. If it later fails, ERROR is recorded with the message.
        """
        with self._lock:
            self._record_endings()
            configs_df = self._configs.read()
            config = _find_config(configs_df, config_id)
            if config_id in self._started:
                raise AlreadyRunningError(f"configuration {config_id} is running")
            if config.datasource_type not in self._handlers:
                raise UnsupportedSourceError(
                    f"cannot capture from {config.datasource_type}"
                )
            self._require_room(len(self._started) + 1)
            status = self.update_status(config_id, RUNNING)
            launch = partial(
                self._handlers[config.datasource_type], configs_df, config_id
            )
            self.captures.start(config.uid, launch, self._record_endings)
            self._started[config_id] = config.uid
            return status

    def await_load(self, config_id: int) -> CaptureStatus:
        """Wait for a started capture's initial load to end, then return the capture's status."""
        uid = _find_config(self._configs.read(), config_id).uid
        if uid not in self.captures.statuses():
            raise NotStartedError(f"configuration {config_id} was never started")
        self.captures.await_launch(uid)
        return self.captures.statuses()[uid]

    def stop(self, config_id: int) -> None:
        """Stop a capture, or clear a stale RUNNING status left by a previous process.

        An in-progress load is cancelled and resumes on the next start. If the capture is neither
        running nor marked RUNNING, this raises `NotStartedError` and changes nothing.
        """
        with self._lock:
            uid = _find_config(self._configs.read(), config_id).uid
            if self.captures.is_live(uid):
                self.captures.stop(uid)
                self._started.pop(config_id, None)
            elif self._marked_running().where(F.col("id") == config_id).isEmpty():
                raise NotStartedError(f"configuration {config_id} is not running")
            self.update_status(config_id, STOPPED)
            self._record_endings()

    def stop_all(self) -> None:
        """Stop all running captures and mark them STOPPED."""
        with self._lock:
            self.captures.stop_all()
            self._record_endings()

    def update_status(
        self, config_id: int, status: str, msg: str | None = None
    ) -> CaptureStatus:
        """Record a status. The message is always replaced, so a recovery clears an old error."""
        if status not in STATUSES:
            raise ValueError(f"{status!r} is not one of {STATUSES}")
        with self._lock:
            _find_config(self._configs.read(), config_id)
            update_id = self._reports.notes().get(_STATUS_WRITER, 0) + 1
            update_df = self._spark.range(1, numPartitions=1).select(
                F.lit(update_id).cast("bigint").alias("update_id"),
                F.lit(config_id).cast("bigint").alias("config_id"),
                F.lit(status).alias("running_status"),
                F.lit(msg).cast("string").alias("msg"),
                from_millis(F.unix_millis(F.current_timestamp())).alias("reported_at"),
            )
            self._reports.append(update_df, BatchId(_STATUS_WRITER, update_id))
        return CaptureStatus(status, msg)

    def shut_down(self) -> None:
        """Stop all captures but leave them marked RUNNING so that `recover` restarts them."""
        with self._lock:
            self._record_endings()
            self.captures.stop_all()
            self._started.clear()

    def recover(self) -> dict[int, CaptureStatus]:
        """Restart every supported capture still marked RUNNING after a shutdown or crash."""
        is_supported = F.col("datasource_type").isin(list(self._handlers))
        with self._lock:
            running_df = self._marked_running().where(is_supported).select("id")
            ids_to_start = sorted(
                {id_ for (id_,) in running_df.take(self._max_captures + 1)}
                - set(self._started)
            )
            self._require_room(len(self._started) + len(ids_to_start))
            return {config_id: self.start(config_id) for config_id in ids_to_start}

    def _marked_running(self) -> DataFrame:
        return self.list_configs().where(F.col("running_status") == RUNNING)

    def _record_endings(self) -> None:
        """Persist the status of started captures that stopped or failed since the last check."""
        with self._lock:
            statuses = self.captures.statuses()
            for config_id, uid in list(self._started.items()):
                if statuses[uid].status != RUNNING:
                    self.update_status(config_id, *statuses[uid])
                    del self._started[config_id]

    def _require_room(self, num_captures: int) -> None:
        if num_captures > self._max_captures:
            raise TooManyCapturesError(
                f"one service runs at most {self._max_captures} captures"
            )


def _find_config(configs_df: DataFrame, config_id: int) -> Row:
    matching_df = configs_df.where(F.col("id") == config_id)
    config = matching_df.select(
        "datasource_type", "db", "tbl", capture_uid().alias("uid")
    ).first()
    if config is None:
        raise ConfigNotFoundError(f"there is no configuration {config_id}")
    return config
