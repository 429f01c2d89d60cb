"""Starting and stopping named captures."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from hashlib import sha256
from threading import RLock, Thread
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.model import FAILED, RUNNING, STOPPED

logger = logging.getLogger(__name__)

# Runs a capture's initial load, if any, then starts its streaming query, if any. Both store their
# output and checkpoints in the given directory.
Launcher = Callable[[str], StreamingQuery | None]


class NotStartedError(RuntimeError):
    """Raised when stopping a capture that is not running."""


class CaptureStatus(NamedTuple):
    status: str
    msg: str | None = None


class _CaptureRun(Thread):
    """A single run of a capture. The thread exits as soon as the launch completes."""

    def __init__(
        self,
        spark: SparkSession,
        launch: Callable[[], StreamingQuery | None],
        on_failure: Callable[[], object],
        previous: _CaptureRun | None,
    ):
        super().__init__(name=f"capture-{uuid4().hex}", daemon=True)
        self._spark = spark
        self._launch = launch
        self._on_failure = on_failure
        self._previous, self._lock = previous, RLock()
        self._ending: CaptureStatus | None = None
        self.query: StreamingQuery | None = None

    def run(self) -> None:
        # Each directory allows a single writer, so wait for any cancelled load to exit first.
        if self._previous:
            self._previous.join()
            self._previous = None
        try:
            self._spark.sparkContext.setJobGroup(
                self.name, "initial load", interruptOnCancel=True
            )
            query = None if self._ending else self._launch()
        except Exception as error:
            if self._end(CaptureStatus(FAILED, str(error) or repr(error))):
                logger.exception("a capture failed to start")
                # Switch job groups so that a stop cannot cancel the jobs that record the failure.
                self._spark.sparkContext.setJobGroup(f"{self.name}-failure", "status")
                self._on_failure()
            return
        with self._lock:
            self.query = query
            if query and self._ending:
                query.stop()

    def halt(self) -> None:
        """Stop the streaming query, or cancel the initial load's active and future Spark jobs."""
        with self._lock:
            self._end(CaptureStatus(STOPPED))
            if self.query:
                self.query.stop()
            else:
                self._spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs(
                    self.name
                )

    def status(self) -> CaptureStatus:
        # Stopping interrupts the in-flight batch, which Spark may record as a failure.
        if self._ending:
            return self._ending
        if self.query is None or self.query.isActive:
            return CaptureStatus(RUNNING)
        error = self.query.exception()
        return CaptureStatus(FAILED, str(error)) if error else CaptureStatus(STOPPED)

    def _end(self, terminal_status: CaptureStatus) -> bool:
        """Set the terminal status if there is none yet, and return whether it was applied."""
        with self._lock:
            self._ending = self._ending or terminal_status
            return self._ending is terminal_status


class CaptureManager:
    """Manages independent captures, each with its own log and checkpoint.

    When used as a context manager, it stops all captures on exit.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self._spark = spark
        self._root_dir = root_dir.rstrip("/")
        self._runs: dict[str, _CaptureRun] = {}
        self._lock = RLock()

    def __enter__(self) -> CaptureManager:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop_all()

    def start(
        self,
        name: str,
        launch: Launcher,
        on_failure: Callable[[], object] = lambda: None,
    ) -> bool:
        """Start or resume a capture in the background. Return False if it is already running.

        If the launch fails, `on_failure` is called after the capture is marked as failed.
        """
        with self._lock:
            if self.is_live(name):
                logger.info("capture %s is already running", name)
                return False
            previous = self._runs.get(name)
            capture_dir = self.folder(name)
            self._runs[name] = _CaptureRun(
                self._spark, lambda: launch(capture_dir), on_failure, previous
            )
            self._runs[name].start()
            return True

    def stop(self, name: str) -> None:
        """Stop a capture; an unfinished initial load is cancelled."""
        with self._lock:
            if not self.is_live(name):
                raise NotStartedError(f"capture {name} is not running")
            self._runs[name].halt()

    def stop_all(self) -> None:
        with self._lock:
            for name in filter(self.is_live, self._runs):
                self._runs[name].halt()

    def await_launch(self, name: str) -> None:
        """Wait until a started capture's initial load completes, fails or is cancelled."""
        self._runs[name].join()

    def catch_up(self) -> None:
        """Wait for all running captures to finish loading and process all available input."""
        with self._lock:
            runs = list(self._runs.values())
        for run in runs:
            run.join()
            if run.query and run.query.isActive:
                # The first wait may return early due to a source poll that began before this call.
                run.query.processAllAvailable()
                run.query.processAllAvailable()

    def is_live(self, name: str) -> bool:
        return name in self._runs and self._runs[name].status().status == RUNNING

    def statuses(self) -> dict[str, CaptureStatus]:
        """Return each capture's runtime status. One that failed after launch reports ERROR."""
        with self._lock:
            return {name: run.status() for name, run in self._runs.items()}

    def folder(self, name: str) -> str:
        """Return the capture's directory, which is short, path-safe and unique for any name."""
        safe_name = re.sub(r"[^A-Za-z0-9_.-]", "_", name)[:80]
        return f"{self._root_dir}/capture-{safe_name}-{sha256(name.encode()).hexdigest()[:16]}"
