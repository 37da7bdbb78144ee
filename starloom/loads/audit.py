"""Execution of load steps, with a persistent audit log."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, max_by, struct

from starloom.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP, schema_of
from starloom.session import submitted
from starloom.sources.tables import utc_now
from starloom.sources.warehouse import TableFiles, Warehouse

logger = logging.getLogger(__name__)

LOAD_LOG = "audit.load_log"
# A step is logged as 'started' and then as 'loaded', 'failed' or 'skipped'.
# A row without a step describes the run as a whole. Times are in UTC.
LOAD_LOG_SCHEMA = schema_of(
    batch_id=TEXT,
    run=INT,
    step=INT,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    rows_written=BIGINT,
    rows_rejected=BIGINT,
    seconds=DOUBLE,
    error_message=TEXT,
    logged_at=TIMESTAMP,
)


@dataclass(frozen=True)
class Step:
    """A step that loads one table.

    ``stage`` writes the target table, followed by any tables of rejected rows. The step fails if
    rejected rows exceed ``max_rejected_percent`` of all rows. Consecutive ``joint`` steps in a phase
    load tables that reference one another, and are published together.
    """

    table: str
    stage: Callable[[], Sequence[TableFiles]]
    max_rejected_percent: float = 100
    joint: bool = False


def table_step(
    warehouse: Warehouse,
    table: str,
    build_df: Callable[[], DataFrame],
    *partition_by: str,
) -> Step:
    """Create a step that overwrites ``table``. ``build_df`` is called after all earlier phases are published."""
    return Step(table, lambda: [warehouse.stage(build_df(), table, *partition_by)])


class LoadFailed(RuntimeError):
    """Raised when a step fails. Use ``load_audit`` to get the status of each table in the batch."""

    def __init__(self, batch_id: str, table: str, cause: Exception):
        super().__init__(f"Batch {batch_id} stopped at {table}: {cause}")
        self.batch_id = batch_id


@dataclass
class _StepAttempt:
    """A single attempt at a step. Errors are captured instead of raised, so they can be logged in order."""

    step: Step
    staged: Sequence[TableFiles] = ()
    seconds: float = 0.0
    error: Exception | None = None

    def stage(self) -> None:
        start_time = time.monotonic()
        try:
            self.staged = self.step.stage()
        except Exception as error:
            self.error = error
        self.seconds = time.monotonic() - start_time

    def accept(self, warehouse: Warehouse) -> TableFiles:
        """Enforce the rejection limit and return the table's files. Rejected rows are published first, for debugging."""
        accepted, *rejected = self.staged
        for files in rejected:
            warehouse.publish(files)
        self._enforce_limit()
        return accepted

    def counts(self) -> dict[str, int]:
        row_counts = [files.rows_written for files in self.staged]
        return (
            {"rows_written": row_counts[0], "rows_rejected": sum(row_counts[1:])}
            if row_counts
            else {}
        )

    def _enforce_limit(self) -> None:
        counts = self.counts()
        limit = self.step.max_rejected_percent
        rejected_count = counts["rows_rejected"]
        total_count = sum(counts.values())
        if rejected_count * 100 > total_count * limit:
            raise ValueError(
                f"{rejected_count} of {total_count} lines were rejected; the limit is {limit}%"
            )


class _RunLog:
    """Tracks a batch's completed steps across runs and buffers this run's log entries until they are flushed."""

    def __init__(
        self, warehouse: Warehouse, steps: Sequence[Step], batch_id: str | None
    ):
        previous_entries = (
            load_audit(warehouse, batch_id).collect()
            if batch_id and warehouse.exists(LOAD_LOG)
            else []
        )
        self.batch_id = batch_id or uuid4().hex
        self.finished = {
            f"{row.layer}.{row.table_name}"
            for row in previous_entries
            if row.status == "loaded"
        }
        self._run = max((row.run for row in previous_entries), default=0) + 1
        self._numbers = {step.table: number for number, step in enumerate(steps, 1)}
        self._warehouse = warehouse
        self._entries: list[dict] = []

    def add(
        self,
        status: str,
        step: Step | None = None,
        error: Exception | None = None,
        **metrics: float,
    ) -> None:
        entry = {
            "batch_id": self.batch_id,
            "run": self._run,
            "status": status,
            **metrics,
        }
        if step:
            layer, _, table_name = step.table.partition(".")
            entry.update(
                step=self._numbers[step.table], layer=layer, table_name=table_name
            )
        if error:
            entry.update(error_message=str(error))
        logger.info(
            "%s %s %s",
            step.table if step else f"batch {self.batch_id}",
            status,
            metrics or "",
        )
        self._entries.append({**entry, "logged_at": utc_now()})

    def flush(self) -> None:
        entries, self._entries = self._entries, []
        self._warehouse.append_entries(entries, LOAD_LOG_SCHEMA, LOAD_LOG)


def _group_attempts_for_publish(steps: Sequence[Step]) -> list[list[_StepAttempt]]:
    """Create an attempt for each step, grouping those that are published together."""
    groups: list[list[_StepAttempt]] = []
    for step in steps:
        if not (step.joint and groups and groups[-1][-1].step.joint):
            groups.append([])
        groups[-1].append(_StepAttempt(step))
    return groups


def _publish(
    warehouse: Warehouse, attempts: Sequence[_StepAttempt]
) -> _StepAttempt | None:
    """Publish staged attempts together. Return the failed attempt, if any."""
    if failed_attempt := next((attempt for attempt in attempts if attempt.error), None):
        return failed_attempt
    try:
        accepted = [attempt.accept(warehouse) for attempt in attempts]
        if len(accepted) > 1:
            warehouse.publish_together(accepted)
        else:
            warehouse.publish(accepted[0])
    except Exception as error:
        attempts[-1].error = error
        return attempts[-1]
    return None


def _run_phase(
    warehouse: Warehouse, steps: Sequence[Step], log: _RunLog
) -> _StepAttempt | None:
    """Stage all steps concurrently, publishing and logging them in order. Return the first failed attempt, if any."""
    groups = _group_attempts_for_publish(steps)
    with submitted(
        warehouse.spark, *(attempt.stage for group in groups for attempt in group)
    ) as futures:
        for group in groups:
            for attempt in group:
                log.add("started", attempt.step)
            log.flush()
            for _ in group:
                futures.pop(0).result()
            if failed_attempt := _publish(warehouse, group):
                log.add(
                    "failed",
                    failed_attempt.step,
                    failed_attempt.error,
                    seconds=failed_attempt.seconds,
                    **failed_attempt.counts(),
                )
                return failed_attempt
            for attempt in group:
                log.add(
                    "loaded", attempt.step, seconds=attempt.seconds, **attempt.counts()
                )
                log.finished.add(attempt.step.table)
    return None


def run_load(
    warehouse: Warehouse, phases: Sequence[Sequence[Step]], batch_id: str | None = None
) -> str:
    """Run a batch of steps, log them and return the batch id.

    Steps in the same phase must not read one another's tables. They are staged concurrently but
    published in order: a step counts as started once all earlier steps are published and logged.
    The first failure is logged and raised as ``LoadFailed``. The failed table, the rest of its ``joint``
    group and all later tables keep their old rows; the others hold their new rows.

    Given the id of a failed or interrupted batch, only its unfinished steps are run.
    """
    start_time = time.monotonic()
    steps = [step for phase in phases for step in phase]
    log = _RunLog(warehouse, steps, batch_id)
    failed_attempt = None
    for phase in phases:
        if failed_attempt := _run_phase(
            warehouse, [step for step in phase if step.table not in log.finished], log
        ):
            break
    for step in steps:
        if step.table not in log.finished and step is not failed_attempt.step:
            log.add("skipped", step)
    log.add(
        "failed" if failed_attempt else "loaded", seconds=time.monotonic() - start_time
    )
    log.flush()
    if failed_attempt:
        raise LoadFailed(
            log.batch_id, failed_attempt.step.table, failed_attempt.error
        ) from failed_attempt.error
    return log.batch_id


def sequential_phases(steps: Sequence[Step]) -> list[list[Step]]:
    """Put each step in its own phase, to minimize the work lost to an interruption or failure."""
    return [[step] for step in steps]


def load_audit(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Return the latest log entry for each step of a batch, with its number of ``attempts``."""
    entries_df = warehouse.scan(LOAD_LOG).filter(
        (col("batch_id") == batch_id) & isnotnull("step")
    )
    outcome = struct(
        "run", "status", "rows_written", "rows_rejected", "seconds", "error_message"
    )
    return (
        entries_df.groupBy("step", "layer", "table_name")
        .agg(
            max_by(outcome, expr("struct(run, status != 'started')")).alias("latest"),
            expr("int(count_if(status = 'started')) AS attempts"),
        )
        .select("step", "layer", "table_name", "latest.*", "attempts")
    )
