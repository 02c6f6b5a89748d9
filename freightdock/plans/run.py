"""Checkpointed runs of warehouse tasks that can resume after an interruption at any point."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from freightdock.changes.log import union_changes, net_changes
from freightdock.changes.recording import (
    build_change_records,
    get_last_run_and_version,
    with_change_timestamp,
)
from freightdock.functions.literals import create_literal_df, create_empty_df
from freightdock.functions.messages import summary_text
from freightdock.functions.text import quote
from freightdock.plans.steps import ORIGIN
from freightdock.runtime import run_in_parallel
from freightdock.schemas import TABLES
from freightdock.sources.filesystem import Folder
from freightdock.sources.layout import ALL_COLUMNS, UNPARTITIONED
from freightdock.sources.warehouse import WHOLE_TABLE, Part, Warehouse

logger = logging.getLogger(__name__)

STEP_RESULTS = "step_results"

# Committed tasks are checkpointed in ``Warehouse.facts`` under this prefix until their run closes.
_TASK_KEY_PREFIX = "task of "
_LAST_RUN_KEY = "last_run"

RESULT_SCHEMA = (
    "run_id bigint, run_name string, src_table string, step int, table_name string, "
    "operation string, row_count bigint, changed_rows bigint, failed_reports bigint, error string"
)

Outcome = TypeVar("Outcome")
Task = Mapping[str, Any]
# Takes a written part and returns extra parts and metadata to include in the same commit.
CommitExtrasFactory = Callable[[Part], tuple[Sequence[Part], Mapping[str, Any]]]


class StepError(Exception):
    """Raised when a step rejects its input."""


class ClosedRunError(ValueError):
    """Raised when a closed run or its name is reused."""


@dataclass(frozen=True)
class StepResult:
    """Metrics and error status for a step.

    For updates, ``row_count`` counts matched rows, so ``changed_rows`` may be lower.
    ``failed_reports`` counts the reports that the step skipped in a strict backlog load.
    """

    src_table: str
    step: int
    table_name: str
    operation: str
    row_count: int = 0
    changed_rows: int = 0
    failed_reports: int = 0
    error: str | None = None
    run_name: str | None = None


@dataclass(frozen=True)
class StepOutput:
    """A step's written output: the affected rows (``touched``) and the ``parts`` to commit."""

    touched: Part
    counts: Mapping[str, int]
    parts: Sequence[Part] = ()


def try_step(
    step_fn: Callable[[], Outcome], keep_going: bool
) -> tuple[Outcome | None, str | None]:
    """Run a step and return ``(outcome, error)``. Spark errors propagate unless ``keep_going``."""
    handled_errors = (
        (StepError, PySparkException, Py4JJavaError) if keep_going else StepError
    )
    try:
        return step_fn(), None
    except handled_errors as error:
        logger.error(
            "a step failed: %s",
            _first_line(error),
            exc_info=type(error) is not StepError,
        )
        return None, _first_line(error)


def is_closed(warehouse: Warehouse, name: str) -> bool:
    """Return whether a run with this name has already closed."""
    is_last_run = warehouse.facts.get(_LAST_RUN_KEY) == name
    return is_last_run or _closed_runs_folder(warehouse).has(_run_marker_name(name))


class Run:
    """Commits each task separately, then writes the step results and net change log on close.

    Restarting with the same ``name`` skips committed tasks. Restarting with a new name reruns them
    with the same result, because every load step is idempotent. In both cases, steps committed
    before the interruption are included in the change log. The name of a closed run cannot be
    reused, because new input submitted under that name would be skipped.

    With ``keep_going``, a Spark failure inside a step is recorded and later steps still run.
    Without it the failure is raised, so that a scheduler can retry the run.
    """

    def __init__(
        self, warehouse: Warehouse, name: str | None = None, *, keep_going: bool = True
    ):
        if name and is_closed(warehouse, name):
            raise ClosedRunError(
                f"the run {name!r} is already closed; give a new name or none"
            )
        self.warehouse = warehouse
        self.name = name or f"run-{uuid.uuid4().hex}"
        self._keep_going = keep_going
        self._tasks = {
            key: task for key, task in _open_tasks(warehouse) if task["run"] == name
        }
        self._closing: dict[str, Part] = {}

    def replace(
        self,
        table: str,
        rows: Callable[[], DataFrame],
        folders: Sequence[str] | None = WHOLE_TABLE,
    ) -> DataFrame:
        """Overwrite a working table or its given folders once per run; return the written rows."""
        return self._write_once(table, rows, folders)

    def append(
        self,
        table: str,
        rows: Callable[[], DataFrame],
        extras_fn: CommitExtrasFactory | None = None,
    ) -> DataFrame:
        """Append rows tagged with ``run_name`` once per run; return the written rows."""
        name = F.lit(self.name)
        return self._write_once(
            table, lambda: rows().withColumn("run_name", name), (), extras_fn
        )

    def once(self, task_name: str, write_fn: Callable[[], Sequence[Part]]) -> None:
        """Commit parts of several tables atomically, unless this run already committed the task."""
        if (key := self._key(task_name)) not in self._tasks:
            self._commit(key, {}, write_fn())

    def part_of(self, table: str) -> Part:
        """Return the part that ``replace`` or ``append`` wrote for a table."""
        return Part(**self._tasks[self._key(f"write {table}")]["part"])

    def step(
        self,
        base_result: StepResult,
        step_fn: Callable[[], StepOutput | None],
        scope: str = "",
    ) -> None:
        """Run a step and commit its output and result atomically.

        ``step_fn`` returns ``None`` if there is nothing to write. Within a run, each step executes
        once per source and ``scope``.
        """
        key = self._key(f"{scope}{base_result.src_table} step {base_result.step}")
        if key in self._tasks:
            return
        output, error = try_step(step_fn, self._keep_going)
        result = replace(base_result, run_name=self.name, error=error)
        if output is None:
            self._commit(key, {"result": asdict(result)})
        else:
            result = replace(result, **output.counts)
            task = {"result": asdict(result), "part": asdict(output.touched)}
            self._commit(key, task, output.parts)
        logger.info("%s: %d rows", key, result.row_count)

    def close(self) -> None:
        """Write the results and net changes of all steps that no earlier run has logged."""
        warehouse = self.warehouse
        spark = self.warehouse.spark
        label = self._key("close")
        unlogged_tasks = {
            key: task for key, task in _open_tasks(warehouse) if "logged" not in task
        }
        last_run_id, version = get_last_run_and_version(warehouse)
        run_id, results = last_run_id + 1, []
        change_dfs = [create_empty_df(spark, TABLES["change_log"]).drop("changed_at")]
        for result, affected_part in _steps(unlogged_tasks.values()):
            results.append({"run_id": run_id, **asdict(result)})
            if result.row_count:
                version += 1
                rows = warehouse.read_part(affected_part)
                change_dfs.append(
                    build_change_records(
                        rows, result.table_name, result.operation, version, run_id
                    )
                )

        message = summary_text(F.col("error")).alias("message")
        tables = {
            "change_log": with_change_timestamp(
                net_changes(union_changes(*change_dfs))
            ),
            STEP_RESULTS: create_literal_df(spark, results, RESULT_SCHEMA).select(
                "*", message
            ),
        }
        parts = run_in_parallel(
            spark, [partial(warehouse.write, *table) for table in tables.items()]
        )
        _archive_last_run(warehouse)
        facts = {key: {**task, "logged": True} for key, task in unlogged_tasks.items()}
        facts |= {**dict.fromkeys(self._tasks), _LAST_RUN_KEY: self.name}
        warehouse.commit(label, parts, run_id=run_id, change_version=version, **facts)
        self._closing = {part.table: part for part in parts}

    @property
    def results(self) -> list[StepResult]:
        """The results of the steps committed so far, sorted by source and step."""
        return [result for result, _ in _steps(list(self._tasks.values()))]

    def written_results(self) -> DataFrame:
        """Return this run's ``step_results`` rows. The run must be closed."""
        results_df = self.warehouse.read_part(self._closing[STEP_RESULTS])
        return results_df.filter(F.col("run_name") == self.name)

    def changes(self) -> DataFrame:
        """Return this run's ``change_log`` rows. The run must be closed."""
        return self.warehouse.read_part(self._closing["change_log"])

    def touched(
        self, table: str, operation: str, origin_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return this run's inserted rows, or the ids and update columns of its matched rows.

        ``origin_columns`` selects lineage columns that locate the staged row, such as ``file_id``.
        """
        rows = self.written_by(table, operation)
        if rows is None:
            origin_fields = (StructField(name, LongType()) for name in origin_columns)
            schema = StructType([*self.warehouse.schema(table), *origin_fields])
            return create_empty_df(self.warehouse.spark, schema)
        visible_columns = (
            quote(name) for name in rows.columns if not name.startswith("_")
        )
        return rows.selectExpr(
            *visible_columns, *(f"{ORIGIN}.{name}" for name in origin_columns)
        )

    def written_by(self, table: str, operation: str) -> DataFrame | None:
        """Return the affected rows with hidden columns, or None if no matching step wrote output."""
        step_dfs = [
            self.warehouse.read_part(part)
            for result, part in _steps(list(self._tasks.values()))
            if part and (result.table_name, result.operation) == (table, operation)
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), step_dfs or [None]
        )

    def _key(self, task_name: str) -> str:
        if self._closing:
            raise ClosedRunError(f"the run {self.name!r} is already closed")
        return f"{_TASK_KEY_PREFIX}{self.name}: {task_name}"

    def _commit(
        self, key: str, task: Task, parts: Iterable[Part] = (), /, **facts: Any
    ) -> None:
        task = {"run": self.name, **task}
        self.warehouse.commit(key, parts, **facts, **{key: task})
        self._tasks[key] = task

    def _write_once(
        self,
        table: str,
        rows: Callable[[], DataFrame],
        overwrite_folders: Sequence[str] | None,
        extras_fn: CommitExtrasFactory | None = None,
    ) -> DataFrame:
        key = self._key(f"write {table}")
        if key not in self._tasks:
            layout = None if table == ALL_COLUMNS else UNPARTITIONED
            part = self.warehouse.write(table, rows(), overwrite_folders, layout=layout)
            parts, facts = extras_fn(part) if extras_fn else ((), {})
            self._commit(key, {"part": asdict(part)}, [part, *parts], **facts)
        return self.warehouse.read_part(self.part_of(table))


def _open_tasks(warehouse: Warehouse) -> list[tuple[str, Task]]:
    return [
        (key, task)
        for key, task in warehouse.facts.items()
        if key.startswith(_TASK_KEY_PREFIX)
    ]


def _steps(tasks: Iterable[Task]) -> list[tuple[StepResult, Part | None]]:
    steps = [
        (StepResult(**task["result"]), Part(**task["part"]) if "part" in task else None)
        for task in tasks
        if "result" in task
    ]
    return sorted(steps, key=lambda step: (step[0].src_table, step[0].step))


def _closed_runs_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.folder}/closed_runs")


def _run_marker_name(run_name: str) -> str:
    return hashlib.sha256(run_name.encode()).hexdigest()


def _archive_last_run(warehouse: Warehouse) -> None:
    """Write a marker file for the last closed run.

    The commit marker stores only the latest run name, so archive it before it is overwritten.
    """
    name = warehouse.facts.get(_LAST_RUN_KEY)
    marker_folder = _closed_runs_folder(warehouse)
    if name and not marker_folder.has(_run_marker_name(name)):
        marker_folder.write_note(_run_marker_name(name), name)


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
