"""Load staged rows into a warehouse: insert and update documents, then add children or charges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.functions.literals import create_literal_df
from freightdock.functions.messages import INSERT, UPDATE
from freightdock.functions.text import quote
from freightdock.operators.matching import filter_by_reported_keys
from freightdock.operators.skew import force_shuffle_if_large
from freightdock.plans import outcomes, quarantine, steps
from freightdock.plans import rows as conversion
from freightdock.plans.documents import DocumentKind
from freightdock.plans.mapping import Rule
from freightdock.plans.quarantine import LOAD_NUMBER, PendingLoad
from freightdock.plans.reported import ReportedRows
from freightdock.plans.run import Run, StepOutput, StepResult
from freightdock.plans.spec import LoadOptions, LoadSpec, RowOrder
from freightdock.plans.steps import (
    CHANGED_COLUMN,
    CHILD_STEP,
    INSERT_STEP,
    UPDATE_STEP,
    Versions,
)
from freightdock.runtime import cached, run_in_parallel
from freightdock.schemas import TABLES
from freightdock.sources.families import read_children
from freightdock.sources.layout import (
    UNPARTITIONED,
    NUMBER_COLUMN,
    PARENT_PERIOD,
    PERIOD_COLUMN,
    Lookup,
)
from freightdock.sources.warehouse import FOLDER_COLUMN, Part, Warehouse


def converted_table(source: str) -> str:
    """Return the name of the table holding the typed rows from a source's last staged load."""
    return f"converted_{source}"


def resolve_load_spec(
    warehouse: Warehouse,
    kind: DocumentKind,
    rules: Sequence[Rule],
    order: RowOrder,
    options: LoadOptions = LoadOptions(),
) -> LoadSpec:
    """Resolve rules against the warehouse's current table schemas."""
    return LoadSpec.from_rules(
        kind, rules, order, options, warehouse.schemas(kind.tables)
    )


def planned_steps(kind: DocumentKind) -> dict[int, StepResult]:
    """Return an empty result for each load step of a document kind, keyed by step number."""
    writes = {INSERT_STEP: (kind.table, INSERT), UPDATE_STEP: (kind.table, UPDATE)}
    if child_table := kind.child_table or kind.charge_table:
        writes[CHILD_STEP] = (child_table, INSERT)
    return {
        step: StepResult(kind.source, step, *write) for step, write in writes.items()
    }


def load_staged(run: Run, staged: DataFrame, spec: LoadSpec) -> Run:
    """Run all load steps on the staged rows and close the run."""
    Load.of(run, staged, spec).run_all()
    run.close()
    return run


def build_doc_number_lookup(
    keyed_df: DataFrame, row_count: int, spec: LoadSpec
) -> Lookup | None:
    """Build a document number lookup from keyed rows, or return ``None`` if the key omits it."""
    key_names = dict(zip(spec.key.columns, spec.key.names))
    return (
        Lookup(keyed_df.select(key_names[NUMBER_COLUMN]), row_count)
        if NUMBER_COLUMN in key_names
        else None
    )


class Load(ReportedRows):
    """The load steps for one source in a run, applied to the converted rows in ``converted_part``.

    Small reports are cheap regardless of table size. Their document numbers, and then document
    ids, are pushed down into one column-pruned scan per table, which skips non-matching row
    groups. Child table reads are pruned to the months of the reported documents. Inserts append,
    and updates rewrite only the folders in which a value changes. Large reports use shuffle joins,
    so neither the report nor the stored rows pass through the driver.
    """

    def __init__(
        self,
        run: Run,
        converted_part: Part,
        staged: StructType,
        spec: LoadSpec,
        hidden: bool = False,
    ) -> None:
        df = run.warehouse.read_part(converted_part)
        super().__init__(
            conversion.extract_hidden_conversion(df) if hidden else df, staged, spec
        )
        self.run = run
        self._number = run.warehouse.facts.get("run_id", 0)
        self._scope = ""
        self._written = converted_part
        self._hidden = hidden
        self._kind = spec.kind
        self._steps = planned_steps(spec.kind)
        self._warehouse = run.warehouse
        self._inserted: DataFrame | None = None
        self._keeps_months = all(
            field.column != PERIOD_COLUMN for field in spec.update_fields
        )

    @classmethod
    def of(
        cls, run: Run, staged: DataFrame, spec: LoadSpec, keep_as: str | None = None
    ) -> Load:
        """Validate the mapping against the staged columns, then convert and write the rows.

        If ``keep_as`` is set, the same write overwrites the staging table of that name.
        """
        spec.check_columns(staged.columns)
        table = keep_as or converted_table(spec.kind.source)
        convert = conversion.with_hidden_conversion if keep_as else conversion.convert
        write_task = partial(run.replace, table, partial(convert, staged, spec))
        max_id_tasks = [
            partial(run.warehouse.highest_id, target) for target in spec.kind.tables
        ]
        run_in_parallel(run.warehouse.spark, [write_task, *max_id_tasks])
        return cls(run, run.part_of(table), staged.schema, spec, hidden=bool(keep_as))

    def run_all(self) -> None:
        """Run all steps while quarantining invalid rows in parallel."""
        run_in_parallel(self._warehouse.spark, [self.run_steps, self.report_problems])
        if self.is_strict and self.spec.order.report:
            source_results = [
                result
                for result in self.run.results
                if result.src_table == self._kind.source
            ]
            table = outcomes.report_results_table(self._kind.source)
            self.run.append(
                table,
                lambda: outcomes.build_report_results(
                    self, source_results, self.touched()
                ),
            )

    def run_steps(self) -> None:
        """Run all steps. The update and child steps depend on the insert, but not on each other."""
        with ExitStack() as cache_stack:
            if self.spec.has_children:
                # All steps share one lookup. Caching it also gives Spark its size, so the child
                # step can avoid a shuffle when it is small.
                matched_df = filter_by_reported_keys(
                    self.for_join(self._stored), self.rows, self.spec.key
                )
                self._stored = cache_stack.enter_context(cached(matched_df))
                if self.latest is not None:
                    cache_stack.enter_context(cached(self.latest))
            self.insert()
            run_in_parallel(self._warehouse.spark, [self.update, self.insert_children])

    def report_problems(self) -> None:
        """Write the quarantined rows and any ignored rules."""
        source = self._kind.source
        self.run.append(
            quarantine.quarantine_table(source), self.quarantined, self._for_reload
        )
        if rules := [asdict(rule) for rule in self.spec.ignored_rules]:
            ignored_df = create_literal_df(
                self._warehouse.spark, rules, TABLES["mapping_rules"]
            )
            self.run.append(f"ignored_rules_{source}", lambda: ignored_df)

    def insert(self) -> None:
        """Append the documents that are not stored yet."""
        self.run.step(self._steps[INSERT_STEP], self._new_documents, self._scope)

    def update(self) -> None:
        """Overwrite the update columns of reported documents, if the mapping flags any."""
        self.run.step(self._steps[UPDATE_STEP], self._updated_documents, self._scope)

    def insert_children(self) -> None:
        """Append wagons or charges. This is a no-op for document kinds that have neither."""
        if CHILD_STEP in self._steps:
            self.run.step(self._steps[CHILD_STEP], self._new_children, self._scope)

    def touched(self) -> dict[int, DataFrame]:
        """Return the inserted or matched rows and their origins, keyed by step number."""
        return {
            step: df
            for step, planned_step in self._steps.items()
            if (
                df := self.run.written_by(
                    planned_step.table_name, planned_step.operation
                )
            )
            is not None
        }

    def inserted_documents(self) -> DataFrame | None:
        return self.run.written_by(self._kind.table, INSERT)

    def for_join(self, df: DataFrame) -> DataFrame:
        return force_shuffle_if_large(df, self._written.rows)

    def documents_for(self, step: int) -> DataFrame:
        """Return the existing and newly inserted documents that the update or child step may affect."""
        return (
            self._stored
            if self._inserted is None
            else self._stored.union(self._inserted)
        )

    def _new_documents(self) -> StepOutput:
        incoming_df = self.rows_for(INSERT_STEP)
        stored_df = self.for_join(self._stored)
        inserts_df = steps.build_document_inserts(
            incoming_df, self._versions(), stored_df, self.spec
        )
        output = self._appended(INSERT_STEP, inserts_df)
        written_df = self._warehouse.read_located(
            self._kind.table, output.touched.folders
        )
        self._inserted = self._narrowed(written_df)
        return output

    def _new_children(self) -> StepOutput | None:
        if not self.spec.has_children:
            return None
        incoming_df = self.rows_for(CHILD_STEP)
        parents_df = self.documents_for(CHILD_STEP)
        existing_df = read_children(
            self._warehouse, self._kind.tables[-1], parents_df, self._written.rows
        )
        parents_df = self.for_join(parents_df)
        existing_df = self.for_join(existing_df)
        inserts_df = steps.build_dependent_inserts(
            incoming_df, self._versions(), parents_df, existing_df, self.spec
        )
        return self._appended(CHILD_STEP, inserts_df)

    def _versions(self) -> Versions:
        return None if self.latest is None else self.for_join(self.latest)

    def _appended(self, step: int, inserts_df: DataFrame) -> StepOutput:
        warehouse = self._warehouse
        table = self._steps[step].table_name
        conformed_df = steps.conform_with_new_ids(
            inserts_df, warehouse.schema(table), warehouse.highest_id(table)
        )
        max_rows = self._written.rows * max(len(self.spec.fee_fields), 1)
        part = warehouse.write(table, conformed_df, most_rows=max_rows)
        # Child rows are partitioned by the month their parent had before the update.
        part = replace(part, separates=step == CHILD_STEP and not self._keeps_months)
        return StepOutput(part, self._counts(step, part.rows, part.rows), [part])

    def _updated_documents(self) -> StepOutput | None:
        """Write a narrow table of matched rows, then rewrite only the folders with changes."""
        if not self.spec.update_fields:
            return None
        warehouse = self._warehouse
        table = self._kind.table
        source = self._kind.source
        incoming_df = self.rows_for(UPDATE_STEP)
        stored_df = self.for_join(self.documents_for(UPDATE_STEP))
        load_number_expr = f"{self._number}L AS {LOAD_NUMBER}"
        updates_df = steps.find_updates(
            incoming_df, stored_df, self.spec, FOLDER_COLUMN, load_number_expr
        ).observe(
            observation := Observation(),
            F.count_if(CHANGED_COLUMN).alias("changed"),
            F.collect_set(F.when(F.col(CHANGED_COLUMN), F.col(FOLDER_COLUMN))).alias(
                "folders"
            ),
        )
        matched_part = warehouse.write(
            f"matched_{table}", updates_df, layout=UNPARTITIONED
        )
        parts = []
        if any(
            load.number < self._number
            for load in quarantine.list_pending_loads(warehouse, source)
        ):
            parts.append(
                replace(matched_part, table=quarantine.applied_versions_table(source))
            )
        if folders := sorted(observation.get["folders"]):
            target_df = force_shuffle_if_large(
                warehouse.read(table, folders), observation.get["changed"]
            )
            updated_df = steps.apply_updates(
                target_df, warehouse.read_part(matched_part), self.spec
            )
            parts.append(
                warehouse.write(table, updated_df, folders, in_place=self._keeps_months)
            )
        counts = self._counts(
            UPDATE_STEP, matched_part.rows, observation.get["changed"]
        )
        return StepOutput(matched_part, counts, parts)

    def _counts(self, step: int, row_count: int, changed_rows: int) -> dict[str, int]:
        return dict(
            row_count=row_count,
            changed_rows=changed_rows,
            failed_reports=self.failed_reports(step),
        )

    @cached_property
    def _stored(self) -> DataFrame:
        """Documents stored before this load: a superset of those matching the reported keys."""
        lookup = build_doc_number_lookup(self.rows, self._written.rows, self.spec)
        return self._narrowed(
            self._warehouse.read_located(self._kind.table, lookup=lookup)
        )

    def _narrowed(self, df: DataFrame) -> DataFrame:
        period_expr = PERIOD_COLUMN if PERIOD_COLUMN in df.columns else "string(NULL)"
        columns = map(
            quote, [df.columns[0], *self.spec.compared_columns, FOLDER_COLUMN]
        )
        return df.selectExpr(*columns, f"{period_expr} AS {PARENT_PERIOD}")

    def _for_reload(
        self, quarantine_part: Part
    ) -> tuple[list[Part], Mapping[str, object]]:
        """Retain all rows if any were quarantined, so corrected rows can be ranked against them."""
        if not quarantine_part.rows:
            return [], {}
        source, order = self._kind.source, self.spec.order
        pending_load = PendingLoad(
            *(source, self.run.name, self._number),
            *(self._written.folders[0], self._hidden, quarantine_part.folders[0]),
            *(list(order.columns), order.report),
        )
        pending_part = replace(
            self._written, table=quarantine.pending_rows_table(source), replaces=()
        )
        return [pending_part], {pending_load.fact: asdict(pending_load)}
