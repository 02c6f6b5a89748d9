"""Withdraw reports that were imported by mistake, even after later reports have been loaded.

Documents are independent, so only those referenced by a withdrawn report are replayed, in a single
pass, from their original state and the remaining reports. Stored rows that differ from the replay
result are updated or deleted. No inserts are needed: any row that the remaining reports insert was
also inserted by the full history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.changes.edits import build_edits, commit_edits
from freightdock.functions.keys import NaturalKey
from freightdock.functions.messages import DELETE, UPDATE
from freightdock.functions.text import quote
from freightdock.operators.charges import AMOUNT, CHARGE_TYPE
from freightdock.operators.matching import conform_to_schema, join_on_natural_key
from freightdock.operators.sieve import BloomFilter
from freightdock.operators.skew import skew_join
from freightdock.plans import steps
from freightdock.plans.load import build_doc_number_lookup
from freightdock.plans.reported import ReportedRows
from freightdock.plans.rows import convert, get_valid_rows
from freightdock.plans.spec import LoadSpec
from freightdock.plans.steps import CHILD_STEP, INSERT_STEP, UPDATE_STEP
from freightdock.runtime import materialise, temporary_folder
from freightdock.sources.families import read_children
from freightdock.sources.warehouse import Warehouse

# Broadcast up to this many report ids (8 MB) to avoid shuffling the staged rows.
MAX_BROADCAST_REPORTS = 1_000_000


def get_withdrawn_table_name(source: str) -> str:
    """Return the name of the warehouse table that tracks a source's withdrawn reports."""
    return f"withdrawn_{source}"


def withdraw_reports(
    warehouse: Warehouse, staged: DataFrame, reports: DataFrame, spec: LoadSpec
) -> dict[str, DataFrame]:
    """Roll back ``reports`` as if they had never been loaded, and return the edits per table.

    ``staged`` contains every report loaded into the warehouse, and ``reports`` has the report
    column of ``spec.order``. Previously withdrawn reports stay withdrawn. Remaining rows keep
    their ids, and unmapped columns keep their values. Both tables and the change log are
    committed together. Idempotent: withdrawing the same reports again writes nothing.
    """
    if spec.order.report is None or spec.options.duplicates != "merge":
        raise ValueError(
            "only reports that were loaded in turn, a row per key, can be withdrawn"
        )
    spec.check_columns(staged.columns)
    kind = spec.kind
    report_cols = spec.order.reports
    withdrawn_table = get_withdrawn_table_name(spec.kind.source)
    requested = reports.select(*report_cols).distinct()
    withdrawn = (
        warehouse.read(withdrawn_table)
        if warehouse.has(withdrawn_table)
        else requested.limit(0)
    )
    to_withdraw = materialise(requested.join(withdrawn, report_cols, "left_anti"))

    affected_rows = get_valid_rows(
        _join_reports(staged, to_withdraw, "left_semi"), spec
    )
    keys = materialise(affected_rows.select(*spec.key.names).distinct())
    remaining = convert(
        _join_reports(staged, withdrawn.union(to_withdraw), "left_anti"), spec
    )
    with temporary_folder(warehouse.spark, "remaining") as folder:
        remaining.write.parquet(f"{folder}/rows")
        rows = warehouse.spark.read.schema(remaining.schema).parquet(f"{folder}/rows")
        replay = _Replay(rows, staged.schema, spec, keys, warehouse)
        edits = {kind.tables[-1]: replay.child_edits()} if spec.has_children else {}
        edits[kind.table] = replay.document_edits()
    commit_edits(
        warehouse,
        f"withdraw {kind.source} reports",
        edits,
        {withdrawn_table: to_withdraw},
        as_run=True,
    )
    return edits


def _join_reports(staged: DataFrame, reports: DataFrame, how: str) -> DataFrame:
    if reports.count() > MAX_BROADCAST_REPORTS:
        return skew_join(staged, reports, reports.columns, how)
    return staged.join(F.broadcast(reports), reports.columns, how)


class _Replay(ReportedRows):
    """Replay the remaining reports against the original tables, restricted to ``keys``.

    Rows are pre-filtered with a Bloom filter, since a join would shuffle all lines of a document to
    one task. The few false positives are dropped when a step joins to the stored documents.
    """

    def __init__(
        self,
        rows: DataFrame,
        staged: StructType,
        spec: LoadSpec,
        keys: DataFrame,
        warehouse: Warehouse,
    ) -> None:
        super().__init__(rows, staged, spec)
        self._key_count = keys.count()
        self._warehouse = warehouse
        self._key_hash = F.xxhash64(*spec.key.names)
        self._sieve = BloomFilter.of(keys.select(self._key_hash))
        lookup = build_doc_number_lookup(keys, self._key_count, spec)
        stored, original = (
            snapshot.read_located(spec.kind.table, lookup=lookup)
            for snapshot in (warehouse, warehouse.original())
        )
        self._stored = materialise(
            join_on_natural_key(stored, keys, spec.key, "left_semi")
        )
        self._original = materialise(
            join_on_natural_key(original, keys, spec.key, "left_semi")
        )
        self._id = stored.columns[0]

    def rows_for(self, step: int) -> DataFrame:
        return self.passing(self._sieve.candidates(self.rows, self._key_hash), step)

    def inserted_documents(self) -> DataFrame:
        return steps.build_document_inserts(
            self.rows_for(INSERT_STEP), self.latest, self._original, self.spec
        )

    def document_edits(self) -> DataFrame:
        expected = self._documents
        columns = [field.column for field in self.spec.parent_fields]
        if self.spec.update_fields:
            updates = steps.find_updates(
                self.rows_for(UPDATE_STEP), expected, self.spec
            )
            expected = steps.apply_updates(expected, updates, self.spec)
        return _compute_edits(self._stored, expected, NaturalKey((self._id,)), columns)

    def child_edits(self) -> DataFrame:
        spec, table = self.spec, self.spec.kind.tables[-1]
        original = self._warehouse.original()
        stored, original_children = (
            read_children(snapshot, table, self._stored, self._key_count)
            for snapshot in (self._warehouse, original)
        )
        inserted = stored.filter(F.col(stored.columns[0]) > original.highest_id(table))
        rows = self.rows_for(CHILD_STEP)
        expected = steps.build_dependent_inserts(
            rows, self.latest, self._documents, original_children, spec
        )
        child_key_cols = spec.child_key.columns or (CHARGE_TYPE,)
        columns = [field.column for field in spec.child_fields] or [AMOUNT]
        key = NaturalKey((self._id, *child_key_cols), spec.options.ignore_case)
        return _compute_edits(inserted, expected, key, columns)

    @cached_property
    def _documents(self) -> DataFrame:
        """The documents after replaying the insert step, with their stored ids preserved."""
        schema = self._warehouse.schema(self.spec.kind.table)
        key = self.spec.key
        update_cols = [field.column for field in self.spec.update_fields]
        original_values = self._original.select(self._id, *map(quote, update_cols))
        restored = self._stored.drop(*update_cols).join(original_values, self._id)
        inserted = key.attach(self._stored.join(original_values, self._id, "left_anti"))
        reinserted = join_on_natural_key(
            self.inserted_documents(), inserted.select(self._id, *key.names), key
        )
        return materialise(
            conform_to_schema(restored, schema).union(
                conform_to_schema(reinserted, schema)
            )
        )


def _compute_edits(
    stored: DataFrame, expected: DataFrame, key: NaturalKey, columns: Sequence[str]
) -> DataFrame:
    """Diff ``stored`` against ``expected``: update changed rows and delete unmatched ones."""
    values = F.struct(*map(quote, columns))
    expected_values = key.attach(expected).select(*key.names, values.alias("_wanted"))
    joined = join_on_natural_key(stored, expected_values, key, "left")
    update_exprs = {
        name: F.expr(f"if(_wanted IS NULL, {quote(name)}, _wanted.{quote(name)})")
        for name in columns
    }
    changed = joined.filter(~values.eqNullSafe(F.col("_wanted"))).withColumns(
        update_exprs
    )
    operation = F.when(F.isnull("_wanted"), DELETE).otherwise(UPDATE)
    return build_edits(changed, operation).drop("_wanted")
