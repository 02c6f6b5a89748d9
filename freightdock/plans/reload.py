"""Apply corrections to quarantined rows and reload them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.functions.text import quote
from freightdock.operators.matching import join_on_natural_key
from freightdock.operators.sieve import BloomFilter
from freightdock.operators.skew import max_row_per_key
from freightdock.plans import quarantine
from freightdock.plans.load import Load, planned_steps
from freightdock.plans.quarantine import LOAD_NUMBER, PendingLoad
from freightdock.plans.rows import (
    convert,
    extract_hidden_conversion,
    latest_versions,
    get_invalid_rows,
    quarantined,
    version_group_columns,
)
from freightdock.plans.run import Run
from freightdock.plans.spec import LoadSpec, deduplicate_names
from freightdock.plans.steps import (
    UPDATE_STEP,
    VERSION_COLUMN,
    Versions,
    get_recency_columns,
    build_version_column,
)
from freightdock.runtime import materialise
from freightdock.schemas import BIGINT, build_schema
from freightdock.sources.layout import UNPARTITIONED
from freightdock.sources.reports import ReportError
from freightdock.sources.warehouse import WHOLE_TABLE, Part, Warehouse


def reload_quarantine(run: Run, corrections: DataFrame, spec: LoadSpec) -> Run:
    """Repair rows quarantined by any earlier load or import, load them, and close the run.

    ``corrections`` identify a row as its load did: by ``line_id``, or by ``file_id`` and
    ``line_no``. They contain ``column_name``, ``new_value`` and ``correction_id``; the correction
    with the highest ID is applied to each cell. If a correction matches rows in several loads, it
    must also specify the load's ``run_name``. A row is repaired if it is valid after correction.

    Loads are processed oldest first. Repaired rows are ranked against all other rows in their
    report. They never modify a document that is stored with a later version or has since been
    updated from one. Rows that were not repaired or still lack a child key remain in quarantine.
    Reloading is idempotent.
    """
    if not run.warehouse.has(quarantine.quarantine_table(spec.kind.source)):
        raise ReportError(f"no {spec.kind.source} report has been loaded yet")
    loads = _find_loads_with_corrections(run.warehouse, corrections, spec.kind.source)
    for load in loads:
        matches_load = (
            F.col("run_name") == load.run_name
            if "run_name" in corrections.columns
            else "true"
        )
        _reload_pending_load(
            run, load, corrections.filter(matches_load), replace(spec, order=load.order)
        )
    for planned_step in () if loads else planned_steps(spec.kind).values():
        run.step(planned_step, lambda: None)
    run.close()
    return run


def apply_corrections(
    staged: DataFrame, corrections: DataFrame, spec: LoadSpec
) -> DataFrame:
    """Apply corrections to mapped columns and return only the corrected staged rows."""
    row_key = list(spec.order.columns)
    mapped_columns = spec.required_columns
    entries = corrections.select(*row_key, "column_name", "new_value", "correction_id")
    entries = entries.filter(F.col("column_name").isin(*mapped_columns))
    latest_corrections = max_row_per_key(
        entries, [*row_key, "column_name"], ["correction_id"]
    )
    values_by_column = F.map_from_entries(
        F.collect_list(F.struct("column_name", "new_value"))
    )
    row_corrections = latest_corrections.groupBy(*row_key).agg(
        values_by_column.alias("_fixes")
    )
    corrected_columns = {
        name: F.when(
            F.map_contains_key("_fixes", name), F.col("_fixes")[name]
        ).otherwise(F.col(quote(name)))
        for name in mapped_columns
    }
    return (
        staged.join(row_corrections, row_key)
        .withColumns(corrected_columns)
        .select(*map(quote, staged.columns))
    )


def _find_loads_with_corrections(
    warehouse: Warehouse, corrections: DataFrame, source: str
) -> list[PendingLoad]:
    """Return the pending loads with a quarantined row that matches ``corrections``."""
    pending_loads = quarantine.list_pending_loads(warehouse, source)
    matched_run_names = set()
    for row_key in {
        tuple(load.place)
        for load in pending_loads
        if {*load.place} <= {*corrections.columns}
    }:
        folders = (
            load.quarantine_folder
            for load in pending_loads
            if tuple(load.place) == row_key
        )
        rows = warehouse.spark.read.parquet(
            *(f"{warehouse.folder}/{folder}" for folder in folders)
        )
        join_keys = [*row_key, *{"run_name"}.intersection(corrections.columns)]
        matched = rows.select(*row_key, "run_name").join(
            corrections, join_keys, "left_semi"
        )
        loads = matched.groupBy(*join_keys).agg(
            F.min("run_name").alias("a"), F.max("run_name").alias("b")
        )
        if conflict := loads.filter("a < b").first():
            raise ReportError(
                f"a correction fits both {conflict.a} and {conflict.b}; give its run_name"
            )
        matched_run_names.update(
            name for (name,) in loads.select("a").distinct().collect()
        )
    return [load for load in pending_loads if load.run_name in matched_run_names]


def _reload_pending_load(
    run: Run, load: PendingLoad, corrections: DataFrame, spec: LoadSpec
) -> None:
    warehouse, row_key = run.warehouse, load.place
    report, quarantined_rows = (
        warehouse.spark.read.parquet(f"{warehouse.folder}/{folder}")
        for folder in (load.rows_folder, load.quarantine_folder)
    )
    report = extract_hidden_conversion(report) if load.hidden else report
    pending_rows = quarantined_rows.drop("problems", "run_name")
    spec.check_columns(pending_rows.columns)
    corrected = apply_corrections(pending_rows, corrections, spec)
    valid_keys = convert(corrected, spec).filter("is_sound").select(*row_key)
    repaired = materialise(corrected.join(valid_keys, row_key, "left_semi"))

    table = quarantine.repaired_rows_table(load.source)
    all_repairs_part = new_repairs_part = warehouse.write(
        table, convert(repaired, spec), layout=UNPARTITIONED
    )
    if load.repairs_folder:
        previous_repairs = warehouse.spark.read.parquet(
            f"{warehouse.folder}/{load.repairs_folder}"
        )
        rows = _apply_repairs(
            previous_repairs, warehouse.read_part(new_repairs_part), row_key
        )
        all_repairs_part = warehouse.write(
            table, rows, [load.repairs_folder], layout=UNPARTITIONED
        )
    _Reload(
        run,
        new_repairs_part,
        pending_rows.schema,
        spec,
        load,
        report,
        warehouse.read_part(all_repairs_part),
    ).run_steps()

    # Remove rows from quarantine last, so an interrupted reload can be retried under any run name.
    rows = quarantined(_apply_repairs(pending_rows, repaired, row_key), spec)
    rows = rows.withColumn("run_name", F.lit(load.run_name))
    table = quarantine.quarantine_table(load.source)
    quarantine_part = warehouse.write(
        table, rows, [load.quarantine_folder], layout=UNPARTITIONED
    )
    _commit_remaining_quarantine(
        warehouse, f"corrections of {run.name}", load, all_repairs_part, quarantine_part
    )


def _apply_repairs(
    rows: DataFrame, repairs: DataFrame, row_key: list[str]
) -> DataFrame:
    unchanged = rows.join(repairs.select(*row_key), row_key, "left_anti")
    return unchanged.select(*map(quote, rows.columns)).unionByName(repairs)


def _commit_remaining_quarantine(
    warehouse: Warehouse,
    label: str,
    load: PendingLoad,
    repairs_part: Part,
    quarantine_part: Part,
) -> None:
    """Commit a load's remaining quarantined rows. If none remain, drop its retained rows too."""
    if quarantine_part.rows:
        repairs_folder = repairs_part.folders[0] if repairs_part.rows else None
        metadata = asdict(
            replace(
                load,
                repairs_folder=repairs_folder,
                quarantine_folder=quarantine_part.folders[0],
            )
        )
        warehouse.commit(
            label, [repairs_part, quarantine_part], **{load.fact: metadata}
        )
        return
    parts = [replace(part, folders=[]) for part in (repairs_part, quarantine_part)]
    rows_table = quarantine.pending_rows_table(load.source)
    parts.append(
        Part(rows_table, warehouse.schema(rows_table).json(), [], [load.rows_folder])
    )
    versions_table = quarantine.applied_versions_table(load.source)
    if warehouse.has(versions_table) and quarantine.list_pending_loads(
        warehouse, load.source
    ) == [load]:
        parts.append(
            Part(
                versions_table, warehouse.schema(versions_table).json(), [], WHOLE_TABLE
            )
        )
    warehouse.commit(label, parts, **{load.fact: None})


class _Reload(Load):
    """Load the rows in ``new_repairs_part``, resolving latest versions against their full report.

    The full report is ``report`` with all ``repairs`` so far applied. Only its keys and versions
    are read, and only those of the repaired documents are shuffled.
    """

    def __init__(
        self,
        run: Run,
        new_repairs_part: Part,
        staged: StructType,
        spec: LoadSpec,
        load: PendingLoad,
        report: DataFrame,
        repairs: DataFrame,
    ) -> None:
        super().__init__(run, new_repairs_part, staged, spec)
        self._number = load.number
        self._scope = f"{load.run_name}, "
        self._place = load.place
        self._report, self._repairs = report, repairs

    @cached_property
    def latest(self) -> Versions:
        if not self.spec.group_fields:
            return None
        return latest_versions(
            self._rivals(version_group_columns(self.spec)), self.spec
        )

    def quarantined(self) -> DataFrame:
        rows = _apply_repairs(self._report, self._repairs, self._place)
        return quarantined(get_invalid_rows(rows, self._staged_schema), self.spec)

    def rows_for(self, step: int) -> DataFrame:
        return (
            self._newest
            if step == UPDATE_STEP
            else super().rows_for(step).filter("is_sound")
        )

    def documents_for(self, step: int) -> DataFrame:
        stored = super().documents_for(step)
        key = self.spec.key
        version = build_version_column(self.spec)
        incoming_versions = (
            self.rows_for(step)
            .groupBy(*key.names)
            .agg(F.max(version).alias("_offered"))
        )
        eligible = join_on_natural_key(stored, incoming_versions, key).filter(
            version <= F.col("_offered")
        )
        if self._warehouse.has(
            table := quarantine.applied_versions_table(self._kind.source)
        ):
            hidden_schema = build_schema(
                **{
                    VERSION_COLUMN: incoming_versions.schema["_offered"].dataType,
                    LOAD_NUMBER: BIGINT,
                }
            )
            applied_versions = self._warehouse.read_located(table, hidden=hidden_schema)
            later_updates = applied_versions.filter(
                F.col(LOAD_NUMBER) > self._number
            ).groupBy(stored.columns[0])
            latest_applied = later_updates.agg(F.max(VERSION_COLUMN).alias("_since"))
            # When two updates have the same version, the later load takes precedence.
            is_superseded = (
                "_since >= _offered" if step == UPDATE_STEP else "_since > _offered"
            )
            with_applied_version = eligible.join(
                latest_applied, stored.columns[0], "left"
            )
            eligible = with_applied_version.filter(f"({is_superseded}) IS NOT TRUE")
        return eligible.select(*map(quote, stored.columns))

    @cached_property
    def _newest(self) -> DataFrame:
        """The repaired rows that are the latest valid row for their key."""
        key_columns = self.spec.key.names
        order_columns = get_recency_columns(self.spec)
        valid_rows = self.passing(self._rivals(key_columns), UPDATE_STEP).filter(
            "is_sound"
        )
        latest_rows = max_row_per_key(
            valid_rows.select(
                *map(quote, deduplicate_names([*key_columns, *order_columns]))
            ),
            key_columns,
            order_columns,
        )
        repaired = self.for_join(self.rows.filter("is_sound"))
        return materialise(
            repaired.join(
                latest_rows,
                deduplicate_names([*key_columns, *self._place]),
                "left_semi",
            )
        )

    def _rivals(self, columns: Sequence[str]) -> DataFrame:
        """Return the corrected report's rows that match a repaired row on ``columns``.

        The result may include extra rows, such as Bloom filter false positives.
        """
        key_hash = F.xxhash64(*map(quote, columns))
        candidates = BloomFilter.of(self.rows.select(key_hash)).candidates(
            self._report, key_hash
        )
        return _apply_repairs(self.for_join(candidates), self._repairs, self._place)
