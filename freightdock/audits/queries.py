"""Audit queries over the staged and stored tables in a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightdock.audits import history, integrity, parity, reconcile, staged
from freightdock.operators.matching import conform_to_schema
from freightdock.plans.documents import STATEMENT, WAYBILL
from freightdock.plans.mapping import read_rules
from freightdock.plans.presets import staged_statement_spec, staged_waybill_spec
from freightdock.plans.quarantine import quarantine_table
from freightdock.plans.rows import quarantined, get_valid_rows
from freightdock.plans.spec import BATCH_BY_BATCH, LEGACY_OPTIONS, LoadSpec
from freightdock.schemas import STORED_TABLES, TABLES, WAGON_CELLS, WAYBILL_CELLS
from freightdock.sources.tables import read_table, read_tables
from freightdock.sources.warehouse import Warehouse

_STAGED_SPECS = {
    "staged_waybills": staged_waybill_spec(),
    "staged_statements": staged_statement_spec(),
}


def staged_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, empty, invalid and valid cells in each staged column."""
    profiles = {
        table: staged.profile_columns(read_table(spark, data_dir, table), spec)
        for table, spec in _STAGED_SPECS.items()
    }
    return _union_with_table_name(profiles)


def typed_waybill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged waybill row using the mapping and count its invalid cells."""
    spec = LoadSpec.from_rules(
        WAYBILL, read_rules(spark, data_dir).of("staged_waybills")
    )
    schema = StructType(
        [TABLES["staged_waybills"]["line_id"]]
        + [TABLES["waybills"][name] for name in WAYBILL_CELLS]
        + [TABLES["wagons"][name] for name in WAGON_CELLS]
    )
    typed_df = staged.typed_rows(read_table(spark, data_dir, "staged_waybills"), spec)
    return conform_to_schema(typed_df, schema, ["bad_cells"])


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected staged rows to quarantine tables and read back one row per invalid cell."""
    warehouse = Warehouse.trial(spark, data_dir)
    quarantine_dfs = {
        quarantine_table(spec.kind.source): quarantined(
            read_table(spark, data_dir, table), spec
        )
        for table, spec in _STAGED_SPECS.items()
    }
    warehouse.publish("quarantine", append=quarantine_dfs)
    cell_dfs = (
        warehouse.read(name).select("line_id", F.inline("problems"))
        for name in quarantine_dfs
    )
    return _union_with_table_name(dict(zip(_STAGED_SPECS, cell_dfs)))


def unpivot_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the fee columns of staged statements into one labelled row per charge."""
    spec = LoadSpec.from_rules(
        STATEMENT, read_rules(spark, data_dir).of("staged_statements")
    )
    tables = read_tables(spark, data_dir, "staged_statements", "charge_types")
    return staged.reported_charges(*tables, spec).select(
        "line_id", "rule_id", "doc_num", "charge_type_id", "charge_name", "amount"
    )


def latest_waybill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows for the latest version of each waybill."""
    spec = staged_waybill_spec().reading_only("wagon_num")
    latest = staged.latest_rows(read_table(spark, data_dir, "staged_waybills"), spec)
    return latest.select(
        "line_id",
        *spec.key.shown(),
        "issued_at",
        F.col("child_wagon_num").alias("wagon_num"),
    )


def waybill_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise versions per waybill number and flag where string ordering picks the wrong one."""
    df = read_table(spark, data_dir, "staged_waybills")
    return staged.version_summary(df, staged_waybill_spec())


def statement_row_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each staged statement row is inserted or skipped."""
    tables = read_tables(spark, data_dir, "staged_statements", "statements")
    return staged.explain_insert(*tables, staged_statement_spec())


def legacy_insert_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new waybills whose inserts differ between the legacy and default options."""
    legacy_spec = staged_waybill_spec(options=LEGACY_OPTIONS).reading_only(
        *WAYBILL_CELLS
    )
    tables = read_tables(spark, data_dir, "staged_waybills", "waybills")
    return parity.compare_inserts(*tables, old=legacy_spec, new=staged_waybill_spec())


def ambiguous_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return waybills with conflicting updates in a batch, and the line that takes precedence."""
    update_fields = staged_waybill_spec().update_fields
    return history.ambiguous_updates(
        _valid_waybill_rows(spark, data_dir), update_fields
    )


def stale_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving batches that would overwrite a waybill with an older version."""
    waybills = read_table(spark, data_dir, "waybills")
    return history.stale_updates(_valid_waybill_rows(spark, data_dir), waybills)


def waybill_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each waybill's state history as validity periods."""
    return history.state_history(_valid_waybill_rows(spark, data_dir))


def wagon_changes_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the wagons kept, added and removed in each reissue of a waybill."""
    return history.wagon_changes(_valid_waybill_rows(spark, data_dir))


def reconcile_wagons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored wagons against the latest reported version of their waybill."""
    tables = read_tables(spark, data_dir, "staged_waybills", "waybills", "wagons")
    return reconcile.reconcile_wagons(*tables, staged_waybill_spec())


def reconcile_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored charges revised or withdrawn by the latest version of their statement."""
    spec = LoadSpec.from_rules(
        STATEMENT, read_rules(spark, data_dir).of("staged_statements")
    )
    tables = read_tables(spark, data_dir, "staged_statements", *STATEMENT.tables)
    return reconcile.reconcile_charges(*tables, spec)


def statement_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each stored statement's total matches the sum of its charges."""
    return reconcile.check_statement_totals(
        *read_tables(spark, data_dir, *STATEMENT.tables)
    )


def waybill_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return waybills whose declared wagon count or weight does not match their wagons."""
    return reconcile.check_waybill_totals(
        *read_tables(spark, data_dir, *WAYBILL.tables)
    )


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored rows with a null or duplicate key, no parent, or an unknown charge type."""
    names = [*STORED_TABLES, "charge_types"]
    return integrity.integrity_report(
        dict(zip(names, read_tables(spark, data_dir, *names)))
    )


def linked_waybill_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored waybill to a group of rows that represent the same document."""
    return integrity.linked_waybill_groups(read_table(spark, data_dir, "waybills"))


def _valid_waybill_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "staged_waybills")
    return get_valid_rows(df, staged_waybill_spec(BATCH_BY_BATCH), "staged_at")


def _union_with_table_name(results: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in results.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
