"""Table file layout and its effect on scan and shuffle volume. All data is synthetic."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from freightdock.changes import partitions
from freightdock.changes.export import changed_rows, export_table
from freightdock.changes.log import last_changes
from freightdock.maintenance import repairs
from freightdock.maintenance.compaction import rewrite_table
from freightdock.operators.matching import conform_to_schema, with_children
from freightdock.plans.documents import WAYBILL
from freightdock.plans.load import Load, load_staged
from freightdock.plans.presets import staged_waybill_spec
from freightdock.plans.run import Run
from freightdock.plans.spec import LoadOptions
from freightdock.runtime import sql_settings
from freightdock.schemas import TABLES
from freightdock.sources import buckets, layout
from freightdock.sources.families import read_children
from freightdock.sources.warehouse import FOLDER_COLUMN, Warehouse
from tests.compare import collect_tuples
from tests.observed import list_input_files, measure_scans, measure_shuffles

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_table(spark, table, size, **columns):
    select_exprs = (f"{expr} AS {name}" for name, expr in columns.items())
    return conform_to_schema(
        spark.range(1, size + 1, 1, 16).selectExpr(*select_exprs), TABLES[table]
    )


def make_populated_warehouse(
    spark, folder, size, month="id % 6 + 1", owner="(id + 1) DIV 2", state="NULL"
):
    """Build a warehouse where waybill ``n`` has number ``Эn`` and wagons ``2n - 1`` and ``2n``."""
    warehouse = Warehouse(spark, folder)
    issued_at_expr = f"make_date(2024, {month}, 1)"
    column_exprs = dict(
        doc_num="'Э' || id || ' '",
        dep_station=1,
        issued_at=issued_at_expr,
        doc_state=state,
    )
    waybills_df = generate_table(
        spark, "waybills", size, waybill_id="id", **column_exprs
    )
    wagons_df = generate_table(
        spark, "wagons", 2 * size, wagon_id="id", waybill_id=owner, wagon_num="id"
    )
    warehouse.publish("documents", replace={"waybills": waybills_df})
    warehouse.publish("children", replace={"wagons": wagons_df})
    return warehouse


def load_with_scan_metrics(warehouse, size, doc_num_expr, **options):
    """Load a report giving each waybill a state and wagon 2; return row counts and scan metrics."""
    scans = {table: {} for table in WAYBILL.tables}
    original_write = Warehouse.write

    def write_spy(self, table, df, replaces=(), **kwargs):
        for name in scans if replaces == () and table != "change_log" else ():
            scans[name] |= measure_scans(df, name)
        return original_write(self, table, df, replaces, **kwargs)

    column_exprs = dict(
        line_id="id",
        doc_num=doc_num_expr,
        dep_station=1,
        doc_state="'Выдана'",
        wagon_num=2,
    )
    staged_df = generate_table(
        warehouse.spark, "staged_waybills", size, **column_exprs
    ).coalesce(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "write", write_spy)
        spec = staged_waybill_spec(options=LoadOptions(**options))
        run = load_staged(Run(warehouse, keep_going=False), staged_df, spec)
    return [result.row_count for result in run.results], scans


def get_partition_months(folders):
    return sorted(name.rpartition("=")[2] for name in folders)


def read_wagons_and_months(warehouse, condition):
    """Return the wagon numbers of the matching waybills and the month partitions scanned."""
    wagons_df = read_children(
        warehouse, "wagons", warehouse.read("waybills").filter(condition), 100
    )
    scanned_months = get_partition_months(
        {
            file.parent.name
            for file in list_input_files(wagons_df)
            if "/wagons/" in str(file)
        }
    )
    return [
        wagon_num for (wagon_num,) in collect_tuples(wagons_df, "wagon_num")
    ], scanned_months


@pytest.fixture
def files_read(monkeypatch):
    """Record the input files of the latest write to each table."""
    files_by_table = {}
    original_write = Warehouse.write

    def write_spy(self, table, df, *args, **kwargs):
        files_by_table[table] = list_input_files(self.with_parent_period(table, df))
        return original_write(self, table, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    return files_by_table


def test_file_count_scales_with_data_size_and_skewed_partition_is_split(
    spark, tmp_path
):
    size_configs = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    settings = {f"spark.sql.adaptive.{name}": "100k" for name in size_configs}
    # With Spark's default of 200 shuffle partitions, no small month shares one with the skewed month.
    with sql_settings(spark, settings | {"spark.sql.shuffle.partitions": "200"}):
        warehouse = make_populated_warehouse(
            spark, tmp_path, 30_000, month="if(id % 50 < 5, id % 50 + 1, 6)"
        )
    for table, sort_key in (("waybills", "doc_num"), ("wagons", "waybill_id")):
        files = list_input_files(warehouse.read(table))
        files_per_month = Counter(file.parent.name for file in files)
        assert (
            2 < files_per_month.pop("_month=2024-06") <= 16
            and list(files_per_month.values()) == [1] * 5
        )
        for values in (
            pq.read_table(file, columns=[sort_key])[sort_key].to_pylist()
            for file in files
        ):
            assert values == sorted(values)


def test_small_report_skips_most_row_groups_in_both_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "ROW_GROUP_ROWS", 1000)
    warehouse = make_populated_warehouse(spark, tmp_path, 120_000)
    # The three keys are far apart, so row group min/max statistics alone do not prune enough.
    doc_num_expr = "'э' || elt(int(id), '1', '55555', '99999')"
    counts, scans = load_with_scan_metrics(warehouse, 3, doc_num_expr, ignore_case=True)
    assert counts == [0, 3, 2]
    for table_scans in scans.values():
        assert 0 < sum(row_count for row_count, _ in table_scans.values()) <= 3 * 1000


@pytest.mark.parametrize("is_sorted", [True, False])
def test_report_exceeding_pushdown_key_limit_shuffles_few_target_rows(
    spark, tmp_path, monkeypatch, is_sorted
):
    warehouse = make_populated_warehouse(spark, tmp_path / "sorted", 30_000)
    shuffle_counts = []
    original_write = Warehouse.write
    if not is_sorted:
        for table in WAYBILL.tables:
            warehouse.read(table).write.parquet(f"{tmp_path}/plain/{table}.parquet")
        warehouse = Warehouse(spark, tmp_path / "plain")

    def write_spy(self, table, df, replaces=(), **kwargs):
        shuffle_counts.extend(
            measure_shuffles(df) if replaces == () and table != "change_log" else ()
        )
        return original_write(self, table, df, replaces, **kwargs)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    monkeypatch.setattr(layout, "MAX_LOOKUP_VALUES", 100)
    monkeypatch.setattr(layout, "MIN_SIEVED_BYTES", 0)
    with sql_settings(spark, NO_BROADCASTS):
        counts, _ = load_with_scan_metrics(
            warehouse, 400, "'э' || (id * 100 - 99)", ignore_case=True
        )
    assert counts == [100, 400, 399]
    assert 400 <= max(shuffle_counts) < 1000


@pytest.mark.parametrize("is_sieved", [False, True])
def test_bucketed_children_join_without_shuffle_and_skewed_key_is_not_bucketed(
    spark, tmp_path, monkeypatch, is_sieved
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 1400)
    for threshold in (
        ("MIN_SIEVED_BYTES", "MIN_BYTES_PER_SIEVE_ROW") if is_sieved else ()
    ):
        monkeypatch.setattr(layout, threshold, 0)
    warehouse = make_populated_warehouse(
        spark, tmp_path / "a, b", 3000, owner="if(id > 4000, 3, (id + 1) DIV 2)"
    )
    parents_df = warehouse.read("waybills").select("waybill_id")
    expected = collect_tuples(
        with_children(parents_df, warehouse.read("wagons"), "n"), "wagon_id", "n"
    )
    warehouse.publish("compact", replace={"wagons": warehouse.read("wagons")})
    unbucketed_df, bucketed_parts = warehouse.read_apart("wagons")
    assert (
        set(collect_tuples(unbucketed_df, "waybill_id")) == {(3,)}
        and len(bucketed_parts) == 1
    )

    with sql_settings(spark, NO_BROADCASTS):
        joined_df = with_children(parents_df, unbucketed_df, "n", bucketed_parts)
        assert collect_tuples(joined_df, "wagon_id", "n") == expected
        counts, scans = load_with_scan_metrics(warehouse, 2500, "'Э' || id")
        assert counts == [0, 2500, 2499]
        for wagon_scans in (measure_scans(joined_df, "wagons"), scans["wagons"]):
            assert {
                is_shuffled
                for row_count, is_shuffled in wagon_scans.values()
                if row_count == 3998
            } == {False}
    assert not spark.catalog.listTables()


def test_purge_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    warehouse = make_populated_warehouse(
        spark, tmp_path, 600, state="if(id IN (7, 13, 4), 'Испорчена', NULL)"
    )
    before = {table: set(warehouse.folders(table)) for table in WAYBILL.tables}
    assert repairs.purge_voided_waybills(warehouse).count() == 3 + 6
    for table, expected_count in zip(WAYBILL.tables, (597, 1194)):
        after = set(warehouse.folders(table))
        assert get_partition_months(before[table] - after) == ["2024-02", "2024-05"]
        assert get_partition_months(after) == get_partition_months(before[table])
        assert warehouse.read(table).count() == expected_count

    paths_after_purge = set(tmp_path.rglob("*"))
    assert repairs.purge_voided_waybills(warehouse).isEmpty()
    assert set(tmp_path.rglob("*")) == paths_after_purge


def test_new_children_are_partitioned_by_parent_month(spark, tmp_path):
    warehouse = make_populated_warehouse(spark, tmp_path, 12)
    assert load_with_scan_metrics(warehouse, 14, "'Э' || id")[0] == [2, 14, 13]
    month_expr = f"substring_index({FOLDER_COLUMN}, '=', -1)"
    waybill_months, wagon_months = (
        set(
            collect_tuples(
                warehouse.read_located(table).selectExpr("waybill_id", month_expr)
            )
        )
        for table in WAYBILL.tables
    )
    assert (
        waybill_months == wagon_months
        and len({month for _, month in wagon_months}) == 7
    )


def test_child_partitions_are_pruned_by_parent_month(spark, tmp_path, files_read):
    warehouse = make_populated_warehouse(
        spark, tmp_path, 24, state="if(id = 7, 'Испорчена', NULL)"
    )
    child_df = generate_table(
        spark, "wagons", 1, wagon_id=49, waybill_id=25, wagon_num=49
    )
    parent_df = generate_table(
        spark, "waybills", 1, waybill_id=25, issued_at="'2024-02-02'"
    )
    warehouse.publish(
        "a child as old as its parent",
        append={"wagons": child_df, "waybills": parent_df},
    )

    repairs.purge_voided_waybills(warehouse)
    assert [file.parts[-4::2] for file in files_read["wagons"]] == [
        ("wagons", "_month=2024-02")
    ]
    counts, scans = load_with_scan_metrics(warehouse, 2, "'Э' || id")
    assert counts == [0, 2, 1]
    assert sum(row_count for row_count, _ in scans["wagons"].values()) <= 6 + 8 + 1
    rewrite_table(warehouse, "waybills")
    actual = read_wagons_and_months(warehouse.reopen(), "waybill_id IN (1, 7, 25)")
    assert actual == ([1, 2, 49], ["2024-02", "none"])


@pytest.mark.parametrize("has_wagons", [True, False])
def test_children_are_found_after_update_changes_parent_partition(
    spark, tmp_path, has_wagons
):
    warehouse = make_populated_warehouse(spark, tmp_path, 6)
    spec = staged_waybill_spec()
    if not has_wagons:
        warehouse.publish(
            "no wagons", replace={"wagons": warehouse.read("wagons").limit(0)}
        )
    parent_fields = (
        replace(field, is_update=field.column == "issued_at")
        for field in spec.parent_fields
    )
    column_exprs = dict(doc_num="'Э' || id", dep_station=1, wagon_num=99)
    staged_df = generate_table(
        spark,
        "staged_waybills",
        2,
        line_id="id",
        issued_at="'1.' || id || '.2025'",
        **column_exprs,
    )
    load = Load.of(
        Run(warehouse, keep_going=False),
        staged_df,
        replace(spec, parent_fields=(*parent_fields,)),
    )
    load.update()
    load.insert_children()

    expected = [1, 2] * has_wagons + [99]
    assert read_wagons_and_months(warehouse, "waybill_id = 1")[0] == expected
    rewrite_table(warehouse, "wagons")
    assert read_wagons_and_months(warehouse, "waybill_id = 1") == (
        expected,
        ["2025-01"],
    )


def test_reassigned_wagons_move_to_new_parent_partition(spark, tmp_path):
    warehouse = make_populated_warehouse(spark, tmp_path, 6)
    column_exprs = dict(
        waybill_id=7, doc_num="'Э1'", dep_station=1, issued_at="'2024-12-01'"
    )
    warehouse.publish(
        "again",
        append={"waybills": generate_table(spark, "waybills", 1, **column_exprs)},
    )
    wagon_df = generate_table(
        spark, "wagons", 1, wagon_id=13, waybill_id=7, wagon_num=13
    )
    warehouse.publish("its wagon", append={"wagons": wagon_df})
    repairs.merge_duplicate_waybills(warehouse)
    assert read_wagons_and_months(warehouse, "waybill_id = 1") == (
        [1, 2, 13],
        ["2024-02"],
    )


@pytest.mark.parametrize("is_pushed", [True, False], ids=["pushed", "sieved"])
def test_small_incremental_export_shuffles_few_stored_rows(
    spark, tmp_path, monkeypatch, is_pushed
):
    monkeypatch.setattr(layout, "MAX_LOOKUP_VALUES", 100 if is_pushed else 1)
    monkeypatch.setattr(layout, "MIN_SIEVED_BYTES", 0)
    waybills_df = make_populated_warehouse(
        spark, tmp_path, 30_000, month="(id - 1) DIV 5000 + 1"
    ).read("waybills")
    column_exprs = dict(
        change_version=1, table_name="'waybills'", row_id="29981 + id", operation="'U'"
    )
    changed_df = changed_rows(
        generate_table(spark, "change_log", 20, **column_exprs), waybills_df, "waybills"
    )
    with sql_settings(spark, NO_BROADCASTS):
        assert max(measure_shuffles(changed_df)) < 100
        ((rows_scanned, _),) = measure_scans(changed_df, "waybills").values()
    assert rows_scanned <= (5000 if is_pushed else 30_000)
    expected = [(n, "U", f"Э{n} ") for n in range(29_982, 30_001)] + [
        (30_001, "D", None)
    ]
    assert collect_tuples(changed_df, "waybill_id", "operation", "doc_num") == expected


def test_last_changes_and_exports_read_only_latest_change_log_partitions(
    spark, tmp_path
):
    warehouse = make_populated_warehouse(spark, tmp_path / "tables", 6)
    outbox = Warehouse(spark, tmp_path / "outbox")
    table_name_expr = "CASE WHEN id < 300 THEN 'Odd name.7' WHEN id % 2 = 0 THEN 'waybills' ELSE 'wagons' END"
    column_exprs = dict(
        change_version="id",
        table_name=table_name_expr,
        row_id="id % 6 + 1",
        operation="'U'",
    )
    log_df = generate_table(spark, "change_log", 3000, **column_exprs)
    warehouse.publish(
        "history", append={"change_log": log_df.filter("change_version < 2997")}
    )
    export_table(warehouse, "waybills", outbox)
    warehouse.publish(
        "news", append={"change_log": log_df.filter("change_version >= 2997")}
    )

    latest_df = partitions.read_latest_changes(warehouse)
    expected_partitions = {"waybills.11", "wagons.11"}
    assert {
        file.parent.name[10:]
        for file in list_input_files(latest_df)
        if ".1/" not in str(file)
    } == expected_partitions
    assert (
        collect_tuples(last_changes(latest_df)) == collect_tuples(last_changes(log_df))
        and latest_df.count() == 3
    )
    max_version_df = partitions.last_version(warehouse, warehouse.folders("change_log"))
    assert (
        "PushedAggregation: [MAX"
        in max_version_df._jdf.queryExecution().executedPlan().toString()
    )

    recent_df = partitions.read_changes_after(warehouse, "waybills", 2996)
    assert {file.parent.name for file in list_input_files(recent_df)} == {
        "_versions=waybills.11"
    }
    assert collect_tuples(
        export_table(warehouse, "waybills", outbox), "waybill_id"
    ) == [(1,), (5,)]
