"""Test that compaction keeps a table's folder count low across appends. All data is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from freightdock.changes import partitions
from freightdock.maintenance import compaction
from freightdock.maintenance.compaction import (
    select_full_tier_folders,
    compact_small_folders,
)
from freightdock.plans.mapping import Rule, RuleBook
from freightdock.sources.warehouse import FOLDER_COLUMN, Warehouse
from freightdock.streaming.watch import DELIVERIES, SEEN_FILES, import_new_files
from tests.compare import collect_tuples
from tests.observed import list_input_files, count_spark_jobs
from tests.test_layout import generate_table

TABLES = ("waybills", "wagons", "change_log")


def snapshot_tables(warehouse):
    """Return a multiset of rows per table, including each row's origin and partition name."""
    origin_schema = StructType.fromDDL(
        "_origin struct<line_id: bigint, file_id: bigint>"
    )
    select_exprs = ("* EXCEPT (_folder)", f"substring_index({FOLDER_COLUMN}, '/', -1)")
    return {
        table: Counter(
            warehouse.read_located(table, hidden=origin_schema)
            .selectExpr(*select_exprs)
            .collect()
        )
        for table in TABLES
    }


def test_tiered_compaction_bounds_folder_count_and_write_amplification():
    num_appends = 5000
    append_bytes = 300_000
    folder_sizes = {}
    rewritten_bytes = 0
    for i in range(num_appends):
        folder_sizes[f"appended {i}"] = append_bytes
        if to_compact := select_full_tier_folders(folder_sizes, 8):
            folder_sizes[f"merged {i}"] = sum(
                folder_sizes.pop(name) for name in to_compact
            )
            rewritten_bytes += folder_sizes[f"merged {i}"]
        assert (
            sum(size < compaction.FULL_BYTES for size in folder_sizes.values()) <= 4 * 8
        )
    assert (
        sum(folder_sizes.values()) == num_appends * append_bytes
        and rewritten_bytes <= 4 * num_appends * append_bytes
    )
    assert not select_full_tier_folders(dict.fromkeys("abc", compaction.FULL_BYTES), 2)


def test_compaction_preserves_rows_origins_and_partitions_and_is_crash_safe(
    spark, tmp_path, stop_before
):
    warehouse = Warehouse(spark, tmp_path)
    for i in range(3):
        id_expr = f"id + {10 * i}"
        # Every append writes to the January and null-date partitions; other months get only one.
        issued_at_expr = (
            f"make_date(2024, CASE id WHEN 1 THEN 1 WHEN 2 THEN {i + 2} END, 9)"
        )
        log_exprs = dict(
            change_version=id_expr,
            table_name="'wagons'",
            row_id=id_expr,
            operation="'I'",
        )
        waybills_df = generate_table(
            spark,
            "waybills",
            3,
            waybill_id=id_expr,
            doc_num=id_expr,
            issued_at=issued_at_expr,
        )
        log_df = generate_table(spark, "change_log", 3, **log_exprs)
        warehouse.publish(
            "documents", append={"waybills": waybills_df, "change_log": log_df}
        )
        wagons_df = generate_table(
            spark, "wagons", 3, wagon_id=id_expr, waybill_id=id_expr
        )
        origin_expr = (
            f"named_struct('{'file_id' if i else 'line_id'}', wagon_id) AS _origin"
        )
        warehouse.publish(
            "children", append={"wagons": wagons_df.selectExpr("*", origin_expr)}
        )
    snapshot_before = snapshot_tables(warehouse)
    folders_before = warehouse.folders("wagons")

    with stop_before("small folders"), pytest.raises(InterruptedError):
        compact_small_folders(warehouse, TABLES, 3)
    assert warehouse.reopen().folders("wagons") == folders_before
    compacted_counts = compact_small_folders(warehouse, [*TABLES, "absent"], 3)
    assert compacted_counts == {"waybills": 6, "wagons": 6, "change_log": 3}

    warehouse = warehouse.reopen()
    assert (
        snapshot_tables(warehouse) == snapshot_before
        and warehouse.highest_id("wagons") == 23
    )
    assert [len(list_input_files(warehouse.read(table))) for table in TABLES] == [
        5,
        5,
        1,
    ]
    assert len(set(folders_before) & set(warehouse.folders("wagons"))) == 3
    assert collect_tuples(
        partitions.read_latest_changes(warehouse), "change_version"
    ) == [(23,)]
    assert (
        count_spark_jobs(spark, lambda: compact_small_folders(warehouse, TABLES, 3))
        == 0
    )


def test_watcher_compacts_incrementally_and_still_skips_processed_files(
    spark, tmp_path
):
    rules = RuleBook([Rule(1, "card", "n", "charge_cards", "doc_num", is_key=True)])
    report_path = tmp_path / "inbox/card/daily.txt"
    report_path.parent.mkdir(parents=True)
    for i in range(3):
        report_path.write_text(f"n\r{i}\r{i + 1}")
        warehouse = Warehouse(spark, tmp_path)
        assert (
            len(import_new_files(tmp_path / "inbox", warehouse, rules, merge_at=2)) == 1
        )
    assert not import_new_files(tmp_path / "inbox", warehouse, rules, merge_at=2)
    for table in ("charge_cards", "change_log", "step_results", SEEN_FILES, DELIVERIES):
        assert len(warehouse.folders(table)) == 1
    counts = collect_tuples(warehouse.read(DELIVERIES), "delivery_no", "inserted")
    assert counts == [(1, 2), (2, 1), (3, 1)]
    assert collect_tuples(warehouse.read("charge_cards"), "doc_num") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
