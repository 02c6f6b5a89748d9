from datetime import datetime

import pytest

from freightdock.changes.export import export_changes
from freightdock.maintenance import repairs
from freightdock.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.invented import make_dataframe

TABLES = ("waybills", "wagons", "statement_charges")


def collect_rows_by_id(warehouse):
    return {
        (table, row[0]): row
        for table in TABLES
        for row in collect_tuples(warehouse.read(table))
    }


def find_orphan_wagons(warehouse):
    return collect_tuples(
        warehouse.read("wagons").join(warehouse.read("waybills"), "waybill_id", "anti")
    )


@pytest.mark.parametrize(
    "repair",
    [
        repairs.purge_voided_waybills,
        repairs.merge_duplicate_waybills,
        repairs.compact_charges,
    ],
)
def test_repair_logs_changes_and_is_idempotent(spark, messy_dir, repair):
    warehouse = Warehouse.trial(spark, messy_dir, *TABLES)
    before = collect_rows_by_id(warehouse)
    orphans_before = find_orphan_wagons(warehouse)
    repair(warehouse)
    after = collect_rows_by_id(warehouse)
    changes = [
        (*key, "U" if key in after else "D")
        for key in before
        if before[key] != after.get(key)
    ]
    assert changes and after.keys() <= before.keys()
    assert find_orphan_wagons(warehouse) == orphans_before

    repair(warehouse)
    assert collect_rows_by_id(warehouse) == after
    logged_changes = collect_tuples(
        warehouse.read("change_log"), "table_name", "row_id", "operation"
    )
    assert logged_changes == sorted(changes)


def test_merge_reassigns_wagons_to_first_stored_waybill(spark, tmp_path):
    doc_nums = {1: "A", 2: "A ", 3: " ", 4: " "}
    waybills = [
        dict(waybill_id=row_id, doc_num=doc_num, dep_station=7)
        for row_id, doc_num in doc_nums.items()
    ]
    wagons = [
        (1, 2, 50),
        (2, 1, 50),
        (3, 2, None),
        (4, 2, None),
        (5, 9, 50),
        (6, 9, 50),
    ]
    wagons = [
        dict(zip(("wagon_id", "waybill_id", "wagon_num"), wagon)) for wagon in wagons
    ]
    warehouse = Warehouse(spark, tmp_path)
    tables = {
        "waybills": make_dataframe(spark, "waybills", *waybills),
        "wagons": make_dataframe(spark, "wagons", *wagons),
    }
    warehouse.publish("start", replace=tables)

    repairs.merge_duplicate_waybills(warehouse)
    assert collect_tuples(warehouse.read(repairs.MERGED_IDS)) == [(2, 1)]
    assert collect_tuples(warehouse.read("waybills"), "waybill_id") == [
        (1,),
        (3,),
        (4,),
    ]
    remaining_wagons = collect_tuples(
        warehouse.read("wagons"), "wagon_id", "waybill_id"
    )
    assert remaining_wagons == [(1, 1), (3, 1), (4, 1), (5, 9), (6, 9)]


def test_incremental_export_resumes_after_last_exported_change(spark, tmp_path):
    waybills = make_dataframe(
        spark,
        "waybills",
        dict(waybill_id=1, doc_num="A"),
        dict(waybill_id=2, doc_num="B"),
    )
    history = [(1, "I", 1), (1, "U", 2), (2, "I", 3), (3, "I", 4), (2, "D", 5)]
    change_log = [
        dict(
            table_name="waybills",
            row_id=row_id,
            operation=operation,
            change_version=day,
        )
        | {"changed_at": datetime(2024, 8, day)}
        for row_id, operation, day in history
    ]

    def run_export(changes, since=None):
        outbox = Warehouse(spark, tmp_path)
        exported = export_changes(
            make_dataframe(spark, "change_log", *changes),
            waybills,
            "waybills",
            outbox,
            since,
        )
        assert set(waybills.columns) <= set(exported.columns)
        return collect_tuples(exported, "waybill_id", "operation", "doc_num")

    assert run_export(change_log[:3], since=datetime(2024, 8, 2)) == [
        (1, "U", "A"),
        (2, "I", "B"),
    ]
    assert run_export(change_log[:3]) == []
    assert run_export(change_log) == [(2, "D", None), (3, "D", None)]
