"""Tests that streaming jobs produce the same tables regardless of batch boundaries or crashes."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from freightdock.catalog import sql_definitions
from freightdock.intake.verdicts import REFUSED_FILES
from freightdock.plans.mapping import Rule, RuleBook, read_rules
from freightdock.schemas import STORED_TABLES, TABLES
from freightdock.sources.inbox import Inbox, write_inbox
from freightdock.sources.tables import read_table
from freightdock.sources.warehouse import Warehouse
from freightdock.streaming import monitors
from freightdock.streaming.imports import start_imports
from freightdock.streaming.replay import split_arrivals_by_hash, split_arrivals_by_range
from freightdock.streaming.watch import DELIVERIES, import_new_files
from tests.by_hand import files, loads
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.invented import make_delivery, make_dataframe, make_report_file


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends any rows to the landing folder and streams all pending input."""

    def run_stream(start_query, warehouse, table, df=None):
        if df is not None:
            df.write.parquet(str(tmp_path / "landing"), mode="append")
        stream = spark.readStream.schema(TABLES[table]).parquet(
            str(tmp_path / "landing")
        )
        start_query(stream, warehouse.reopen()).awaitTermination()

    return run_stream


def uses_rocksdb_state_store(warehouse):
    (offset_log,) = Path(warehouse.folder.removeprefix("file:")).glob(
        "streams/*/offsets/0"
    )
    return "RocksDBStateStoreProvider" in offset_log.read_text()


def test_import_is_exactly_once_after_mid_batch_crash(
    spark, messy_dir, feed, stop_before
):
    warehouse = Warehouse.trial(spark, messy_dir, "charge_cards")
    start_query = partial(
        start_imports, rules=read_rules(spark, messy_dir), sources=["card"]
    )
    first_batch, second_batch = split_arrivals_by_range(
        read_table(spark, messy_dir, "report_files"), "file_id", 2
    )
    with stop_before("step 2"), pytest.raises(StreamingQueryException):
        feed(start_query, warehouse, "report_files", first_batch)
    ids_before = set(
        collect_tuples(warehouse.reopen().read("charge_cards"), "card_id", "doc_num")
    )
    feed(start_query, warehouse, "report_files", second_batch)

    warehouse = warehouse.reopen()
    cards = warehouse.read("charge_cards")
    reference_rows = loads.backfill_cards_and_requests(messy_dir)
    expected = [row for row in reference_rows if row["src_table"] == "card"]
    assert_same_rows(cards.drop("card_id"), expected)
    assert ids_before <= set(collect_tuples(cards, "card_id", "doc_num"))
    assert collect_tuples(warehouse.read(REFUSED_FILES), "file_id", "verdict") == [
        (file.row["file_id"], file.verdict)
        for file in files.read_files(messy_dir)
        if file.row["src_table"] == "card" and file.verdict != "accepted"
    ]


def test_intake_counts_replayed_batch_once(spark, messy_dir, feed, stop_after):
    warehouse = Warehouse.trial(spark, messy_dir)
    start_query = partial(monitors.start_intake, rules=read_rules(spark, messy_dir))
    first_batch, second_batch = split_arrivals_by_hash(
        read_table(spark, messy_dir, "report_files"), "file_id", 2
    )
    with stop_after("batch 0"), pytest.raises(StreamingQueryException):
        feed(start_query, warehouse, "report_files", first_batch)
    feed(start_query, warehouse, "report_files", second_batch)

    warehouse = warehouse.reopen()
    assert_same_rows(
        warehouse.read(monitors.DAILY_INTAKE), files.stream_file_intake(messy_dir)
    )
    rejected = [
        file for file in files.read_files(messy_dir) if file.verdict != "accepted"
    ]
    assert collect_tuples(warehouse.read(REFUSED_FILES), "file_id", "verdict") == [
        (file.row["file_id"], file.verdict) for file in rejected
    ]


def test_waybill_states_handle_batch_replay_and_out_of_order_versions(
    spark, messy_dir, feed, stop_after
):
    warehouse = Warehouse.trial(spark, messy_dir)
    older_batch, newer_batch = split_arrivals_by_range(
        read_table(spark, messy_dir, "staged_waybills"), "line_id", 2
    )
    with stop_after("batch 0"), pytest.raises(StreamingQueryException):
        feed(monitors.start_waybill_states, warehouse, "staged_waybills", newer_batch)
    feed(monitors.start_waybill_states, warehouse, "staged_waybills", older_batch)
    _, expected = run_sql(sql_definitions()["stream_waybill_states"], messy_dir)
    assert_same_rows(warehouse.reopen().read(monitors.WAYBILL_STATES), expected)
    assert uses_rocksdb_state_store(warehouse)


def test_batch_rewrites_only_affected_month_partitions(spark, messy_dir, feed):
    warehouse = Warehouse.trial(spark, messy_dir)
    table = monitors.WAYBILL_STATES
    staged = read_table(spark, messy_dir, "staged_waybills")
    single_doc_rows = staged.filter("doc_num = 'Э7'")
    feed(
        monitors.start_waybill_states,
        warehouse,
        "staged_waybills",
        staged.subtract(single_doc_rows),
    )
    partitions_before = set(warehouse.reopen().folders(table))
    feed(monitors.start_waybill_states, warehouse, "staged_waybills", single_doc_rows)

    warehouse = warehouse.reopen()
    assert (
        0
        < len(partitions_before - set(warehouse.folders(table)))
        <= 2
        < len(partitions_before)
    )
    _, expected = run_sql(sql_definitions()["stream_waybill_states"], messy_dir)
    assert_same_rows(warehouse.read(table), expected)


@pytest.mark.parametrize("stop", ["stop_before", "stop_after"])
def test_changes_redelivered_after_crash_are_deduplicated(
    spark, messy_dir, feed, request, stop
):
    warehouse = Warehouse.trial(spark, messy_dir)
    change_log = read_table(spark, messy_dir, "change_log")
    with request.getfixturevalue(stop)("batch 0"), pytest.raises(
        StreamingQueryException
    ):
        feed(
            monitors.start_change_counts,
            warehouse,
            "change_log",
            change_log.filter("row_id > 20"),
        )
    feed(monitors.start_change_counts, warehouse, "change_log", change_log)
    warehouse = warehouse.reopen()
    _, expected = run_sql(sql_definitions()["stream_change_counts"], messy_dir)
    assert_same_rows(warehouse.read(monitors.CHANGE_COUNTS), expected)
    assert uses_rocksdb_state_store(warehouse)


def test_stream_with_trigger_interval_keeps_ingesting_files(spark, messy_dir, tmp_path):
    warehouse = Warehouse.trial(spark, messy_dir)
    rules = read_rules(spark, messy_dir)
    stream = spark.readStream.schema(TABLES["report_files"]).parquet(str(tmp_path))
    query = monitors.start_intake(stream, warehouse, rules, interval="1 second")
    try:
        for file_id in (1, 2):
            file = make_dataframe(
                spark, "report_files", make_delivery(file_id, "card", b"x")
            )
            file.write.parquet(str(tmp_path), mode="append")
            # The first call may return after a trigger that listed the folder before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert warehouse.read(REFUSED_FILES).count() == file_id
    finally:
        query.stop()


def test_watcher_imports_each_file_once_and_records_empty_files(
    spark, tmp_path, stop_before
):
    rules = RuleBook([Rule(1, "card", "Номер", "charge_cards", "doc_num", is_key=True)])

    def write_and_import(*new_files):
        write_inbox(
            make_dataframe(spark, "report_files", *new_files), tmp_path / "inbox"
        )
        warehouse = Warehouse(spark, tmp_path / "tables")
        runs = import_new_files(tmp_path / "inbox", warehouse, rules, ["card"])
        return [run.results[0].row_count for run in runs]

    assert write_and_import(make_delivery(1, "card", b"")) == [0]
    with stop_before("step 1"), pytest.raises(InterruptedError):
        write_and_import(
            make_report_file(2, "card", "Номер", "7", "8"),
            make_delivery(3, "card", b"", "a._COPYING_"),
        )
    assert write_and_import(make_report_file(4, "card", "Номер", "8", "9")) == [2, 1]
    assert write_and_import() == []
    rejected = Warehouse(spark, tmp_path / "tables").read(REFUSED_FILES)
    assert collect_tuples(rejected, "file_id", "verdict") == [
        (1, "empty"),
        (3, "empty"),
    ]


def test_reports_reusing_file_name_are_imported_once_regardless_of_timing(
    spark, tmp_path, stop_after, monkeypatch
):
    rules = RuleBook([Rule(1, "card", "n", "charge_cards", "doc_num", is_key=True)])
    report_path = tmp_path / "inbox/card/daily.txt"
    list_inbox = Inbox.at
    report_path.parent.mkdir(parents=True)

    def write_and_import(content=None):
        if content:
            report_path.write_bytes(content)
        return import_new_files(
            tmp_path / "inbox", Warehouse(spark, tmp_path), rules, ["card"]
        )

    def list_then_overwrite(*args):
        inbox = list_inbox(*args)
        report_path.write_bytes(b"n\r2\r3\r4")
        return inbox

    with stop_after(""), pytest.raises(InterruptedError):
        write_and_import(b"n\r1")
    with monkeypatch.context() as patch:
        patch.setattr(Inbox, "at", list_then_overwrite)
        assert len(write_and_import(b"n\r2")) == 1
    assert [
        len(write_and_import()),
        len(write_and_import(report_path.read_bytes())),
        len(write_and_import()),
    ] == [1, 1, 0]
    warehouse = Warehouse(spark, tmp_path)
    counts = collect_tuples(warehouse.read(DELIVERIES), "delivery_no", "inserted")
    assert (
        counts == [(1, 1), (2, 3), (3, 0)]
        and warehouse.read("charge_cards").count() == 4
    )


def test_recorded_delivery_counts_match_sequential_import(spark, messy_dir, tmp_path):
    warehouse = Warehouse.trial(spark, messy_dir, *STORED_TABLES)
    rules = read_rules(spark, messy_dir)
    for batch in split_arrivals_by_range(
        read_table(spark, messy_dir, "report_files"), "file_id", 2
    ):
        write_inbox(batch, tmp_path)
        import_new_files(tmp_path, warehouse, rules)
    expected = list(
        loads.import_deliveries_sequentially(messy_dir, files.read_files(messy_dir))
    )
    count_cols = ("inserted", "updated", "changed", "children")
    assert all(any(row[name] for row in expected) for name in count_cols)
    assert_same_rows(
        warehouse.read(DELIVERIES).select("file_id", "verdict", *count_cols), expected
    )
