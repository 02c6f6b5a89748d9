"""Test how much data a large delivery broadcasts through the driver. All data is synthetic."""

from freightdock.plans.mapping import Rule, RuleBook
from freightdock.sources.warehouse import Warehouse
from freightdock.streaming.watch import DELIVERIES, import_new_files
from tests.compare import collect_tuples
from tests.observed import measure_broadcasts


def test_large_delivery_and_target_table_are_not_broadcast(
    spark, tmp_path, monkeypatch
):
    key_rule = Rule(1, "card", "n", "charge_cards", "doc_num", is_key=True)
    update_rule = Rule(2, "card", "total", "charge_cards", "total", is_update=True)
    warehouse = Warehouse(spark, tmp_path / "tables")
    report_path = tmp_path / "inbox/card/daily.txt"
    report_path.parent.mkdir(parents=True)
    original_write = Warehouse.write
    broadcast_row_counts = []

    def write_and_record_broadcasts(self, table, df, *args, **kwargs):
        result = original_write(self, table, df, *args, **kwargs)
        if table in ("charge_cards", "matched_charge_cards", DELIVERIES):
            broadcast_row_counts.extend(
                measure_broadcasts(df.selectExpr("max(hash(*))"))
            )
        return result

    monkeypatch.setattr(Warehouse, "write", write_and_record_broadcasts)
    for start in (0, 1000):
        lines = (f"{n}\t{start}" for n in range(start, start + 60_000))
        report_path.write_bytes("\r".join(["n\ttotal", *lines]).encode())
        import_new_files(
            tmp_path / "inbox", warehouse, RuleBook([key_rule, update_rule]), ["card"]
        )

    counts = collect_tuples(
        warehouse.read(DELIVERIES), "delivery_no", "inserted", "updated", "changed"
    )
    assert counts == [(1, 60_000, 60_000, 0), (2, 1000, 60_000, 59_000)]
    assert max(broadcast_row_counts, default=0) < 100
