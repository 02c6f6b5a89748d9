"""Shuffle volume when rolling back a report for a waybill with many versions. All data is synthetic."""

from freightdock.changes import edits
from freightdock.plans import undo
from freightdock.plans.load import load_staged
from freightdock.plans.presets import staged_waybill_spec
from freightdock.plans.run import Run
from freightdock.plans.spec import BATCH_BY_BATCH
from freightdock.runtime import materialise, sql_settings
from freightdock.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.invented import make_dataframe
from tests.observed import measure_shuffles


def test_rollback_aggregates_waybill_lines_before_shuffle(spark, tmp_path, monkeypatch):
    waybill = dict(
        doc_num="А", dep_station="1", issued_at="1.9.2024", doc_state="В пути"
    )
    lines = [
        dict(waybill, line_id=n, batch_id=n // 1000, wagon_num="1") for n in range(3000)
    ]
    lines.append(
        dict(waybill, line_id=3000, batch_id=3, wagon_num="2", doc_state="Выдана")
    )
    staged_df = make_dataframe(spark, "staged_waybills", *lines).coalesce(1)
    warehouse = Warehouse(spark, tmp_path)
    spec = staged_waybill_spec(BATCH_BY_BATCH)
    shuffle_counts = []
    load_staged(Run(warehouse, keep_going=False), staged_df, spec)

    def materialise_spy(df):
        shuffle_counts.extend(measure_shuffles(df.select("*")))
        return materialise(df)

    for module in (undo, edits):
        monkeypatch.setattr(module, "materialise", materialise_spy)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        undo.withdraw_reports(
            warehouse, staged_df, staged_df.filter("batch_id = 3"), spec
        )

    assert collect_tuples(warehouse.read("waybills"), "doc_state") == [("В пути",)]
    assert collect_tuples(warehouse.read("wagons"), "wagon_num") == [(1,)]
    assert max(shuffle_counts) < 100
