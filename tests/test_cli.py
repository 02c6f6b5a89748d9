"""CLI tests using synthetic charge card reports."""

import pytest

from freightdock.cli import EXIT_BAD_INPUT, EXIT_STEP_FAILED, main
from freightdock.sources.warehouse import Warehouse
from tests.compare import collect_tuples
from tests.invented import write_tables

MAPPING_CSV = """\
rule_id,src_table,src_field,dst_table,dst_field,parent_table,is_key,is_update,version_role,\
charge_type_id
1,card,Номер,charge_cards,doc_num,,true,false,1,
2,card,Дата,charge_cards,issued_at,,false,false,2,
3,card,Состояние,charge_cards,doc_state,,false,true,,
"""


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "mapping.csv").write_text(MAPPING_CSV, encoding="utf-8")
    path_args = {
        "files": f"--inbox {tmp_path}/inbox --mapping {tmp_path}/mapping.csv",
        "tables": f"--tables {tmp_path}/tables",
    }
    return lambda command: main(command.format(here=tmp_path, **path_args).split())


def write_report(tmp_path, filename, *records, header="Номер\tДата\tСостояние"):
    path = tmp_path / "inbox" / "card" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\r\n".join([header, *records]).encode("cp1251"))


def test_import_then_watch_then_read_and_export(spark, run, tmp_path, capsys):
    write_report(
        tmp_path, "1__monday.txt", "7\t1.9.2024\tОткрыта", "8\t1.9.2024\tИспорчена"
    )
    assert run("import {files} {tables}") == 0
    assert "Добавлено 1 записей в таблицу charge_cards." in capsys.readouterr().out

    write_report(
        tmp_path, "2__tuesday.txt", "7\t2.9.2024\tОплачена", "9\t2.9.2024\tОткрыта"
    )
    assert run("watch {files} {tables} --source card") == 0
    assert run("compact charge_cards {tables}") == 0
    assert run("table charge_cards {tables} --out {here}/copy") == 0
    cards_df = spark.read.parquet(f"{tmp_path}/copy")
    assert collect_tuples(cards_df, "doc_num", "doc_state") == [
        (7, "Оплачена"),
        (9, "Открыта"),
    ]
    assert run("export charge_cards {tables} --outbox {here}/outbox") == 0
    assert "2 rows exported" in capsys.readouterr().out


def test_previews_mapping_edit_and_reloads_corrected_row(spark, run, tmp_path, capsys):
    rows = [(1, "7", "1.9.2024", "Открыта"), (2, "8", "31.9.2024", "Открыта")]
    staged_df = spark.createDataFrame(rows, ["line_id", "Номер", "Дата", "Состояние"])
    staged_df.write.parquet(f"{tmp_path}/staged")
    (tmp_path / "edited.csv").write_text(
        MAPPING_CSV.replace("issued_at", "none"), encoding="utf-8"
    )
    common_args = "--source card --mapping {here}/mapping.csv {tables}"
    preview_cmd = (
        "preview --staged {here}/staged --edited {here}/edited.csv --out {here}/effects"
    )
    assert run(f"{preview_cmd} {common_args}") == 0
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/effects")) == [
        (8, 0, 1, 0, 0, 0, 0)
    ]

    columns = ["correction_id", "line_id", "column_name", "new_value"]
    spark.createDataFrame([(1, 2, "Дата", "30.9.2024")], columns).write.parquet(
        f"{tmp_path}/fixes"
    )
    assert run("reload --corrections {here}/fixes " + common_args) == EXIT_BAD_INPUT
    assert run("load --staged {here}/staged " + common_args) == 0
    assert "1 set aside in quarantine_card" in capsys.readouterr().out
    assert run("reload --corrections {here}/fixes " + common_args) == 0
    summary = capsys.readouterr().out
    assert "Добавлено 1 записей" in summary and "set aside" not in summary


def test_reports_failed_step_and_rejected_file(run, tmp_path, capsys):
    write_report(tmp_path, "bad date.txt", "7\t31.9.2024\tОткрыта")
    write_report(tmp_path, "ragged.txt", "7\t1.9.2024\tОткрыта\t")
    assert run("import {files} {tables} --on-error fail") == EXIT_STEP_FAILED
    summary = capsys.readouterr().out
    assert "bad cells in Дата" in summary and "1 set aside in refused_files" in summary
    assert run("check {files}") == 0
    assert "ragged.txt" in capsys.readouterr().out


def test_aliases_allow_importing_file_with_renamed_header(spark, run, tmp_path, capsys):
    write_report(
        tmp_path, "renamed.txt", "7\t1.9.2024\tОткрыта", header="№\tДата\tСостояние"
    )
    columns = ["src_table", "header_name", "src_field"]
    spark.createDataFrame([("card", "№", "Номер")], columns).write.parquet(
        f"{tmp_path}/aliases"
    )
    assert run("import {files} {tables} --aliases {here}/aliases") == 0
    assert "Добавлено 1 записей в таблицу charge_cards." in capsys.readouterr().out


def test_repair_runs_on_preexisting_tables(spark, run, tmp_path):
    charges = [
        dict(charge_id=n, statement_id=1, charge_type_id=1, amount=5.0) for n in (1, 2)
    ]
    tables_dir = write_tables(tmp_path / "tables", statement_charges=charges)
    assert run("repair compact-charges {tables}") == 0
    assert collect_tuples(Warehouse(spark, tables_dir).read("statement_charges")) == [
        (1, 1, 1, 5.0)
    ]


def test_compact_converts_unpartitioned_table_to_warehouse_layout(spark, tmp_path):
    cards_df = spark.range(1, 3).selectExpr(
        "id AS card_id", "make_date(2024, id, 1) AS issued_at"
    )
    cards_df.write.parquet(f"{tmp_path}/charge_cards.parquet")
    assert not main(["compact", "charge_cards", "--tables", str(tmp_path)])
    warehouse = Warehouse(spark, tmp_path)
    assert [name[-7:] for name in warehouse.folders("charge_cards")] == [
        "2024-01",
        "2024-02",
    ]
    assert collect_tuples(warehouse.read("charge_cards")) == collect_tuples(cards_df)


def test_rejects_reuse_of_closed_run_name(run, tmp_path, capsys):
    write_report(tmp_path, "1__monday.txt", "7\t1.9.2024\tОткрыта")
    exit_codes = [
        run("import {files} {tables} --source card --run-name night") for _ in range(2)
    ]
    assert (
        exit_codes == [0, EXIT_BAD_INPUT]
        and "already closed" in capsys.readouterr().err
    )


def test_missing_inbox_fails_before_any_write(run, tmp_path):
    assert run("import {files} {tables}") == EXIT_BAD_INPUT
    assert not (tmp_path / "tables").exists()


def test_named_queries_are_listed_and_run(run, sample_dir, capsys):
    assert run("list") == 0
    assert "route_volumes" in capsys.readouterr().out
    assert run(f"query last_changes --data {sample_dir} --rows 1") == 0
    assert "change_version" in capsys.readouterr().out
