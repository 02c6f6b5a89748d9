"""Tests for reading and writing report files, using synthetic data."""

import gzip
import os

import pytest

from freightdock.intake import staging
from freightdock.intake.archive import transcode
from freightdock.intake.headers import read_headers, unmapped_fields
from freightdock.intake.staging import (
    UNSTAGED_FILES,
    read_full_staging,
    read_report,
    stage,
    stage_full_records,
)
from freightdock.intake.verdicts import REFUSED_FILES, file_verdicts
from freightdock.plans.mapping import Rule, RuleBook, read_rules
from freightdock.plans.run import Run
from freightdock.runtime import new_scratch_path
from freightdock.sources import listing
from freightdock.sources.inbox import SPLIT_BYTES, Inbox, InboxReports, write_inbox
from freightdock.sources.reports import (
    ArchivedReports,
    ReportError,
    ReportFormat,
    Reports,
)
from freightdock.sources.tables import read_table
from freightdock.sources.warehouse import Warehouse
from tests.by_hand.files import derive_column_names, read_files
from tests.compare import collect_tuples
from tests.invented import make_delivery, make_dataframe, make_report_file
from tests.observed import count_spark_jobs

RULES = RuleBook(
    Rule(n, "card", name, "any", "any") for n, name in enumerate(["№ док.", "b", "B"])
)
HEADER = "№ док.\tb\tB"


def make_archived_reports(spark, *files, **report_format):
    return ArchivedReports(
        make_dataframe(spark, "report_files", *files), ReportFormat(**report_format)
    )


def restore_to_inbox(files):
    folder = new_scratch_path(files.sparkSession, "inbox")
    write_inbox(files, folder)
    return Inbox.at(files.sparkSession, folder)


def test_staging_maps_columns_by_each_file_header(spark, tmp_path):
    reports = make_archived_reports(
        spark,
        make_report_file(
            1, "card", HEADER, '1\t"Ромашка" \\\t', "2\tx", "Итого\t\t9", "\t\t9", ""
        ),
        make_report_file(
            2, "card", "B\textra\t№ док.\tb\tb", "раз\nдва\t-\t3\tИтого\tignored"
        ),
        make_report_file(3, "card", HEADER, "4\tx\ty\tone too many"),
        make_report_file(4, "card", HEADER, "5\t\t" + "я" * 255, "6\t" + "я" * 256),
        make_report_file(5, "card", "№ док.\tb ", "7\tx"),
    )
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        stage(Run(warehouse), reports, RULES)

    staged = warehouse.read("staging_card")
    assert staged.columns == ["file_id", "line_no", "№ док.", "b", "B_1"]
    assert collect_tuples(staged) == [
        (1, 2, "1", '"Ромашка" \\', ""),
        (1, 3, "2", "x", None),
        (2, 2, "3", "Итого", "раздва"),
    ]
    rejection_cols = (
        "file_id",
        "verdict",
        "first_long_line",
        "first_wide_line",
        "missing_fields",
    )
    assert collect_tuples(
        warehouse.read(REFUSED_FILES).select(*rejection_cols).distinct()
    ) == [
        (3, "long_record", 2, None, []),
        (4, "wide_cell", None, 3, []),
        (5, "missing_fields", None, None, ["b", "B"]),
    ]


def test_separators_encoding_and_line_ending_are_configurable(spark):
    file = make_delivery(
        1, "card", "а;б|в\r\n1|2;3\n|continued\nSum;5\n".encode("koi8-r")
    )
    reports = make_archived_reports(
        spark, file, separator=";|", encoding="KOI8-R", line_end="\n", footer="Sum"
    )
    assert collect_tuples(reports.headers(), "header") == [(["а", "б", "в"],)]
    assert collect_tuples(reports.records(), "line_no", "cells") == [
        (2, ["1", "2", "3"])
    ]


def test_alias_applies_only_to_its_source_when_field_is_missing(spark):
    headers = [("card", "x\tc"), ("card", "x\tb"), ("request", "x\tc")]
    files = (
        make_report_file(file_id, *header) for file_id, header in enumerate(headers)
    )
    actual = make_archived_reports(
        spark, *files, aliases={"card": {"x": "b"}}
    ).headers()
    assert collect_tuples(actual, "header") == [
        (["b", "c"],),
        (["x", "b"],),
        (["x", "c"],),
    ]


def test_decoding_preserves_session_config(spark):
    before = dict(spark.conf.getAll)
    make_archived_reports(spark, make_report_file(1, "card", HEADER)).lines().collect()
    assert spark.conf.getAll == before


def test_column_names_are_made_unique_from_left_to_right(spark):
    header = [
        "a",
        "A",
        "",
        "a_2",
        "a",
        "column1",
        "",
        "a_1",
        "Ё",
        "ё",
        "Column2",
        "a_01",
        "a",
    ]
    header_cells = read_headers(
        make_archived_reports(spark, make_report_file(1, "card", "\t".join(header))),
        RULES,
    )
    names = [
        name for _, name in collect_tuples(header_cells, "position", "column_name")
    ]
    assert names[:6] == ["a", "A_1", "Column1", "a_2", "a_3", "column1_1"]
    assert names == derive_column_names(header)


def test_megabyte_header_is_fully_named_and_matched_against_rules(spark):
    header = [*["a", ""] * 100_000, *(f"c{i}" for i in range(100_000)), "b"]
    reports = make_archived_reports(
        spark, make_delivery(1, "card", "\n\t".join(header).encode())
    )
    header_cells = read_headers(reports, RULES).filter(
        "position IN (199999, 200000, 300001)"
    )
    assert collect_tuples(header_cells, "position", "column_name", "rule_id") == [
        (199_999, "a_99999", None),
        (200_000, "Column100000", None),
        (300_001, "b", 1),
    ]
    assert unmapped_fields(reports, RULES).count() == 100_001


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 700, 50])
def test_inbox_matches_archive_for_any_split_size(spark, messy_dir, split_bytes):
    files = read_table(spark, messy_dir, "report_files")
    rules = read_rules(spark, messy_dir)
    readers = (
        ArchivedReports(files),
        InboxReports(restore_to_inbox(files), split_bytes=split_bytes),
    )
    for view in (
        Reports.lines,
        Reports.headers,
        lambda reports: file_verdicts(reports, rules),
    ):
        archive_rows, inbox_rows = (
            collect_tuples(view(reports).drop("received_at")) for reports in readers
        )
        assert inbox_rows == archive_rows


@pytest.mark.parametrize("split_bytes", [SPLIT_BYTES, 1])
def test_file_validation_is_independent_of_name_and_size(spark, tmp_path, split_bytes):
    source = "я" * 120
    text = "\ufeffb\r\nё\r\n".encode()
    names = ["r.txt", "r.gz", "r.txt._COPYING_", "_r", "k=v", "ю" * 120 + ".txt", ""]
    verdicts = {
        text: "accepted",
        gzip.compress(text, mtime=0): "missing_fields",
        b"": "empty",
    }
    cases = list(enumerate((name, content) for name in names for content in verdicts))
    files = (
        make_delivery(file_id, source, content, name)
        for file_id, (name, content) in cases
    )
    reports = InboxReports(
        restore_to_inbox(make_dataframe(spark, "report_files", *files)),
        split_bytes=split_bytes,
    )
    warehouse = Warehouse(spark, tmp_path)
    staged = stage(
        Run(warehouse), reports, RuleBook([Rule(1, source, "b", "any", "any")])
    )

    expected = [
        (file_id, source, name, verdicts[content]) for file_id, (name, content) in cases
    ]
    rejected = warehouse.read(REFUSED_FILES).select(
        "file_id", "src_table", "file_name", "verdict"
    )
    assert collect_tuples(rejected) == [
        file for file in expected if file[-1] != "accepted"
    ]
    accepted_ids = [file[0] for file in expected if file[-1] == "accepted"]
    assert collect_tuples(staged[source]) == [
        (file_id, 2, "ё") for file_id in accepted_ids
    ]


def test_full_staging_is_idempotent_and_records_invalid_files(spark, tmp_path):
    reports = make_archived_reports(
        spark,
        make_report_file(1, "any", "a\t\tA", "1\t", "Итого\t1"),
        make_report_file(2, "any", "z", "2"),
        make_report_file(3, "any", "z", "3\ttoo many"),
        make_delivery(4, "other", b""),
    )
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        stage_full_records(Run(warehouse), reports)
    assert collect_tuples(read_full_staging(warehouse, "any")) == [
        (1, 2, [("a", "1"), ("Column1", ""), ("A_1", None)]),
        (2, 2, [("z", "2")]),
    ]
    unstaged = warehouse.read(UNSTAGED_FILES).select("file_id", "verdict").distinct()
    assert collect_tuples(unstaged) == [(3, "long_record"), (4, "empty")]


def test_full_staging_has_bounded_job_count_and_preserves_other_sources(
    spark, tmp_path
):
    def make_staging_action(folder, sources, cell):
        files = (
            make_report_file(file_id, source, "a", cell)
            for file_id, source in enumerate(sources)
        )
        reports = make_archived_reports(spark, *files)
        return lambda: stage_full_records(
            Run(Warehouse(spark, tmp_path / folder)), reports
        )

    sources = ["", "A", "a", "k=v/w", "я" * 200, *(f"s{i}" for i in range(35))]
    stage_one = make_staging_action("one", ["a"] * 40, "old")
    stage_many = make_staging_action("many", sources, "old")
    assert count_spark_jobs(spark, stage_many) <= count_spark_jobs(spark, stage_one) + 1
    make_staging_action("many", ["A"], "new")()
    make_staging_action("many", ["s1"], "too\tmany")()
    warehouse = Warehouse(spark, tmp_path / "many")
    actual = warehouse.read("all_columns").selectExpr("src_table", "cells['a']")
    expected = dict.fromkeys({*sources} - {"s1"}, "old") | {"A": "new"}
    assert collect_tuples(actual) == sorted(expected.items())
    assert len(read_full_staging(warehouse, "я" * 200).inputFiles()) == 1


def make_rule_book(fields_by_source):
    fields = (
        (source, name) for source, names in fields_by_source.items() for name in names
    )
    return RuleBook(
        Rule(rule_id, *field, "any", "any") for rule_id, field in enumerate(fields)
    )


def test_staging_creates_table_per_source_with_bounded_job_count(spark, tmp_path):
    fields = {f"s{i}": [f"own {i}", "src_table"] for i in range(12)}
    files = (
        make_report_file(i, f"s{i}", f"src_table\town {i}", f"a{i}\tb{i}")
        for i in range(11)
    )
    reports = make_archived_reports(spark, *files)
    warehouse = Warehouse(spark, tmp_path)
    baseline_jobs = count_spark_jobs(
        spark, lambda: stage(Run(warehouse), reports, make_rule_book({"s1": ["own 1"]}))
    )
    assert (
        count_spark_jobs(
            spark, lambda: stage(Run(warehouse), reports, make_rule_book(fields))
        )
        <= baseline_jobs + 1
    )
    for i in (0, 1, 10, 11):
        table = warehouse.reopen().read(f"staging_s{i}")
        assert table.columns == ["file_id", "line_no", *fields[f"s{i}"]]
        assert collect_tuples(table) == [(i, 2, f"b{i}", f"a{i}")] * (i < 11)


def test_restarted_run_skips_already_staged_sources(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for cell in ("first", "second"):
        reports = make_archived_reports(spark, make_report_file(1, "card", "a", cell))
        tables = stage(
            Run(warehouse.reopen(), "nightly"), reports, make_rule_book({"card": ["a"]})
        )
        assert collect_tuples(tables["card"]) == [(1, 2, "first")]


def test_sources_with_conflicting_or_too_many_columns_are_staged_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(staging, "SHARED_COLUMNS", 3)
    fields = {
        "first": ["a"],
        "clashing": ["A"],
        "fitting": ["b", "A"],
        "wide": ["c", "d"],
    }
    lines = ("a\tA\tb\tc\td",) * 2
    reports = make_archived_reports(
        spark, *(make_report_file(1, source, *lines) for source in fields)
    )
    tables = stage(Run(Warehouse(spark, tmp_path)), reports, make_rule_book(fields))
    assert {source: collect_tuples(table) for source, table in tables.items()} == {
        source: [(1, 2, *names)] for source, names in fields.items()
    }
    assert len(list((tmp_path / "data/staging").iterdir())) == 3


def test_source_subfolders_are_listed_in_parallel(spark, tmp_path):
    for file_id in range(40):
        folder = tmp_path / "card" / f"day{file_id}" / ("a/b" if file_id == 0 else "")
        folder.mkdir(parents=True)
        (folder / f"{file_id}__r.txt").touch()
    entries = listing.list_root(spark, str(tmp_path), "utf-8")
    for _ in range(2):
        entries = listing.list_next_level(entries, str(tmp_path), "utf-8")
    assert entries.selectExpr("spark_partition_id()").distinct().count() > 4
    actual = collect_tuples(
        Inbox.at(spark, tmp_path).files, "file_id", "src_table", "file_name"
    )
    assert actual[0] == (0, "card", "day0/a/b/r.txt")
    assert actual[1:] == [
        (file_id, "card", f"day{file_id}/r.txt") for file_id in range(1, 40)
    ]


def test_legacy_encoded_file_names_are_supported(spark, tmp_path):
    for file_id, encoding in enumerate(["cp1251", "utf-8"]):
        path = (
            tmp_path
            / "in"
            / os.fsdecode(f"card/май/{file_id}__отчёт.txt".encode(encoding))
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(b"a\r\n%d" % file_id)
    inbox = Inbox.at(spark, tmp_path / "in")
    records = collect_tuples(InboxReports(inbox).records(), "file_name", "line")
    assert records == [("май/отчёт.txt", "0"), ("май/отчёт.txt", "1")]
    assert transcode(inbox, tmp_path / "out").count() == 2


def test_file_replaced_after_listing_raises_instead_of_partial_read(spark, tmp_path):
    (tmp_path / "r.txt").write_bytes(b"a\r\n1")
    reports = InboxReports(Inbox.at(spark, tmp_path))
    (tmp_path / "r.txt").write_bytes(b"a\r\n234")
    with pytest.raises(Exception, match="r.txt changed while it was being read"):
        reports.records().collect()


def test_unnumbered_files_are_ordered_by_mtime_and_hidden_files_ignored(
    spark, tmp_path
):
    folder = tmp_path / "in box" / "card"
    folder.mkdir(parents=True)
    for mtime_offset, name in enumerate(
        ["z 100%.txt", "2024_09_01.txt", "empty.txt", ".upload", "_x"]
    ):
        (folder / name).write_bytes(b"" if name == "empty.txt" else b"a\r\n")
        os.utime(folder / name, (1_700_000_000 + mtime_offset,) * 2)
    files = collect_tuples(
        Inbox.at(spark, folder.parent).files, "file_id", "src_table", "file_name"
    )
    assert [file[1:] for file in files] == [
        ("card", "z 100%.txt"),
        ("card", "2024_09_01.txt"),
        ("card", "empty.txt"),
    ]


def test_duplicate_file_id_within_source_raises(spark):
    files = [make_delivery(7, "card", b"a"), make_delivery(7, "request", b"a")]
    restore_to_inbox(make_dataframe(spark, "report_files", *files))
    files.append(make_delivery(7, "card", b"a", "again.txt"))
    with pytest.raises(ReportError, match="same number"):
        restore_to_inbox(make_dataframe(spark, "report_files", *files))


def test_report_can_be_read_without_mapping(spark, tmp_path):
    path = tmp_path / "report.txt"
    path.write_bytes("№\t\t№\r\n1\tx\r\nИтого\t\t9\r\n".encode("cp1251"))
    report = read_report(spark, path)
    assert report.columns == ["file_id", "line_no", "№", "Column1", "№_1"]
    assert collect_tuples(report.drop("file_id")) == [(2, "1", "x", None)]

    path.write_bytes(b"a\r\n1\t2\r\n")
    with pytest.raises(ReportError, match="report.txt, line 2"):
        read_report(spark, path)
    with pytest.raises(FileNotFoundError):
        read_report(spark, tmp_path / "missing.txt")


def test_transcoding_writes_one_utf8_copy_per_file(spark, messy_dir, tmp_path):
    transcode(restore_to_inbox(read_table(spark, messy_dir, "report_files")), tmp_path)
    copies = {
        int(path.name.split("__")[0]): path.read_bytes()
        for path in tmp_path.glob("*/[!.]*")
    }
    assert copies == {
        file.row["file_id"]: file.text.encode() for file in read_files(messy_dir)
    }
