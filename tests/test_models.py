"""Model evaluation on held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from freightdock.models.charges import detect_charge_outliers
from freightdock.models.headers import find_rejected_files, suggest_rules
from freightdock.models.names import propose_codes
from freightdock.models.queries import TRAINING_CUTOFF, recoverable_files
from freightdock.models.shipments import expected_tariffs, late_arrival_risks
from freightdock.plans.mapping import read_rules
from freightdock.sources.reports import ArchivedReports
from freightdock.sources.tables import read_table
from tests.by_hand.files import accepted_files, read_files
from tests.compare import assert_same_rows, collect_rows, collect_tuples
from tests.invented import make_delivery, make_dataframe, read_rows


@pytest.fixture(scope="module")
def large_dir(test_data):
    return str(test_data / "sf0.1")


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_tariff_model_outperforms_median_baseline(spark, test_data, size):
    folder = str(test_data / size)
    median = statistics.median(
        row["dep_tariff"]
        for row in read_rows(folder, "waybills")
        if row["dep_tariff"] and row["issued_at"] and row["issued_at"] < TRAINING_CUTOFF
    )
    predictions_df = expected_tariffs(
        read_table(spark, folder, "waybills"), TRAINING_CUTOFF
    )
    pairs = collect_tuples(
        predictions_df.filter("dep_tariff > 0"), "dep_tariff", "expected_tariff"
    )
    total_log_error = sum(
        abs(math.log(actual / predicted)) for actual, predicted in pairs
    )
    assert total_log_error < 0.3 * sum(
        abs(math.log(actual / median)) for actual, _ in pairs
    )


@pytest.mark.parametrize("size, least_area", [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_late_arrival_model_meets_minimum_auc(spark, test_data, size, least_area):
    waybills_df = read_table(spark, str(test_data / size), "waybills")
    risks = collect_tuples(
        late_arrival_risks(waybills_df, TRAINING_CUTOFF), "late_risk", "was_late"
    )
    late_risks, on_time_risks = (
        [risk for risk, was_late in risks if was_late is label]
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(on_time_risks, risk) + bisect_right(on_time_risks, risk)
            for risk in late_risks
        )
        / 2
    )
    assert u_statistic / (len(late_risks) * len(on_time_risks)) >= least_area
    assert 0 <= risks[0][0] and risks[-1][0] <= 1


@pytest.mark.parametrize(
    "model, time, outcome, prediction",
    [
        (expected_tariffs, "issued_at", "dep_tariff", "expected_tariff"),
        (late_arrival_risks, "accepted_at", "arrived_at", "late_risk"),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, sample_dir, model, time, outcome, prediction
):
    waybills_df = read_table(spark, sample_dir, "waybills")
    masked_df = waybills_df.withColumn(
        outcome, F.expr(f"if({time} < '{TRAINING_CUTOFF}', {outcome}, NULL)")
    )
    expected = collect_rows(model(waybills_df, TRAINING_CUTOFF))
    assert_same_rows(
        model(masked_df, TRAINING_CUTOFF).select("waybill_id", prediction), expected
    )


@pytest.mark.parametrize(
    "tariffs, expected", [([], None), ([5.0, math.nan, math.inf, -1.0], 5.0)]
)
def test_models_handle_extreme_values_and_minimal_training_data(
    spark, tariffs, expected
):
    march = datetime(2024, 3, 1)
    august = datetime(2024, 8, 1)
    timestamp_cols = ("issued_at", "accepted_at", "due_at", "arrived_at")
    extreme_values = dict(
        dep_station=-(2**31), dest_station=2**31 - 1, weight_kg=-5, wagon_count=0
    )
    rows = [
        dict.fromkeys(timestamp_cols, march) | {"dep_tariff": tariff}
        for tariff in tariffs
    ]
    rows += [
        dict.fromkeys(timestamp_cols, august),
        dict.fromkeys(timestamp_cols, august) | extreme_values | {"due_at": march},
    ]
    waybills_df = make_dataframe(
        spark, "waybills", *(dict(row, waybill_id=n) for n, row in enumerate(rows))
    )
    predicted = collect_tuples(
        expected_tariffs(waybills_df, TRAINING_CUTOFF), "expected_tariff"
    )
    assert [tariff for (tariff,) in predicted] == pytest.approx([expected] * 2)
    risks = collect_tuples(
        late_arrival_risks(waybills_df, TRAINING_CUTOFF), "late_risk"
    )
    assert len(risks) == 2 and all(0 <= risk <= 1 for (risk,) in risks)


def test_injected_charge_outliers_rank_highest(spark, large_dir):
    charges = [
        row for row in read_rows(large_dir, "statement_charges") if row["amount"]
    ]
    typical_charges = [row for row in charges if 1000 < row["amount"] < 20_000]
    injected_outliers = random.Random(5).sample(typical_charges, 101)
    for row in injected_outliers:
        row["amount"] *= 100
    injected_outliers.pop()["amount"] = math.inf
    statements_df = read_table(spark, large_dir, "statements")
    outliers = collect_rows(
        detect_charge_outliers(
            statements_df, make_dataframe(spark, "statement_charges", *charges)
        )
    )

    top_ranked_ids = {row["charge_id"] for row in outliers if row["rank"] <= 160}
    assert sum(row["charge_id"] in top_ranked_ids for row in injected_outliers) >= 95
    assert len(outliers) < 0.03 * len(charges)
    assert sorted(row["rank"] for row in outliers) == list(range(1, len(outliers) + 1))
    findings = [row["finding"] for row in outliers]
    assert findings.count("negative") == sum(row["amount"] < 0 for row in charges)
    assert [row["rank"] for row in outliers if row["finding"] == "not_a_number"] == [1]


def test_masked_codes_are_recovered_by_name_matching(spark, sample_dir):
    waybills = read_rows(sample_dir, "waybills")
    labelled_rows = [
        row for row in waybills if row["consignor"] and row["consignor_code"]
    ]
    masked_codes = {
        row["waybill_id"]: row.pop("consignor_code")
        for row in random.Random(2).sample(labelled_rows, 200)
    }
    proposals_df = propose_codes(
        make_dataframe(spark, "waybills", *waybills),
        read_table(spark, sample_dir, "wagons"),
    )
    proposed_codes = dict(
        collect_tuples(
            proposals_df.filter("role = 'consignor'"), "waybill_id", "proposed_code"
        )
    )
    assert (
        sum(
            proposed_codes[waybill_id] == code
            for waybill_id, code in masked_codes.items()
        )
        >= 190
    )
    assert all(
        proposed_codes[waybill_id] in (code, None)
        for waybill_id, code in masked_codes.items()
    )


def test_strictest_name_match_takes_precedence(spark):
    known_orgs = [
        (1, 'ООО "Берёзка-Транс"'),
        (2, 'АО "Берёзка-Транс"'),
        (2, 'АО "Берёзка-Транс"'),
    ]
    expected = {
        ' ООО  "Берёзка-Транс"': (1, "same_spelling"),
        "«БЕРЕЗКА ТРАНС» OOO": (1, "same_words"),
        'ООО "Берёзка-Транс", участок № 2': (1, "other_branch"),
        "Берёзкатранс": (2, "same_core"),
        "Берзка-Транс": (2, "one_typo"),
        'ООО "Осинка-Транс"': (None, None),
    }
    rows = [
        dict(consignee_code=code, consignee=name, consignor=" ")
        for code, name in known_orgs
    ]
    rows += [dict(consignor=name) for name in expected]
    waybills_df = make_dataframe(
        spark, "waybills", *(dict(row, waybill_id=n) for n, row in enumerate(rows))
    )
    proposals = collect_rows(
        propose_codes(waybills_df, make_dataframe(spark, "wagons"))
    )
    assert {
        row["org_name"]: (row["proposed_code"], row["method"]) for row in proposals
    } == expected


def test_unrelated_names_are_unmatched_and_fuzzier_matches_have_lower_confidence(spark):
    known_names = [
        "ООО, Ромашка",
        'ООО "Хлеб, соль"',
        'АО "Завод № 1"',
        'АО "Дон"',
        'АО "Севертранс"',
    ]
    unrelated_names = ["ООО, Василёк", 'ООО "Хлеб, молоко"', 'АО "Завод № 7"', "ООО"]
    similar_names = [
        'АО "Дон"',
        "Дон АО",
        "Дон",
        'АО "Дон", филиал',
        "Севертрнс",
        "Дом",
    ]
    rows = [
        dict(consignee_code=code, consignee=name)
        for code, name in enumerate(known_names)
    ]
    rows += [dict(consignor=name) for name in unrelated_names + similar_names]
    waybills_df = make_dataframe(
        spark, "waybills", *(dict(row, waybill_id=n) for n, row in enumerate(rows))
    )
    proposals_df = propose_codes(waybills_df, make_dataframe(spark, "wagons"))
    confidence_by_name = dict(collect_tuples(proposals_df, "org_name", "confidence"))
    assert [confidence_by_name[name] for name in unrelated_names] == [None] * 4
    scores = [confidence_by_name[name] for name in similar_names]
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1 > 0.5 > scores[-1]
    )


def test_renamed_headers_are_matched_by_column_values(spark, sample_dir):
    renames = {
        "waybill": {
            "№ вагона": "q",
            "Состояние накладной": "w",
            "Дата создания документа": "x",
        },
        "card": {"Сумма": "y", "Код станции": "z"},
    }
    files = []
    for file_id, file in enumerate(accepted_files(sample_dir)):
        source = file.row["src_table"]
        header_map = renames.get(source, {}) if file_id % 5 == 0 else {}
        header = "\t".join(header_map.get(name, name) for name in file.header)
        files.append(
            make_delivery(
                file_id,
                source,
                "\r".join([header, *file.lines[1:]]).encode("utf-8-sig"),
            )
        )
    mislabelled_file = next(file for file in files if file["src_table"] == "request")
    files.append(dict(mislabelled_file, file_id=-1, src_table="card"))

    reports = ArchivedReports(make_dataframe(spark, "report_files", *files))
    rules = read_rules(spark, sample_dir)
    proposals_df = suggest_rules(reports, find_rejected_files(reports, rules), rules)
    assert collect_tuples(
        proposals_df, "src_table", "src_field", "header_name"
    ) == sorted(
        (source, *rename)
        for source, header_map in renames.items()
        for rename in header_map.items()
    )


def test_files_are_recoverable_with_renamed_headers_but_not_missing_columns(
    spark, sample_dir
):
    files = read_files(sample_dir)
    known_headers = {
        name for file in files if file.verdict == "accepted" for name in file.header
    }
    expected = [
        (file.row["file_id"], len(file.records))
        for file in files
        if file.lines and 0 < len(file.missing) == len(set(file.header) - known_headers)
        if all(len(cells) <= len(file.header) for cells in file.records.values())
    ]
    recoverable_df = recoverable_files(spark, sample_dir)
    assert (
        expected
        and collect_tuples(recoverable_df, "file_id", "record_count") == expected
    )
