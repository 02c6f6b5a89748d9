import math
from collections import Counter

from freightdock.analytics import queries as analytics
from freightdock.audits.queries import linked_waybill_groups
from tests.by_hand.cells import typed
from tests.by_hand.groups import find_components_by_shared_tags
from tests.by_hand.loader import group_rows, extract_key, trim_trailing_spaces
from tests.compare import assert_same_rows, collect_rows, collect_tuples
from tests.invented import read_rows

KEY = ("doc_num", "dep_station")


def read_typed_staged_waybills(data_dir):
    int_columns = ("dep_station", "wagon_num", "consignor_code", "owner_code")
    return [
        row
        | {"doc_num": trim_trailing_spaces(typed(row["doc_num"], "string"))}
        | {column: typed(row[column], "int") for column in int_columns}
        for row in read_rows(data_dir, "staged_waybills")
    ]


def test_linked_waybill_groups(spark, data_dir):
    groups = find_components_by_shared_tags(
        (row["waybill_id"], tag)
        for row in read_rows(data_dir, "waybills")
        for tag in (row["source_id"], extract_key(row, KEY))
    )
    group_sizes = Counter(groups.values())
    expected = sorted(
        (waybill_id, group, group_sizes[group]) for waybill_id, group in groups.items()
    )
    assert collect_tuples(linked_waybill_groups(spark, data_dir)) == expected


def test_payer_groups(spark, data_dir):
    org_account_pairs = {
        (row[code_col], row[account_col])
        for row in read_rows(data_dir, "waybills")
        for code_col, account_col in (
            ("consignor_code", "dep_account"),
            ("consignee_code", "dest_account"),
        )
        if row[code_col] is not None
    }
    groups = find_components_by_shared_tags(org_account_pairs)
    group_sizes = Counter(groups.values())
    account_counts = Counter(
        {
            account: groups[code] for code, account in org_account_pairs if account
        }.values()
    )
    expected = [
        dict(
            org_code=code,
            group_code=group,
            org_count=group_sizes[group],
            account_count=account_counts[group],
        )
        for code, group in groups.items()
    ]
    assert_same_rows(analytics.payer_groups(spark, data_dir), expected)


def test_backlog_estimates_are_within_five_percent(spark, data_dir):
    rows = read_typed_staged_waybills(data_dir)
    rows_by_period = group_rows(rows, lambda row: f"{row['staged_at']:%Y-%m}") | {
        "all": rows
    }
    results = collect_tuples(analytics.approx_backlog_size(spark, data_dir))
    assert [period for period, *_ in results] == sorted(rows_by_period)
    for period, row_count, *estimates in results:
        assert row_count == len(rows_by_period[period])
        for estimate, columns in zip(estimates, (KEY, ["wagon_num"])):
            exact_count = len(
                {extract_key(row, columns) for row in rows_by_period[period]} - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_heavy_keys_include_all_frequent_and_no_rare_values(spark, data_dir):
    rows = read_typed_staged_waybills(data_dir)
    exact_counts = Counter(
        (column, str(row[column]))
        for row in rows
        for column in (*KEY, "consignor_code", "owner_code")
        if row[column] is not None
    )
    heavy_hitters = collect_tuples(analytics.approx_heavy_keys(spark, data_dir))
    estimates = {(column, value): estimate for column, value, estimate in heavy_hitters}
    assert estimates.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.005 * len(rows) >= abs(estimate - exact_counts[key])
        )


def test_transit_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    trips = [
        (
            row["dest_station"],
            (row["arrived_at"] - row["accepted_at"]).total_seconds() / 3600,
        )
        for row in read_rows(data_dir, "waybills")
        if extract_key(row, ["dest_station", "accepted_at", "arrived_at"])
        and row["arrived_at"] >= row["accepted_at"]
    ]
    trips_by_station = group_rows(sorted(trips), lambda trip: trip[0])
    for row in collect_rows(analytics.approx_transit_quantiles(spark, data_dir)):
        hours = [trip[1] for trip in trips_by_station.pop(row["dest_station"])]
        assert row["waybill_count"] == len(hours)
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile - 1) / 100 * len(hours)))
            max_rank = min(
                len(hours), math.ceil((percentile + 1) / 100 * len(hours)) + 1
            )
            assert (
                hours[min_rank - 1]
                <= row[f"p{percentile}_hours"]
                <= hours[max_rank - 1]
            )
    assert not trips_by_station
