"""Tests for feature values, names and layout, computed from either the ledger or the relation view."""

import statistics

import pytest

from ledgerlens.functions.catalog import (
    ALL_FEATURES,
    DIMENSIONS,
    FEATURE_GROUPS,
    Dimension,
    get_selected_features,
)
from ledgerlens.learning.matrix import build_matrix_from_ledger, build_matrix_from_views
from ledgerlens.operators.features import (
    pivot_flag_features,
    compute_ledger_features,
    compute_view_features,
)
from ledgerlens.operators.lists import union_account_lists
from ledgerlens.operators.relations import build_relation_view
from ledgerlens.plans import features as queries
from ledgerlens.plans.bank import BankTables
from ledgerlens.schema import InputError
from ledgerlens.settings import ScoringSettings
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import (
    SAMPLE_TRANSFERS,
    make_accounts_df,
    make_ledger_df,
    make_transfer,
)


@pytest.fixture
def lists(spark):
    return union_account_lists(
        make_accounts_df(spark, "VW"), make_accounts_df(spark, "TZS")
    )


@pytest.fixture
def view(spark, lists):
    return build_relation_view(make_ledger_df(spark, SAMPLE_TRANSFERS), lists)


def collect_features_by_account(spark, transfers, lists, **options):
    rows = compute_ledger_features(
        make_ledger_df(spark, transfers), lists, **options
    ).collect()
    return {row.acct: row for row in rows}


def test_feature_groups_partition_all_121_features():
    assert [len(names) for names in FEATURE_GROUPS.values()] == [
        2,
        3,
        4,
        6,
        4,
        4,
        18,
        50,
        30,
    ]
    assert get_selected_features(FEATURE_GROUPS) == tuple(sorted(ALL_FEATURES))
    assert (len(ALL_FEATURES), len(get_selected_features())) == (121, 88)


def test_sample_transfers_match_hand_computed_features(spark, lists):
    actual = collect_features_by_account(spark, SAMPLE_TRANSFERS, lists)
    expected = {
        "S": (11, 94, 146.226613, 500, 10, 5, 1, 4, 11 / 4.000001),
        "T": (8, 16.666667, 10.327956, 30, 10, 5, 5, 0, 8),
        "V": (2, 600, 141.421356, 700, 500, 1, 1, 0, 2),
        "W": (2, 10, 0, 10, 10, 5, 5, 0, 2),
    }
    assert actual.keys() == expected.keys()
    for account, expected_values in expected.items():
        assert actual[account][2:11] == pytest.approx(expected_values, rel=1e-7)
    category_counts = {
        dimension.name: {
            v: n
            for v in dimension.values
            if (n := actual["S"][dimension.feature(v, "count")])
        }
        for dimension in DIMENSIONS
    }
    assert category_counts == {
        "IS_SELF_TXN": {"N": 5, "UNK": 4, "Y": 2},
        "TO_ACCT_TYPE": {"01": 9, "02": 2},
        "FROM_ACCT_TYPE": {"01": 7, "02": 4},
        "CHANNEL_TYPE": {"1": 1, "3": 2, "4": 2, "99": 2, "UNK": 2},
        "txn_hour": {-1: 3, 0: 1, 9: 2, 10: 4, 23: 1},
        "currency_type": {"TWD": 7, "UNK": 2, "USD": 1},
    }
    assert actual["S"].currency_type_TWD_ratio == 7 / 11


def test_zero_padded_channels_are_not_counted_when_unpadding_is_disabled(spark, lists):
    row = collect_features_by_account(
        spark, SAMPLE_TRANSFERS, lists, unpad_channel=False
    )["S"]
    assert (row.CHANNEL_TYPE_3_count, row.CHANNEL_TYPE_99_count) == (0, 2)


def test_stddev_is_numerically_stable_for_large_nearly_equal_amounts(spark, lists):
    amounts = [1e10 + step / 4 for step in (0, 1, 1, 2, 5, 9)]
    account_pairs = [
        ("S", "B"),
        ("B", "C"),
        ("B", "D"),
        ("B", "E"),
        ("F", "S"),
        ("G", "S"),
    ]
    transfers = [
        make_transfer(*pair, amount) for pair, amount in zip(account_pairs, amounts)
    ]
    row = collect_features_by_account(spark, transfers, lists, dimensions=())["S"]
    assert row.txn_amt_std == pytest.approx(statistics.stdev(amounts), rel=1e-5)


def test_equal_amounts_give_zero_stddev_and_null_dates_give_null_frequency(
    spark, lists
):
    transfers = [
        make_transfer(*pair, 0.1, None) for pair in ("SB", "BC", "BD", "BE", "FS")
    ]
    row = collect_features_by_account(spark, transfers, lists, dimensions=())["S"]
    assert (row.txn_amt_std, row.txn_date_range, row.txn_frequency) == (0.0, None, None)


@pytest.mark.parametrize("by_flag", [False, True])
def test_view_and_ledger_produce_same_matrix(spark, odd_dir, by_flag):
    bank = BankTables(spark, odd_dir)
    settings = ScoringSettings(by_flag=by_flag)
    ledger_matrix = build_matrix_from_ledger(bank.ledger, bank.lists, settings)
    view_matrix = build_matrix_from_views(
        build_relation_view(bank.ledger, bank.lists), settings
    )
    assert ledger_matrix.names == view_matrix.names
    assert_same_rows(ledger_matrix.rows, view_matrix.rows)


def test_alert_flags_determine_matrix_layout(view):
    matrix = build_matrix_from_views(view, ScoringSettings(by_flag=True))
    assert matrix.flags == ("FROM", "FROM_NEXT")
    assert list(matrix.names) == sorted(matrix.names) and len(matrix.names) == 2 * 88
    row = matrix.as_columns().filter("acct = 'S'").head()
    assert (row.FROM_txn_amt_max, row.FROM_NEXT_txn_amt_max) == (100, 60)
    metadata = matrix.with_names_attached().schema["features"].metadata
    assert metadata["feature_names"] == list(matrix.names)


def test_pivot_creates_columns_for_observed_flags(view):
    per_flag_df = compute_view_features(
        view.replace("TO", "odd.`flag", "FLAG"), by_flag=True, dimensions=()
    )
    wide_df = pivot_flag_features(per_flag_df)
    assert len(wide_df.columns) == 1 + 4 * 9
    counts = {row[0]: row["ODD.`FLAG_total_txn_count"] for row in wide_df.collect()}
    assert counts == {"S": 2, "T": 3, "V": 0, "W": 0}


def test_grouping_keys_and_dimensions_are_configurable(view):
    mxn_dimension = Dimension("currency_type", ("MXN",))
    features_df = compute_view_features(
        view, ["list_name"], dimensions=(mxn_dimension,)
    )
    assert dict(
        features_df.select("list_name", "currency_type_MXN_count").collect()
    ) == {
        "alert": 1,
        "predict": 1,
    }


@pytest.mark.parametrize("column", ["flag", "acct"])
def test_error_names_missing_key_column(view, column):
    with pytest.raises(InputError, match=column):
        compute_view_features(view.drop(column), by_flag=True)


def test_feature_reports_list_all_features_for_empty_input(spark, empty_dir):
    contrast_df = queries.class_feature_contrast(spark, empty_dir)
    assert_same_rows(
        contrast_df, [(name, *[None] * 4, 0, 0) for name in get_selected_features()]
    )
    correlations_df = queries.feature_correlations(spark, empty_dir)
    assert [row.correlation for row in correlations_df.collect()] == [None] * 3828


@pytest.mark.parametrize(
    "bad",
    [{"feature_groups": ()}, {"feature_groups": ("x",)}, {"top_n": -1}, {"members": 0}],
)
def test_invalid_settings_are_rejected(bad):
    with pytest.raises(InputError):
        ScoringSettings(**bad)


def test_per_flag_pivot_uses_one_shuffle_and_one_sort(spark, lists):
    ledger_df = make_ledger_df(spark, SAMPLE_TRANSFERS)
    plan = get_executed_plan(
        build_matrix_from_ledger(ledger_df, lists, ScoringSettings(by_flag=True)).rows
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
