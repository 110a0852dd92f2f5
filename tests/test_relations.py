"""Tests for the relation view, using hand-computed examples and randomly generated ledgers."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.lists import union_account_lists, tag_account_list
from ledgerlens.operators.relations import (
    LEG_KEY,
    explode_legs,
    get_linked_legs,
    build_relation_view,
)
from ledgerlens.schema import LISTED_PAYEE, TO_BEFORE_MODES, UPSTREAM, InputError
from ledgerlens.session import HOT_KEY_ROWS_SETTING, override_conf
from ledgerlens.sources.storage import materialize
from tests.compare import assert_same_rows, get_executed_plan
from tests.samples import (
    SAMPLE_TRANSFERS,
    make_accounts_df,
    make_ledger_df,
    make_transfer,
)


def get_transfer_details(row):
    return row[1], *row[3:]


def view(spark, transfers, listed_accounts, to_before=LISTED_PAYEE):
    lists_df = tag_account_list(make_accounts_df(spark, listed_accounts), "predict")
    return build_relation_view(
        make_ledger_df(spark, transfers), lists_df, to_before
    ).drop("list_name")


def compute_expected_relations(transfers, listed_accounts, to_before):
    edges = {(row[0], row[2]) for row in transfers if None not in (row[0], row[2])}
    for account in (account for account in listed_accounts if account is not None):
        for row in set(transfers):
            payer, payee = row[0], row[2]
            shares_listed_payee = (account, payee) in edges and payee in listed_accounts
            flag_matches = {
                "FROM": payer == account,
                "TO": payee == account,
                "FROM_NEXT": (account, payer) in edges,
                "TO_BEFORE": (
                    (payee, account) in edges
                    if to_before == UPSTREAM
                    else shares_listed_payee
                ),
            }
            yield from (
                (flag, account, *get_transfer_details(row))
                for flag in flag_matches
                if flag_matches[flag]
            )


@pytest.mark.parametrize(
    "to_before, of_s, of_t",
    [(LISTED_PAYEE, [8, 9, 10], [8, 9, 10]), (UPSTREAM, [1, 7], [5, 6, 8, 9, 10])],
)
def test_sample_transfers_match_hand_computed_relations(spark, to_before, of_s, of_t):
    transfer_numbers = {
        "S": {
            "FROM": [1, 3, 8],
            "TO": [5, 6],
            "FROM_NEXT": [4, 5, 10],
            "TO_BEFORE": of_s,
        },
        "T": {"FROM": [10], "TO": [8, 9, 10], "FROM_NEXT": [10], "TO_BEFORE": of_t},
        "V": {"FROM": [7], "FROM_NEXT": [6]},
        "W": {"FROM": [9], "FROM_NEXT": [10]},
    }
    expected = [
        (
            "alert" if account in "VW" else "predict",
            flag,
            account,
            *get_transfer_details(SAMPLE_TRANSFERS[n - 1]),
        )
        for account, flags in transfer_numbers.items()
        for flag in flags
        for n in flags[flag]
    ]
    lists_df = union_account_lists(
        make_accounts_df(spark, "VW"), make_accounts_df(spark, "TZS")
    )
    assert_same_rows(
        build_relation_view(
            make_ledger_df(spark, SAMPLE_TRANSFERS), lists_df, to_before
        ),
        expected,
    )


ACCOUNTS = st.sampled_from(["a", "A", "a ", "b", None])
TRANSFERS = st.builds(
    make_transfer, ACCOUNTS, ACCOUNTS, st.sampled_from([1.0, 2.0, None])
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(TRANSFERS, max_size=25),
    st.lists(ACCOUNTS, max_size=6),
    st.sampled_from(TO_BEFORE_MODES),
)
def test_random_ledgers_match_brute_force(spark, transfers, listed, to_before):
    expected = compute_expected_relations(transfers, listed, to_before)
    assert_same_rows(view(spark, transfers, listed, to_before), expected)


def test_duplicate_list_entries_produce_duplicate_rows(spark):
    assert view(spark, SAMPLE_TRANSFERS, "TSS").where("ACCT = 'S'").count() == 22


def test_null_accounts_do_not_link_transfers(spark):
    view_df = view(
        spark, [make_transfer("S", None), make_transfer(None, "D")], ["S", None]
    )
    assert [row.FLAG for row in view_df.collect()] == ["FROM"]


def test_deduplication_includes_extra_ledger_columns(spark, either_size):
    ledger_df = make_ledger_df(spark, [make_transfer("S", "B")])
    ledger_df = ledger_df.withColumn("side", F.explode(F.lit(["rent", "rent", "dues"])))
    assert (
        build_relation_view(
            ledger_df, tag_account_list(make_accounts_df(spark, "S"), "alert")
        ).count()
        == 2
    )


def test_error_names_missing_columns(spark):
    ledger_df = make_ledger_df(spark, SAMPLE_TRANSFERS).drop("txn_time", "to_acct")
    with pytest.raises(
        InputError, match="the ledger lacks the column.* to_acct, txn_time"
    ):
        build_relation_view(
            ledger_df, tag_account_list(make_accounts_df(spark, "S"), "alert")
        )


def test_legs_are_partitioned_by_account_except_for_hot_keys(spark):
    rows = [make_transfer(f"p{n % 40}", "hub", float(n)) for n in range(400)]
    ledger_df = materialize(make_ledger_df(spark, rows * 2))
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "1",
        HOT_KEY_ROWS_SETTING: "25",
    }
    with override_conf(spark, conf):
        linked_df = get_linked_legs(
            ledger_df, materialize(explode_legs(ledger_df).distinct())
        )
        legs_pdf = linked_df.select(
            *LEG_KEY, "copies", F.spark_partition_id().alias("task")
        ).toPandas()
    partitions_per_account = legs_pdf.groupby("via").task.nunique()
    assert legs_pdf.copies.tolist() == [2] * 800
    assert partitions_per_account.pop("hub") > 1 and set(partitions_per_account) == {1}


def test_deduplication_and_join_share_one_shuffle_of_transfers(spark):
    rows = [make_transfer(f"p{n}", f"p{n + 1}") for n in range(300)]
    ledger_df = materialize(make_ledger_df(spark, rows * 2))
    lists_df = tag_account_list(
        make_accounts_df(spark, [row[0] for row in rows]), "predict"
    )
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        view_df = build_relation_view(ledger_df, lists_df, UPSTREAM)
        shuffles = [
            line
            for line in get_executed_plan(view_df).splitlines()
            if "Exchange hash" in line
        ]
        assert not any("txn_amt" in line for line in shuffles)
        assert view_df.count() == 300 + 299 + 299 + 298
