"""Reports on the relations of listed accounts, computed without building the relation view."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.tallies import FeatureAggregator
from ledgerlens.operators.filters import can_prefilter, bloom_prefilter
from ledgerlens.operators.joins import HotKeys, lookup_join, add_membership_flag
from ledgerlens.operators.lists import count_account_listings
from ledgerlens.operators.ordering import get_top_n_per_group
from ledgerlens.operators.relations import (
    LEG_KEY,
    PAID,
    RECEIVED,
    explode_legs,
    get_linked_legs,
    collect_list_memberships,
    with_payee_listed,
)
from ledgerlens.schema import FLAGS, LIST_NAMES, TRANSFER_COLUMNS
from ledgerlens.sources.literals import create_literal_df
from ledgerlens.sources.storage import materialize


def get_listed_transfers(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Return each list's distinct transfers, flagging whether the payer, payee or both are on it."""
    seeds = count_account_listings(lists)
    transfers = ledger.select(*TRANSFER_COLUMNS)
    filter_keys = lists.selectExpr("acct AS via")
    if can_prefilter(filter_keys):
        transfers = bloom_prefilter(explode_legs(transfers, "*"), filter_keys).drop(
            *LEG_KEY
        )
    transfers = transfers.distinct()
    for account_col, lists_col in (
        ("from_acct", "payer_lists"),
        ("to_acct", "payee_lists"),
    ):
        hot_keys = HotKeys(ledger.select(account_col))
        transfers = lookup_join(
            transfers,
            collect_list_memberships(seeds, account_col, lists_col),
            account_col,
            "left",
            hot_keys,
        )
        transfers = transfers.withColumn(lists_col, F.coalesce(lists_col, F.array()))
    per_list = transfers.withColumn(
        "list_name", F.explode(F.array_union("payer_lists", "payee_lists"))
    )
    return per_list.selectExpr(
        "list_name",
        "array_contains(payer_lists, list_name) AS payer_listed",
        "array_contains(payee_lists, list_name) AS payee_listed",
        *TRANSFER_COLUMNS,
    )


def summarize_payee_pairs(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Return transfer count, date range and payee list membership per listed account and payee."""
    seeds = count_account_listings(lists).drop("listings")
    payments = bloom_prefilter(
        ledger.dropna(subset=["to_acct"]), seeds.selectExpr("acct AS from_acct")
    )
    pairs = (
        payments.distinct()
        .groupBy(F.col("from_acct").alias("acct"), F.col("to_acct").alias("payee"))
        .agg(
            F.count("*").alias("transfer_count"),
            F.min("txn_date").alias("first_day"),
            F.max("txn_date").alias("last_day"),
        )
    )
    listed_pairs = lookup_join(
        pairs, seeds, "acct", hot=HotKeys(ledger.select("from_acct"))
    )
    return with_payee_listed(
        listed_pairs, "payee", seeds, HotKeys(ledger.select("to_acct"))
    ).select(
        "list_name",
        "acct",
        "payee",
        "payee_listed",
        "transfer_count",
        "first_day",
        "last_day",
    )


def count_list_rows_per_leg(links: DataFrame) -> DataFrame:
    """Count the linked list rows per list, flag and ``(via, side)`` as ``list_rows``."""
    return links.groupBy("list_name", "flag", *LEG_KEY).agg(
        F.sum("listings").alias("list_rows")
    )


def _join_link_and_leg_counts(links: DataFrame, transfer_legs: DataFrame) -> DataFrame:
    leg_counts = transfer_legs.groupBy(*LEG_KEY).agg(
        F.count("*").alias("transfer_count"), F.sum("copies").alias("ledger_rows")
    )
    return count_list_rows_per_leg(links).join(leg_counts, LEG_KEY)


def compute_relation_sizes(links: DataFrame, transfer_legs: DataFrame) -> DataFrame:
    """Count view rows per list and flag, before and after deduplicating transfers."""
    sizes = (
        _join_link_and_leg_counts(links, transfer_legs)
        .groupBy("list_name", "flag")
        .agg(
            F.expr("sum(list_rows * ledger_rows) AS rows_before"),
            F.expr("sum(list_rows * transfer_count) AS rows_after"),
        )
    )
    relations = create_literal_df(
        links.sparkSession, product(LIST_NAMES, FLAGS), "list_name string, flag string"
    )
    all_sizes = relations.join(sizes, ["list_name", "flag"], "left").fillna(0)
    return all_sizes.selectExpr("*", "rows_before - rows_after AS rows_removed")


def find_fanout_hubs(
    ledger: DataFrame, links: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the neighbours that contribute the most view rows per list and neighbour relation."""
    links = links.filter("flag IN ('FROM_NEXT', 'TO_BEFORE')")
    fanouts = _join_link_and_leg_counts(
        links, get_linked_legs(ledger, links)
    ).selectExpr("*", "via AS neighbour", "list_rows * transfer_count AS view_rows")
    order_by = [F.desc("view_rows"), "neighbour"]
    return get_top_n_per_group(
        fanouts, ["list_name", "flag"], order_by, top_n, "hub_rank"
    ).select(
        "list_name",
        "flag",
        "neighbour",
        "hub_rank",
        "list_rows",
        "transfer_count",
        "view_rows",
    )


def compute_bankwide_activity(ledger: DataFrame) -> DataFrame:
    """Compute activity features over all four relations, as if every account were on one list.

    Every payee is then listed, so an account's view is everything that it and each of its payees
    paid or received. One partial aggregate is computed per account and joined to each of its payers.
    """
    aggregator = FeatureAggregator()
    account_aggs = (
        explode_legs(ledger.distinct(), "txn_amt", "txn_date")
        .groupBy("via")
        .agg(*aggregator.of_rows())
    )
    account_aggs = materialize(account_aggs)
    payees = (
        ledger.selectExpr("from_acct AS acct", "to_acct AS via").dropna().distinct()
    )
    payee_aggs = lookup_join(
        payees, account_aggs, "via", hot=HotKeys(ledger.select("to_acct"))
    )
    partial_aggs = account_aggs.withColumnRenamed("via", "acct").unionByName(
        payee_aggs.drop("via")
    )
    return (
        partial_aggs.groupBy("acct")
        .agg(*aggregator.merged())
        .select("acct", *aggregator.features())
    )


def build_case_files(
    cases: DataFrame,
    ledger: DataFrame,
    alerted_accounts: DataFrame,
    max_payees: int = 3,
) -> DataFrame:
    """Enrich each account under review with transfer counts, top payees and alerted counterparties."""
    cases = materialize(cases)
    case_accounts = cases.selectExpr("acct AS via")
    counterparty_expr = f"IF(side = '{PAID}', to_acct, from_acct) AS other"
    pair_counts = (
        bloom_prefilter(explode_legs(ledger, *TRANSFER_COLUMNS), case_accounts)
        .distinct()
        .groupBy("via", F.expr(counterparty_expr))
        .agg(
            F.count_if(F.col("side") == PAID).alias("sent"),
            F.count_if(F.col("side") == RECEIVED).alias("received"),
        )
    )
    hot_keys = HotKeys(explode_legs(ledger).select("via"))
    pair_counts = lookup_join(pair_counts, case_accounts, "via", "left_semi", hot_keys)
    pair_counts = materialize(pair_counts.withColumnRenamed("via", "acct"))
    alerted_contact = F.when(
        F.col("alerted") & (F.col("other") != F.col("acct")), F.col("other")
    )
    activity = (
        add_membership_flag(pair_counts, "other", alerted_accounts, "alerted")
        .groupBy("acct")
        .agg(
            F.sum("sent").alias("sent_count"),
            F.sum("received").alias("received_count"),
            F.sort_array(F.collect_list(alerted_contact)).alias("alerted_contacts"),
        )
    )
    payee_counts = pair_counts.filter("sent > 0 AND other != acct")
    top_payees = (
        get_top_n_per_group(
            payee_counts, ["acct"], [F.desc("sent"), "other"], max_payees, "place"
        )
        .groupBy("acct")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, other))).other AS main_payees"
            )
        )
    )
    return (
        cases.join(activity, "acct", "left")
        .join(top_payees, "acct", "left")
        .selectExpr(
            *cases.columns,
            "coalesce(sent_count, 0) AS sent_count",
            "coalesce(received_count, 0) AS received_count",
            "coalesce(main_payees, array()) AS main_payees",
            "coalesce(alerted_contacts, array()) AS alerted_contacts",
        )
    )
