"""Sketch-based statistics for profiling a ledger too large to expand into the relation view."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import fill_missing_currency, nan_to_null
from ledgerlens.operators.filters import bloom_prefilter
from ledgerlens.operators.joins import HotKeys, lookup_join
from ledgerlens.operators.lists import get_distinct_accounts, count_account_listings
from ledgerlens.operators.ordering import add_running_totals
from ledgerlens.operators.relation_reports import count_list_rows_per_leg
from ledgerlens.operators.relations import (
    LEG_KEY,
    explode_legs,
    get_linked_legs,
    build_relation_links,
)
from ledgerlens.sources.literals import create_literal_df
from ledgerlens.sources.storage import materialize

# HyperLogLog precision (log2 of the bucket count); the standard errors are 0.8% and 1.6%.
_COUNTERPARTY_PRECISION = 14
_REACH_PRECISION = 12


def estimate_counterparty_counts(ledger: DataFrame) -> DataFrame:
    """Return ``(acct, payers, payees)`` with approximate distinct counterparty counts."""
    counterparties = ledger.selectExpr(
        "stack(2, to_acct, from_acct, NULL, from_acct, NULL, to_acct) AS (acct, payers, payees)"
    )

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(_hash_account(name), _COUNTERPARTY_PRECISION)
        )

    grouped = counterparties.dropna(subset=["acct"]).groupBy("acct")
    return grouped.agg(
        *(estimate_distinct(name).alias(name) for name in ("payers", "payees"))
    )


def _hash_account(column_name: str) -> Column:
    """Hash non-null account IDs, because HLL sketches ignore empty strings."""
    return F.when(F.col(column_name).isNotNull(), F.xxhash64(column_name))


def estimate_two_hop_reach(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Return ``(list_name, acct, reach)``, the estimated two-hop neighbourhood size per account.

    Each neighbour's contacts are sketched once, so a hub adds only a few kilobytes per neighbour.
    """
    edges = ledger.selectExpr(
        "stack(2, from_acct, to_acct, to_acct, from_acct) AS (acct, via)"
    )
    edges = edges.dropna()
    accounts = get_distinct_accounts(lists)
    neighbours = bloom_prefilter(edges, accounts).distinct()
    neighbours = lookup_join(
        neighbours, accounts, "acct", "left_semi", HotKeys(edges.select("acct"))
    )
    self_loops = accounts.selectExpr("acct", "acct AS via")
    neighbours = materialize(neighbours.unionByName(self_loops))
    sketches = (
        bloom_prefilter(edges, neighbours.select("via"))
        .unionByName(self_loops)
        .groupBy("via")
        .agg(F.hll_sketch_agg(_hash_account("acct"), _REACH_PRECISION).alias("sketch"))
    )
    reach = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach")
    reach_by_account = (
        lookup_join(neighbours, sketches, "via").groupBy("acct").agg(reach)
    )
    return (
        count_account_listings(lists)
        .join(reach_by_account, "acct")
        .select("list_name", "acct", "reach")
    )


def find_heavy_hitters(ledger: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the payers and payees that appear in at least ``min_share`` of the raw ledger rows.

    A frequent-items pass finds at most ``2 / min_share`` candidates per side without a shuffle, and
    a second pass counts only those candidates.
    """
    spark = ledger.sparkSession
    sides = ("payer", "payee")
    endpoints = ledger.selectExpr("from_acct AS payer", "to_acct AS payee")
    frequent_items = zip(
        sides, endpoints.stat.freqItems(list(sides), min_share / 2).head()
    )
    candidate_rows = (
        (side, account) for side, accounts in frequent_items for account in accounts
    )
    candidates = create_literal_df(spark, candidate_rows, "side string, acct string")
    total_rows = ledger.count()
    counts = (
        endpoints.unpivot([], list(sides), "side", "acct")
        .join(F.broadcast(candidates), ["side", "acct"], "left_semi")
        .groupBy("side", "acct")
        .agg(
            F.count("*").alias("row_estimate"),
            F.lit(total_rows).cast("long").alias("total_rows"),
        )
    )
    return counts.filter(F.col("row_estimate") / F.col("total_rows") >= min_share)


def estimate_amount_quantiles(
    ledger: DataFrame, lists: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles of the relation view's amounts per list, flag and currency.

    Each transfer is weighted by its number of linked list rows instead of being duplicated. Spark's
    quantile sketch does not support weights, so the distinct amounts are ranked, which is exact.
    """
    links = build_relation_links(ledger, lists)
    group_keys = ["list_name", "flag", "currency_type"]
    amounts = get_linked_legs(ledger, links).select(
        *LEG_KEY,
        fill_missing_currency(F.col("currency_type")).alias("currency_type"),
        nan_to_null(F.col("txn_amt")).alias("amount"),
    )
    weighted_amounts = lookup_join(
        amounts.dropna(),
        count_list_rows_per_leg(links),
        LEG_KEY,
        hot=HotKeys(explode_legs(ledger)),
    )
    histogram = weighted_amounts.groupBy(*group_keys, "amount").agg(
        F.sum("list_rows").alias("weight")
    )
    cumulative = add_running_totals(
        histogram, ["amount"], {"reached": F.col("weight")}, group_keys
    )
    return cumulative.groupBy(*group_keys).agg(
        F.sum("weight").alias("amount_count"),
        *(
            F.expr(
                f"min(amount) FILTER (WHERE reached >= {probability} * reached_overall)"
            ).alias(name)
            for name, probability in quantiles.items()
        ),
    )
