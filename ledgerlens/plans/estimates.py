"""Approximate queries that trade a little accuracy for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.learning.matrix import build_matrix_from_ledger
from ledgerlens.learning.neighbours import find_nearest_accounts
from ledgerlens.operators import estimates
from ledgerlens.plans.bank import BankTables
from ledgerlens.sources.storage import materialize


def approx_counterparty_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payers and payees of each account."""
    return estimates.estimate_counterparty_counts(BankTables(spark, data_dir).ledger)


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many accounts are within two hops of each listed account, even near hubs."""
    bank = BankTables(spark, data_dir)
    return estimates.estimate_two_hop_reach(bank.ledger, bank.lists)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 transfer amounts per list, relation and currency."""
    bank = BankTables(spark, data_dir)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return estimates.estimate_amount_quantiles(bank.ledger, bank.lists, quantiles)


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: payers and payees that appear in at least 0.1% of raw ledger rows."""
    return estimates.find_heavy_hitters(BankTables(spark, data_dir).ledger)


def approx_nearest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest alerted accounts in feature space for each account to score."""
    bank = BankTables(spark, data_dir)
    points = materialize(
        build_matrix_from_ledger(bank.ledger, bank.lists).ratio_points()
    )
    matches = find_nearest_accounts(
        points.filter("label = 0"), points.filter("label = 1")
    )
    return matches.withColumnRenamed("match", "alert_acct")
