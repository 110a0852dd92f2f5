"""Time-based analysis of listed accounts' relations, which the model's features do not cover."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import SECONDS_PER_DAY, to_event_seconds, day_to_week
from ledgerlens.functions.tallies import FeatureAggregator
from ledgerlens.operators.filters import bloom_prefilter
from ledgerlens.operators.joins import HotKeys, lookup_join
from ledgerlens.operators.lists import count_account_listings
from ledgerlens.operators.relations import (
    LEG_KEY,
    get_linked_legs,
    aggregate_over_links,
    build_self_links,
    build_payee_links,
    build_relation_links,
)
from ledgerlens.schema import require_columns
from ledgerlens.sources.storage import materialize

_FIGURES = ("total_txn_count AS txn_count", "txn_amt_mean", "txn_amt_max")


def compute_weekly_stats(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Aggregate view rows per list, account, flag and week, with prior-week count and weekly share."""
    aggregator = FeatureAggregator()
    links = build_relation_links(ledger, lists)
    weekly_aggs = (
        get_linked_legs(ledger.dropna(subset=["txn_date"]), links)
        .groupBy(*LEG_KEY, day_to_week(F.col("txn_date")).alias("week_no"))
        .agg(*aggregator.of_rows())
    )
    key_cols = ["list_name", "acct", "flag", "week_no"]
    merged = aggregate_over_links(links, weekly_aggs, aggregator, ["flag", "week_no"])
    stats = merged.select(*key_cols, *aggregator.features()).selectExpr(
        *key_cols, *_FIGURES
    )
    relation_window = Window.partitionBy("list_name", "acct", "flag")
    previous_count = F.sum("txn_count").over(
        relation_window.orderBy("week_no").rangeBetween(-1, -1)
    )
    return stats.withColumns(
        {
            "previous_count": F.coalesce(previous_count, F.lit(0)),
            "week_share": F.col("txn_count") / F.sum("txn_count").over(relation_window),
        }
    )


def compute_pre_alert_stats(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute each alerted account's relation statistics as of the day before its first alert.

    Later transfers are excluded from both the statistics and the links. A payee counts as listed
    only if it was alerted on or before the account's first alert date. Accounts without an alert
    date are dropped.
    """
    require_columns(alerts, ["acct", "alert_date"], "the alert list")
    cutoffs = (
        alerts.groupBy("acct").agg(F.min("alert_date").alias("cutoff_day")).dropna()
    )
    dated_transfers = ledger.dropna(subset=["txn_date"])
    payments = dated_transfers.selectExpr(
        "from_acct AS acct", "to_acct AS via", "txn_date"
    ).dropna()
    pairs = bloom_prefilter(payments, cutoffs.select("acct")).groupBy("acct", "via")
    pairs = pairs.agg(F.min("txn_date").alias("first_day"))
    pairs = lookup_join(pairs, cutoffs, "acct", hot=HotKeys(ledger.select("from_acct")))
    payees = lookup_join(
        pairs.filter("first_day < cutoff_day"),
        cutoffs.toDF("via", "payee_cutoff_day"),
        "via",
        "left",
        HotKeys(ledger.select("to_acct")),
    )
    payees = payees.withColumn("payee_listed", F.expr("payee_cutoff_day <= cutoff_day"))
    links = build_self_links(cutoffs).unionByName(
        build_payee_links(payees, cutoffs.columns)
    )
    links = materialize(links)

    aggregator = FeatureAggregator()
    key_cols = ["acct", "flag", "cutoff_day"]
    daily_aggs = (
        get_linked_legs(dated_transfers, links)
        .groupBy(*LEG_KEY, "txn_date")
        .agg(*aggregator.of_rows())
    )
    pre_alert_aggs = lookup_join(links, daily_aggs, LEG_KEY).filter(
        "txn_date < cutoff_day"
    )
    merged = pre_alert_aggs.groupBy(*key_cols).agg(*aggregator.merged())
    return merged.select(*key_cols, *aggregator.features()).selectExpr(
        *key_cols, *_FIGURES
    )


def _lookup_payments_as_of(payments: DataFrame, probes: DataFrame) -> DataFrame:
    """Return total and later payment counts and the next payment time per ``(payee, moment)`` probe.

    Payments and probes are unioned into one timeline per account and bucketed by day. Each window
    partition thus holds at most one row per second of a day, or one row per day of an account,
    regardless of the account's volume.
    """
    events = payments.selectExpr(
        "payee", "moment", "1L AS paid", "false AS probed"
    ).unionByName(probes.selectExpr("payee", "moment", "0L AS paid", "true AS probed"))
    per_second = events.groupBy("payee", "moment").agg(
        F.sum("paid").alias("paid"), F.max("probed").alias("probed")
    )
    per_second = materialize(per_second).selectExpr(
        "*",
        f"floor(moment / {SECONDS_PER_DAY}) AS day",
        "IF(paid > 0, moment, NULL) AS paid_at",
    )
    account_window = Window.partitionBy("payee")
    later_days_window = account_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    per_day = (
        per_second.groupBy("payee", "day")
        .agg(F.sum("paid").alias("paid"), F.min("paid_at").alias("paid_at"))
        .select(
            "payee",
            "day",
            F.sum("paid").over(account_window).alias("paid_ever"),
            F.coalesce(F.sum("paid").over(later_days_window), F.lit(0)).alias(
                "on_later_days"
            ),
            F.min("paid_at").over(later_days_window).alias("next_on_later_day"),
        )
    )
    day_window = Window.partitionBy("payee", "day").orderBy(F.desc("moment"))
    rest_of_day_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    intraday = per_second.withColumns(
        {
            "that_day": F.coalesce(F.sum("paid").over(rest_of_day_window), F.lit(0)),
            "next_that_day": F.min("paid_at").over(rest_of_day_window),
        }
    )
    return (
        intraday.filter("probed")
        .join(per_day, ["payee", "day"])
        .selectExpr(
            "payee",
            "moment",
            "paid_ever",
            "that_day + on_later_days AS paid_later",
            "coalesce(next_that_day, next_on_later_day) AS next_payment",
        )
    )


def compute_onward_timing(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Compute each payee's outgoing payment timing relative to a listed account's first payment to it."""
    seeds = count_account_listings(lists).drop("listings")
    timestamped = ledger.withColumn(
        "moment", to_event_seconds(F.col("txn_date"), F.col("txn_time"))
    )
    payments = timestamped.filter("from_acct != to_acct")
    payments = payments.selectExpr("from_acct AS acct", "to_acct AS payee", "moment")
    first_payments = bloom_prefilter(payments, seeds.select("acct")).groupBy(
        "acct", "payee"
    )
    first_payments = first_payments.agg(F.min("moment").alias("first_paid")).dropna()
    pairs = materialize(
        lookup_join(
            first_payments, seeds, "acct", hot=HotKeys(ledger.select("from_acct"))
        )
    )

    onward_payments = bloom_prefilter(
        timestamped, pairs.selectExpr("payee AS from_acct")
    ).distinct()
    bounds_expr = (
        f"explode(array(first_paid, first_paid + {SECONDS_PER_DAY})) AS moment"
    )
    probes = pairs.selectExpr("*", bounds_expr)
    as_of_stats = _lookup_payments_as_of(
        onward_payments.selectExpr("from_acct AS payee", "moment").dropna(), probes
    )
    return (
        lookup_join(probes, as_of_stats, ["payee", "moment"])
        .groupBy("list_name", "acct", "payee", "first_paid")
        .agg(
            F.max("paid_ever").alias("onward_total"),
            F.max("paid_later").alias("onward_after"),
            (F.max("paid_later") - F.min("paid_later")).alias("onward_within_day"),
            (F.min("next_payment") - F.col("first_paid")).alias("wait_seconds"),
        )
    )
