"""Trace funds paid out by alerted accounts using the pro-rata ("haircut") rule.

An account's daily balance in each currency is estimated from its own transfers, applying a day's
receipts before its payments. Payments that spend a fraction of the balance carry the same fraction
of its traced funds, allocated in proportion to their amounts. Traced funds therefore never move
back in time, never exceed a payment, and are conserved. Currencies are traced separately.

Payments that form a same-day cycle have no topological order. They are applied between that day's
other receipts and other payments, ordered by hour and then by payer. Funds then cannot pass through
the same payment twice, so every trace is guaranteed to terminate.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cleaning import fill_missing_currency, extract_hour
from ledgerlens.network.components import find_strongly_connected_components
from ledgerlens.network.edges import (
    filter_inter_account_transfers,
    compute_degrees,
    aggregate_by_account_pair,
    join_node_attributes,
)
from ledgerlens.operators.filters import bloom_prefilter, split_by_bloom_filter
from ledgerlens.operators.grouping import repartition_and_sum
from ledgerlens.operators.joins import (
    NO_HOT_KEYS,
    IterativeLookupJoin,
    lookup_join,
    add_membership_flag,
)
from ledgerlens.sources.storage import (
    materialize,
    materialize_with_count,
    release_tables,
    scratch_scope,
)

_BALANCE_KEYS = ["acct", "currency_type"]

# Time steps within a day: receipts first, then cycles by hour (unknown hour first), payments last.
_STEPS_PER_DAY = 28
_FIRST_HOUR_STEP = 2
_HOPS_PER_SUMMARY = 16

# Fold over an account's active time steps to compute the traced share of each step's payments.
_AVAILABLE_BALANCE_SQL = "(so_far.held + coalesce(arrivals[now.step], 0))"
_DEPARTURES_SQL = f"""aggregate(
    steps,
    struct(0D AS held, CAST(array() AS ARRAY<STRUCT<leaves LONG, share DOUBLE>>) AS departures),
    (so_far, now) -> struct(
        {_AVAILABLE_BALANCE_SQL} * (1 - now.outflow) AS held,
        IF(
            {_AVAILABLE_BALANCE_SQL} * now.outflow > 0,
            array_append(
                so_far.departures,
                struct(now.step AS leaves, {_AVAILABLE_BALANCE_SQL} * now.outflow / now.paid AS share)
            ),
            so_far.departures
        ) AS departures
    )
).departures"""


def _aggregate_flows(ledger: DataFrame) -> DataFrame:
    """Aggregate payments from ``acct`` to ``payee``, with ``leaves`` and ``arrives`` time steps."""
    is_valid = "txn_amt > 0 AND txn_amt < double('inf') AND txn_date IS NOT NULL"
    currency = fill_missing_currency(F.col("currency_type")).alias("currency_type")
    day = F.col("txn_date").cast("long").alias("day")
    hour = (extract_hour(F.col("txn_time")) + _FIRST_HOUR_STEP).alias("hour")
    amount = F.sum("txn_amt").alias("amount")
    transfers = aggregate_by_account_pair(
        filter_inter_account_transfers(ledger).filter(is_valid),
        [amount],
        [currency, day, hour],
    )
    transfers = materialize(transfers).selectExpr(
        "struct(from_acct AS acct, currency_type, day) AS src",
        "struct(to_acct AS acct, currency_type, day) AS dst",
        "hour",
        "amount",
    )
    relay_candidates, non_relays = _split_relay_candidates(transfers)
    components = materialize(
        find_strongly_connected_components(relay_candidates.select("src", "dst"))
    )
    day_start = f"src.day * {_STEPS_PER_DAY}"
    in_cycle = "src_group = dst_group"
    with_components = join_node_attributes(
        relay_candidates, components, "left"
    ).unionByName(non_relays, allowMissingColumns=True)
    return with_components.selectExpr(
        "src.acct",
        "dst.acct AS payee",
        "src.currency_type",
        f"{day_start} + IF({in_cycle}, hour, {_STEPS_PER_DAY - 1}) AS leaves",
        f"{day_start} + IF({in_cycle}, hour + int(src.acct > dst.acct), 0) AS arrives",
        "amount",
    )


def _split_relay_candidates(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transfers into those whose payer may have been paid the same day and the rest.

    The candidates can include false positives. The rest cannot be part of a cycle.
    """
    hashed_edges = transfers.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
    relay_nodes = materialize(
        compute_degrees(hashed_edges)
        .filter("outgoing > 0 AND incoming > 0")
        .select("node")
    )
    relay_candidates, non_relays = split_by_bloom_filter(
        transfers.withColumn("node", F.xxhash64("src")), relay_nodes
    )
    return materialize(relay_candidates.drop("node")), non_relays.drop("node")


def _build_payout_schedules(flows: DataFrame) -> DataFrame:
    """Collect the active ``steps`` per account and currency, with each step's payout ratio."""
    stack_args = "acct, leaves, amount, 0D, payee, arrives, 0D, amount"
    steps = flows.selectExpr(
        f"stack(2, {stack_args}) AS (acct, step, paid, received)", "currency_type"
    )
    steps = repartition_and_sum(steps, _BALANCE_KEYS, "paid", "received")
    running_window = Window.partitionBy(*_BALANCE_KEYS).orderBy("step")
    # A shortfall must have been covered from outside the ledger, so the balance never goes below 0.
    steps = steps.withColumn(
        "net", F.sum(F.col("received") - F.col("paid")).over(running_window)
    )
    steps = steps.withColumn(
        "balance", F.col("net") - F.least(F.min("net").over(running_window), F.lit(0))
    )
    step_struct = (
        "struct(step, paid, coalesce(try_divide(paid, paid + balance), 0) AS outflow)"
    )
    return steps.groupBy(*_BALANCE_KEYS).agg(
        F.expr(f"sort_array(collect_list({step_struct})) AS steps")
    )


def _aggregate_arrivals(traced_flows: DataFrame) -> DataFrame:
    """Build an ``arrivals`` map from time step to traced amount for each account and currency."""
    by_step = traced_flows.groupBy(
        F.col("payee").alias("acct"), "currency_type", "arrives"
    )
    arrivals_map = F.expr(
        "map_from_entries(collect_list(struct(arrives, amount))) AS arrivals"
    )
    return (
        by_step.agg(F.sum("amount").alias("amount"))
        .groupBy(*_BALANCE_KEYS)
        .agg(arrivals_map)
    )


def _to_ledger_entries(traced_flows: DataFrame, hop: int) -> DataFrame:
    """Convert one hop's traced flows to receipt entries and, after hop 1, payment entries."""
    receipts = traced_flows.selectExpr(
        "payee AS acct",
        "currency_type",
        f"{hop} AS hops",
        f"int(floor(arrives / {_STEPS_PER_DAY})) AS first_day",
        "amount AS received",
    )
    payments = traced_flows.filter(F.lit(hop > 1)).selectExpr(
        *_BALANCE_KEYS, "amount AS passed_on"
    )
    return receipts.unionByName(payments, allowMissingColumns=True)


def _summed(entry_dfs: list[DataFrame]) -> DataFrame:
    agg_exprs = (
        "min(hops) AS hops",
        "min(first_day) AS first_day",
        "sum(received) AS received",
        "coalesce(sum(passed_on), 0) AS passed_on",
    )
    return (
        reduce(DataFrame.union, entry_dfs)
        .groupBy(*_BALANCE_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )


def trace_funds(ledger: DataFrame, alerted: DataFrame) -> DataFrame:
    """Compute ``received``, ``passed_on`` and ``retained`` per downstream account and currency.

    All payments from alerted accounts are traced, so funds that return to one stop there. Tracing
    continues hop by hop until no funds move, with no minimum amount. In each currency,
    ``retained`` sums to the total paid out by the alerted accounts.
    """
    with scratch_scope() as keep:
        flows = keep(materialize(_aggregate_flows(ledger)))
    schedules = _build_payout_schedules(flows).filter(
        "exists(steps, step -> step.paid > 0)"
    )
    schedules = materialize(schedules.join(alerted, "acct", "left_anti"))
    seed_flows = lookup_join(
        bloom_prefilter(flows, alerted.select("acct")), alerted, "acct", "left_semi"
    )
    traced_flows, flow_count = materialize_with_count(seed_flows)
    hop = 1
    materialized_dfs = [traced_flows]
    entry_dfs = [_to_ledger_entries(traced_flows, 1)]
    with (
        IterativeLookupJoin(schedules, _BALANCE_KEYS) as schedule_lookup,
        IterativeLookupJoin(flows, [*_BALANCE_KEYS, "leaves"]) as flow_lookup,
    ):
        while flow_count:
            hop += 1
            shares = schedule_lookup.join(_aggregate_arrivals(traced_flows)).selectExpr(
                *_BALANCE_KEYS, f"inline({_DEPARTURES_SQL})"
            )
            with scratch_scope() as keep:
                next_flows = flow_lookup.join(materialize(shares))
                next_flows = next_flows.withColumn(
                    "amount", F.expr("amount * share")
                ).drop("share")
                traced_flows, flow_count = materialize_with_count(next_flows)
                keep(traced_flows)
            if len(entry_dfs) == _HOPS_PER_SUMMARY:
                summary = materialize(_summed(entry_dfs))
                release_tables(*materialized_dfs)
                materialized_dfs, entry_dfs = [summary], [summary]
            materialized_dfs.append(traced_flows)
            entry_dfs.append(_to_ledger_entries(traced_flows, hop))
    totals = _summed(entry_dfs).withColumn(
        "retained", F.expr("greatest(received - passed_on, 0)")
    )
    return add_membership_flag(totals, "acct", alerted, "alerted", NO_HOT_KEYS)
