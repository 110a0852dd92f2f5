"""Reachability from alerted accounts: hop distance, earliest arrival and personalized PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.network.edges import (
    filter_inter_account_transfers,
    build_weighted_edges,
    build_payment_edges,
    join_node_attributes,
)
from ledgerlens.network.spreading import PropagationRule, spread
from ledgerlens.operators.grouping import preaggregate_hot_keys
from ledgerlens.operators.joins import IterativeLookupJoin
from ledgerlens.sources.storage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_MIN_HOPS_RULE = PropagationRule(
    offer="struct(value.hops + hops AS hops, value.nearest_alert)",
    shortcut={"hops": "first.hops + hops"},
    improvable="false",
)

# Values are encoded as 2 * day for a direct payment from an alerted account and 2 * day + 1 for
# relayed funds, so the minimum is the earliest day, with ties going to the direct payment.
_SOURCE_SENTINEL = -(1 << 40)
_EARLIEST_DAY_RULE = PropagationRule(
    offer=f"IF(value <= 2L * departs + 1, 2L * arrives + int(relayed OR value > {_SOURCE_SENTINEL}), NULL)",
    shortcut={"departs": "first.departs", "arrives": "arrives", "relayed": "true"},
    passable="first.arrives <= departs",
    improvable="2L * arrives < value",
    usable="least <= 2L * departs + 1",
)


def compute_hop_distances(ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(acct, hops, nearest_alert)`` for every account reachable from a source.

    Ties between equally near sources are broken by the smallest account ID.
    """
    edges = materialize(build_payment_edges(ledger)).withColumn("hops", F.lit(1))
    seeds = sources.selectExpr(
        "acct AS node", "struct(0 AS hops, acct AS nearest_alert) AS value"
    )
    return spread(edges, seeds, _MIN_HOPS_RULE).selectExpr("node AS acct", "value.*")


def compute_earliest_arrival(ledger: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(acct, first_day, direct)`` for non-source accounts reachable from a source.

    Only paths with non-decreasing transfer dates count. ``direct`` indicates whether a source
    paid the account directly on ``first_day``.
    """
    dated_edges = filter_inter_account_transfers(ledger).selectExpr(
        "from_acct AS src", "to_acct AS dst", "txn_date"
    )
    # A duplicate edge only resends the same message, which is cheaper than a full shuffle.
    edges = materialize(
        preaggregate_hot_keys(dated_edges.dropna(), ["src", "dst"])
    ).selectExpr(
        "src", "dst", "txn_date AS departs", "txn_date AS arrives", "false AS relayed"
    )
    seeds = sources.selectExpr("acct AS node", f"{_SOURCE_SENTINEL} AS value")
    reached = spread(edges, seeds, _EARLIEST_DAY_RULE).filter(
        F.col("value") > _SOURCE_SENTINEL
    )
    return reached.selectExpr(
        "node AS acct",
        "int(shiftright(value, 1)) AS first_day",
        "value % 2 = 0 AS direct",
    )


def propagate_risk(
    ledger: DataFrame,
    alerted: DataFrame,
    num_iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Return ``(acct, alerted, risk)`` from personalized PageRank seeded at the alerted accounts.

    In each iteration an account passes ``damping`` of its risk to its payees, weighted by transfer
    count. The remainder is split evenly among the alerted accounts, so the scores sum to 1.
    """
    edges = materialize(build_weighted_edges(ledger))
    endpoints_sql = "stack(2, src, transfers, dst, 0L) AS (node, paid)"
    endpoints = edges.selectExpr(endpoints_sql, "false AS alerted")
    nodes = endpoints.union(alerted.selectExpr("acct", "0L", "true")).groupBy("node")
    nodes = nodes.agg(F.sum("paid").alias("paid"), F.max("alerted").alias("alerted"))
    # Use numeric IDs instead of account strings to reduce shuffle size in each iteration.
    nodes = nodes.withColumn("id", F.monotonically_increasing_id())
    nodes, alert_count = materialize_with_count(nodes, where="alerted")
    if not alert_count:
        return nodes.selectExpr("node AS acct", "alerted", "0D AS risk").limit(0)
    seed_ids = materialize(nodes.filter("alerted").select("id"))
    transitions = join_node_attributes(edges, nodes).selectExpr(
        "src_id AS id", "dst_id", f"{damping}D * transfers / src_paid AS share"
    )

    def distribute_to_seeds(total: float) -> DataFrame:
        return seed_ids.withColumn("risk", F.lit(total / alert_count))

    risk = distribute_to_seeds(1.0)
    with IterativeLookupJoin(materialize(transitions), "id") as transition_lookup:
        for _ in range(num_iterations):
            contributions = transition_lookup.join(risk).groupBy(
                F.col("dst_id").alias("id")
            )
            contributions = contributions.agg(F.expr("sum(risk * share) AS risk"))
            contributions, metrics = materialize_with_metrics(
                contributions, total=F.expr("coalesce(sum(risk), 0)")
            )
            risk = contributions.union(
                distribute_to_seeds(max(0.0, 1 - metrics["total"]))
            )
    scored_nodes = nodes.join(
        risk.groupBy("id").agg(F.sum("risk").alias("risk")), "id", "left"
    )
    return scored_nodes.selectExpr(
        "node AS acct", "alerted", "coalesce(risk, 0) AS risk"
    )
