"""Connected components of the payment graph: rings of listed accounts and circular flows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.network.edges import (
    symmetrize_edges,
    compute_degrees,
    join_group_summary,
    resolve_final_groups,
    build_payment_edges,
    relabel_edges,
    join_node_attributes,
)
from ledgerlens.network.spreading import spread
from ledgerlens.operators.filters import bloom_prefilter
from ledgerlens.operators.joins import HotKeys, lookup_join
from ledgerlens.operators.ordering import add_row_numbers
from ledgerlens.sources.storage import (
    materialize,
    materialize_with_count,
    release_tables,
)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components as ``(node, group)``, treating edges as undirected.

    In each iteration, every node picks the node with the lowest reseeded hash among itself and its
    neighbours, and each resulting group is contracted to a single node. The graph shrinks by a
    constant factor per iteration regardless of its diameter (randomised contraction; Boegeholz,
    Brand and Todor, ICDE 2020).
    """
    edges = materialize(symmetrize_edges(edges).filter("src != dst").distinct())
    levels = []
    while True:
        neighbour_key, self_key = (
            f"struct(xxhash64({len(levels)}, {endpoint}), {endpoint} AS node)"
            for endpoint in ("dst", "src")
        )
        representative = F.expr(f"least(min({neighbour_key}), {self_key}).node")
        levels.append(
            materialize(edges.groupBy("src").agg(representative).toDF("node", "group"))
        )
        previous_edges = edges
        contracted = relabel_edges(edges, levels[-1]).filter("src != dst").distinct()
        edges, edge_count = materialize_with_count(contracted)
        release_tables(previous_edges)
        if not edge_count:
            return resolve_final_groups(levels)


def find_account_rings(
    ledger: DataFrame, accounts: DataFrame, alerted: DataFrame
) -> DataFrame:
    """Assign each of the distinct ``accounts`` to a ring: a component of the payments among them."""
    prefiltered = bloom_prefilter(
        bloom_prefilter(ledger, accounts.toDF("from_acct")), accounts.toDF("to_acct")
    )
    edges = build_payment_edges(prefiltered)
    for endpoint, column in (("src", "from_acct"), ("dst", "to_acct")):
        hot_keys = HotKeys(ledger.select(column))
        edges = lookup_join(
            edges, accounts.toDF(endpoint), endpoint, "left_semi", hot_keys
        )
    components = find_connected_components(edges).toDF("acct", "group")
    members = accounts.join(components, "acct", "left").withColumn(
        "group", F.coalesce("group", "acct")
    )
    return join_group_summary(members, alerted, "ring")


def _propagate_pivot_labels(edges: DataFrame, pivots: DataFrame) -> DataFrame:
    """Label each node with the smallest pivot that reaches it (``down``) and it reaches (``up``)."""
    # Even node IDs encode the forward graph and odd IDs the reverse, so one traversal covers both.
    doubled_edges = edges.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    seeds = pivots.selectExpr(
        "explode(array(2 * node, 2 * node + 1)) AS node", "node AS value"
    )
    labels = spread(doubled_edges, seeds).selectExpr(
        "node DIV 2 AS node", "node % 2 AS way", "value"
    )
    return labels.groupBy("node").agg(
        F.expr("min(value) FILTER (WHERE way = 0) AS down"),
        F.expr("min(value) FILTER (WHERE way = 1) AS up"),
    )


def _find_cycle_candidates(edges: DataFrame) -> DataFrame:
    """Return nodes with both incoming and outgoing edges, as only these can be on a cycle."""
    return compute_degrees(edges).filter("outgoing > 0 AND incoming > 0")


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components (SCCs) of materialized edges as ``(node, group)``.

    Every node on a cycle is included; other nodes may be omitted.

    Pivot IDs are propagated forwards and backwards. A node with the same label in both directions
    belongs to that pivot's SCC, and an edge whose endpoints have different labels is in no SCC and
    is dropped. The first iteration uses a single high-degree pivot, which removes the giant
    component in one cheap traversal. Later iterations use every remaining node as a pivot.
    """
    pivot_order = [
        F.expr("-floor(log2(least(outgoing, incoming)))"),
        F.xxhash64("node"),
        "node",
    ]
    node_ids = add_row_numbers(_find_cycle_candidates(edges), pivot_order, "id").select(
        "node", "id"
    )
    edges = materialize(relabel_edges(edges, node_ids))
    pivots = node_ids.filter("id = 1").selectExpr("id AS node")
    component_dfs = []
    while True:
        labels = materialize(_propagate_pivot_labels(edges, pivots))
        component_dfs.append(
            labels.filter("down = up").selectExpr("node AS id", "down AS group")
        )
        unresolved_edges = join_node_attributes(edges, labels, "left").filter(
            "src_down <=> dst_down AND src_up <=> dst_up AND (src_down = src_up) IS NOT TRUE"
        )
        edges, edge_count = materialize_with_count(
            unresolved_edges.select("src", "dst")
        )
        if not edge_count:
            return (
                reduce(DataFrame.union, component_dfs)
                .join(node_ids, "id")
                .select("node", "group")
            )
        edges = materialize(
            join_node_attributes(edges, _find_cycle_candidates(edges).select("node"))
        )
        pivots = compute_degrees(edges).select("node")


def find_circular_flows(ledger: DataFrame, alerted: DataFrame) -> DataFrame:
    """Return each account on a payment cycle, with a summary of its strongly connected component."""
    members = find_strongly_connected_components(
        materialize(build_payment_edges(ledger))
    ).toDF("acct", "group")
    return join_group_summary(members, alerted, "group").filter("group_size > 1")
