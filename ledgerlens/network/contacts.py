"""Neighbourhood analysis for listed accounts: alerted contacts and short payment cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.network.edges import (
    build_weighted_edges,
    compute_degrees,
    join_node_attributes,
)
from ledgerlens.operators.filters import bloom_prefilter
from ledgerlens.operators.joins import (
    NO_HOT_KEYS,
    HotKeys,
    fanout_join,
    lookup_join,
    add_membership_flag,
)
from ledgerlens.sources.storage import materialize


def compute_alert_exposure(
    ledger: DataFrame, accounts: DataFrame, alerted: DataFrame
) -> DataFrame:
    """Compute exposure to alerted accounts for each of the distinct ``accounts``.

    A contact is *shared* if it has an alerted contact other than the account itself. This is derived
    from a single count per contact, which avoids a self-join on the contacts of high-degree nodes.
    """
    edges = materialize(build_weighted_edges(ledger))
    stack_sql = "stack(2, src, dst, transfers, 0L, dst, src, 0L, transfers)"
    adjacency = edges.selectExpr(f"{stack_sql} AS (acct, contact, sent, received)")
    hot_keys = HotKeys(adjacency.select("acct"))
    alerted_edges = lookup_join(adjacency, alerted, "acct", "left_semi", hot_keys)
    alert_counts = alerted_edges.groupBy("contact").agg(
        F.count_distinct("acct").alias("alerts_near")
    )

    account_flags = add_membership_flag(
        accounts, "acct", alerted, "itself_alerted", NO_HOT_KEYS
    )
    contacts = bloom_prefilter(adjacency, accounts).groupBy("acct", "contact")
    contacts = contacts.agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received")
    )
    contacts = lookup_join(contacts, account_flags, "acct", hot=hot_keys)
    contacts = add_membership_flag(contacts, "contact", alerted, "alerted", hot_keys)
    metrics = (
        lookup_join(contacts, alert_counts, "contact", "left", hot_keys)
        .groupBy("acct")
        .agg(
            F.expr("count(*) AS contact_count"),
            F.expr("count_if(alerted) AS alerted_contacts"),
            F.expr("count_if(alerts_near > int(itself_alerted)) AS shared_contacts"),
            F.expr("sum(sent) FILTER (WHERE alerted) AS sent_to_alerted"),
            F.expr("sum(received) FILTER (WHERE alerted) AS received_from_alerted"),
        )
    )
    return accounts.join(metrics, "acct", "left").fillna(0)


def find_short_cycles(
    ledger: DataFrame, listed: DataFrame, alerted: DataFrame
) -> DataFrame:
    """Find all payment cycles of two or three accounts that include a listed account.

    Each cycle is enumerated only from its lowest-degree account, by checking whether one of its
    higher-degree payees pays one of its higher-degree payers. This avoids a cross product of a
    hub's neighbours and bounds the candidates per account by the number of edges in the graph.
    """
    edges = materialize(build_weighted_edges(ledger))
    nodes = compute_degrees(edges).filter("outgoing > 0 AND incoming > 0")
    for flag_col, accounts in (("listed", listed), ("alerted", alerted)):
        nodes = add_membership_flag(nodes, "node", accounts, flag_col, NO_HOT_KEYS)
    nodes = nodes.selectExpr(
        "node", "outgoing + incoming AS degree", "listed", "alerted"
    )
    enriched_edges = materialize(join_node_attributes(edges, materialize(nodes)))
    is_ascending = F.expr("(src_degree, src) < (dst_degree AS src_degree, dst AS src)")
    out_edges = enriched_edges.filter(is_ascending).selectExpr(
        "src AS low",
        "dst AS src",
        "transfers AS leaving",
        "src_listed OR dst_listed AS listed_early",
        "int(src_alerted) + int(dst_alerted) AS alerted_early",
    )
    in_edges = enriched_edges.filter(~is_ascending).selectExpr(
        "dst AS low",
        "src AS dst",
        "transfers AS returning",
        "src_listed",
        "src_alerted",
    )
    paths = fanout_join(out_edges, in_edges, ["low"]).filter(
        "listed_early OR src_listed"
    )
    two_cycles = paths.filter("src = dst").selectExpr(
        "array(low, src) AS cycle", "alerted_early", "least(leaving, returning)"
    )
    triangles = lookup_join(
        paths.filter("src != dst"), edges, ["src", "dst"]
    ).selectExpr(
        "array(low, src, dst) AS cycle",
        "alerted_early + int(src_alerted) AS alerted_count",
        "least(leaving, transfers, returning) AS weakest_link",
    )
    canonical_cycle_sql = "slice(cycle || cycle, int(array_position(cycle, array_min(cycle))), size(cycle))"
    return triangles.union(two_cycles).selectExpr(
        *(f"get({canonical_cycle_sql}, {i}) AS acct_{i + 1}" for i in range(3)),
        "alerted_count",
        "weakest_link",
    )
