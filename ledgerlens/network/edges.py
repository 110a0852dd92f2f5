"""Helpers for building a directed graph from the ledger and summarising account groups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.grouping import split_by_hot_keys
from ledgerlens.operators.joins import (
    NO_HOT_KEYS,
    HotKeys,
    lookup_join,
    add_membership_flag,
)
from ledgerlens.sources.storage import materialize


def filter_inter_account_transfers(ledger: DataFrame) -> DataFrame:
    """Return ledger rows between two different, non-null accounts."""
    return ledger.filter("from_acct != to_acct")


def build_payment_edges(ledger: DataFrame) -> DataFrame:
    """Return distinct ``(src, dst)`` edges from payer to payee, excluding self-loops."""
    return (
        filter_inter_account_transfers(ledger)
        .selectExpr("from_acct AS src", "to_acct AS dst")
        .distinct()
    )


def aggregate_by_account_pair(
    transfers: DataFrame,
    aggregations: Sequence[Column],
    extra_keys: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate transfers and aggregate them by ``(from_acct, to_acct, *extra_keys)``.

    Deduplication and aggregation share one shuffle, except for hot keys too large for one task.
    """
    pair_keys = ["from_acct", "to_acct"]
    hot_rows, regular_rows = split_by_hot_keys(transfers, pair_keys)
    parts = (
        df.distinct().groupBy(*pair_keys, *extra_keys)
        for df in (regular_rows.repartition(*pair_keys), hot_rows)
    )
    return reduce(DataFrame.union, (part.agg(*aggregations) for part in parts))


def build_weighted_edges(ledger: DataFrame) -> DataFrame:
    """Return the edges of ``build_payment_edges`` with a count of distinct ``transfers`` on each."""
    return aggregate_by_account_pair(
        filter_inter_account_transfers(ledger), [F.count("*")]
    ).toDF("src", "dst", "transfers")


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    attribute_cols = edges.drop("src", "dst").columns
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *attribute_cols
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's out-degree and in-degree as ``(node, outgoing, incoming)``."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, leaves)")
    return endpoints.groupBy("node").agg(
        F.expr("count_if(leaves) AS outgoing"),
        F.expr("count_if(NOT leaves) AS incoming"),
    )


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join node columns onto materialized edges as ``src_<column>`` and ``dst_<column>``."""
    joined = edges
    for endpoint in ("src", "dst"):
        prefixed_nodes = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        joined = lookup_join(
            joined, prefixed_nodes, endpoint, how, HotKeys(edges.select(endpoint))
        )
    return joined


def relabel_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Relabel the endpoints of materialized edges using a two-column mapping of old to new ID."""
    attribute_cols = edges.drop("src", "dst").columns
    joined = join_node_attributes(edges, node_mapping.toDF("node", "name"))
    return joined.selectExpr("src_name AS src", "dst_name AS dst", *attribute_cols)


def resolve_final_groups(levels: list[DataFrame]) -> DataFrame:
    """Map each node to its final group by composing successive ``(node, group)`` mappings."""
    result = levels[-1]
    for level in reversed(levels[:-1]):
        joined = lookup_join(level, result.toDF("group", "merged"), "group", "left")
        result = joined.selectExpr("node", "coalesce(merged, group) AS group")
    return result


def summarise_groups(members: DataFrame, alerted: DataFrame, prefix: str) -> DataFrame:
    """Return each group's minimum account (as ``<prefix>_id``), size and alerted account count."""
    return (
        add_membership_flag(members, "acct", alerted, "alerted", NO_HOT_KEYS)
        .groupBy("group")
        .agg(
            F.min("acct").alias(f"{prefix}_id"),
            F.count("*").alias(f"{prefix}_size"),
            F.count_if("alerted").alias("alerted_count"),
        )
    )


def join_group_summary(
    members: DataFrame, alerted: DataFrame, prefix: str
) -> DataFrame:
    """Join each ``(acct, group)`` row to its group's summary and drop the ``group`` column."""
    members = materialize(members)
    return lookup_join(
        members, summarise_groups(members, alerted, prefix), "group"
    ).drop("group")
