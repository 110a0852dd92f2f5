"""Pregel-style propagation of minimum values along graph edges until convergence."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.filters import can_prefilter, bloom_prefilter
from ledgerlens.operators.joins import IterativeLookupJoin, lookup_join
from ledgerlens.operators.sizes import has_small_inputs
from ledgerlens.sources.storage import materialize, materialize_with_count

# Payment networks are shallow, so only long chains are still active after this many steps.
_STEPS_BEFORE_SHORTCUTS = 18
_STEPS_BETWEEN_SHORTCUTS = 2


@dataclass(frozen=True)
class PropagationRule:
    """SQL expressions that define how values propagate along edges.

    Attributes:
        offer: the message an edge sends to its ``dst`` given the ``value`` of its ``src``, or null.
        shortcut: an expression for each extra edge column, used to merge two consecutive edges.
            The first edge's columns are in the struct ``first``; the second's are unqualified.
        passable: whether a value can traverse both of those edges in sequence.
        improvable: whether an edge could still lower the current ``value`` of its ``dst``.
            ``least`` is the minimum value in the frontier.
        usable: whether a value of ``least`` or more could traverse an edge.
    """

    offer: str = "value"
    shortcut: Mapping[str, str] = field(default_factory=dict)
    passable: str = "true"
    improvable: str = "least < value"
    usable: str = "true"


def spread(
    edges: DataFrame, seeds: DataFrame, rule: PropagationRule = PropagationRule()
) -> DataFrame:
    """Return ``(node, value)`` with the minimum value at each node reachable from ``seeds``.

    ``edges`` should already be materialized. Only nodes that improved in one step send messages in
    the next. There is no step limit, and shortcut edges allow chains of any length to be traversed
    in a logarithmic number of steps.
    """
    frontier = materialize(seeds)
    visited_dfs = [frontier]
    num_steps = _STEPS_BEFORE_SHORTCUTS
    while True:
        with IterativeLookupJoin(edges, "src") as edge_lookup:
            for _ in range(num_steps):
                messages = edge_lookup.join(frontier.toDF("src", "value"))
                messages = messages.selectExpr(
                    "dst AS node", f"{rule.offer} AS offer"
                ).dropna()
                frontier, improved_count = materialize_with_count(
                    _filter_improving_messages(messages, visited_dfs)
                )
                if not improved_count:
                    return _min_value_per_node(visited_dfs)
                visited_dfs.append(frontier)
        visited_dfs = [materialize(_min_value_per_node(visited_dfs))]
        num_steps = _STEPS_BETWEEN_SHORTCUTS
        edges_with_values = lookup_join(
            edges, visited_dfs[0].toDF("dst", "value"), "dst", "left"
        )
        edges_with_values = edges_with_values.crossJoin(
            F.broadcast(frontier.agg(F.min("value").alias("least")))
        )
        active_edges = edges_with_values.filter(
            f"value IS NULL OR {rule.improvable}"
        ).filter(rule.usable)
        edges = materialize(active_edges.drop("value", "least").distinct())
        edges = materialize(_add_shortcut_edges(edges, frontier, rule))


def _min_value_per_node(visited_dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, visited_dfs)
        .groupBy("node")
        .agg(F.min("value").alias("value"))
    )


def _filter_improving_messages(
    messages: DataFrame, visited_dfs: list[DataFrame]
) -> DataFrame:
    """Return each node's minimum message if the node is unvisited or the message lowers its value.

    A large visited set is prefiltered to the message recipients to reduce the shuffle.
    """
    visited = reduce(DataFrame.union, visited_dfs)
    if not has_small_inputs(visited) and can_prefilter(visited_dfs[-1]):
        messages = materialize(
            messages.groupBy("node").agg(F.min("offer").alias("offer"))
        )
        visited = bloom_prefilter(visited, messages.select("node"))
    combined = messages.unionByName(visited, allowMissingColumns=True)
    minimums = combined.groupBy("node").agg(
        F.expr("min(offer) AS offer"), F.expr("min(value) AS value")
    )
    return minimums.filter("value IS NULL OR offer < value").selectExpr(
        "node", "offer AS value"
    )


def _add_shortcut_edges(
    edges: DataFrame, frontier: DataFrame, rule: PropagationRule
) -> DataFrame:
    """Rewire the outgoing edges of each node with in-degree 1 to start at its predecessor.

    This pointer jumping halves every chain without increasing the edge count. Frontier nodes keep
    their edges because they still have messages to send.
    """
    chain_nodes = edges.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("incoming"), F.first(F.struct(*edges.columns)).alias("first")
    )
    chain_nodes = chain_nodes.filter("incoming = 1").join(frontier, "node", "left_anti")
    joined = lookup_join(
        edges, chain_nodes.selectExpr("node AS src", "first"), "src", "left"
    )
    rewired_edges = joined.filter(f"first IS NULL OR ({rule.passable})").selectExpr(
        "coalesce(first.src, src) AS src",
        "dst",
        *(
            f"IF(first IS NULL, {name}, {sql}) AS {name}"
            for name, sql in rule.shortcut.items()
        ),
    )
    return rewired_edges.filter("src != dst")
