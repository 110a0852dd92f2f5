"""A suffix array with its longest common prefixes, over many sequences, in built-in functions.

The input has one row ``(key, at, symbol)`` per position ``at`` of the sequence ``key``. A missing
position ends the suffixes before it, so symbols that are known to occur only once can be left out.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.ordering import add_row_numbers
from ledgerlens.sources.storage import materialize, materialize_with_count


def _position_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("at")


def _lead(column: str, step: int) -> Column:
    """A column's value ``step`` positions on, or null if the sequence ends before."""
    unbroken = F.lead("at", step).over(_position_window()) == F.col("at") + step
    return F.when(unbroken, F.lead(column, step).over(_position_window()))


def _rank_suffixes(symbols: DataFrame) -> DataFrame:
    """``(key, at, ranks)``, where the arrays ``ranks`` sort as the suffixes do.

    Entry n of ``ranks`` orders the prefixes of 2^n symbols, and comes from sorting the pairs of
    ranks of their two halves. A suffix is settled, and gets no more entries, once its prefix is
    unique or is all of it. A sequence leaves the loop with its last open suffix.
    """
    rows = symbols.selectExpr("key", "at", "array(symbol) AS ranks", "true AS open")
    settled, step = [], 1
    while True:
        rest = F.when(F.col("open"), F.coalesce(_lead("ranks", step), F.array()))
        goes_on = F.max("open").over(Window.partitionBy("key"))
        paired, remaining = materialize_with_count(
            rows.withColumn("rest", rest).withColumn("goes_on", goes_on), "open"
        )
        settled.append(paired.filter("NOT goes_on").select("key", "at", "ranks"))
        if not remaining:
            return reduce(DataFrame.union, settled)
        halves = ["ranks", "rest"]
        prefixes = paired.filter("open").groupBy(halves).count()
        in_order = prefixes.repartitionByRange(*halves).sortWithinPartitions(halves)
        names = materialize(
            in_order.withColumn("rank", F.monotonically_increasing_id())
        )
        renamed = lookup_join(paired.filter("open"), names, halves).selectExpr(
            "key",
            "at",
            "array_append(ranks, rank) AS ranks",
            "count > 1 AND size(rest) > 0 AS open",
        )
        waiting = paired.filter("goes_on AND NOT open").select(renamed.columns)
        rows, step = renamed.union(waiting), 2 * step


def _find_first_mismatches(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """``(key, at, exact)``: the first step below ``most``, if any, at which a pair differs."""
    step = F.expr("explode(sequence(least, most - 1))")
    steps = pairs.filter("least < most").withColumn("step", step)
    sides = steps.selectExpr(
        "key AS own_key",
        "at AS own_at",
        "step",
        "stack(2, key, at + step, other.key, other.at + step) AS (key, at)",
    )
    compared = (
        sides.join(symbols.select("key", "at", "symbol"), ["key", "at"])
        .groupBy(F.col("own_key").alias("key"), F.col("own_at").alias("at"), "step")
        .agg(F.expr("min(symbol) != max(symbol) AS differs"))
    )
    return (
        compared.filter("differs")
        .groupBy("key", "at")
        .agg(F.min("step").alias("exact"))
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """``(key, at, size, place, lcp)`` for every suffix in a stored table of distinct positions.

    ``place`` numbers the suffixes from 1 in the order of their long symbols, equal ones by
    position. ``lcp`` counts the symbols that a suffix shares with the one placed before it.

    Different suffixes that agree in n ranks share from 2^(n-1) to 2^n - 1 symbols, and only the
    positions in between are compared. Neighbours that follow equal symbols need no comparison: they
    share one symbol less than the suffixes starting there. That leaves O(n log n) comparisons in
    all (Karkkainen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    unbroken = Window.partitionBy("key", "stretch")
    ranked = _rank_suffixes(symbols).withColumns(
        {
            "before": _lead("ranks", -1)[0],
            "stretch": F.col("at") - F.row_number().over(_position_window()),
        }
    )
    sized = ranked.withColumn(
        "size", F.max("at").over(unbroken) - F.col("at") + 1
    ).drop("stretch")
    placed = add_row_numbers(sized, [F.col("ranks")[0], "ranks", "key", "at"], "place")
    earlier = placed.selectExpr(
        "place + 1 AS place", "struct(* EXCEPT (place)) AS other"
    )
    bound = "shiftleft(1L, size(filter(zip_with(ranks, other.ranks, (a, b) -> a = b), x -> x)))"
    pairs = materialize(
        placed.join(earlier, "place", "left")
        .withColumn(
            "bound", F.expr(f"IF(ranks = other.ranks, 2L * size, coalesce({bound}, 1))")
        )
        .selectExpr(
            "key",
            "at",
            "size",
            "struct(other.key, other.at) AS other",
            "place",
            "bound DIV 2 AS least",
            "least(bound - 1, size, other.size) AS most",
            "(before = other.before AND bound > 1) IS TRUE AS implied",
        )
    )
    measured = pairs.join(
        _find_first_mismatches(pairs.filter("NOT implied"), symbols),
        ["key", "at"],
        "left",
    )
    end = F.max(F.expr("IF(implied, NULL, at + coalesce(exact, most))")).over(
        _position_window()
    )
    return measured.select(
        "key", "at", "size", "place", (end - F.col("at")).alias("lcp")
    )
