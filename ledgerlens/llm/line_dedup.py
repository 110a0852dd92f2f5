"""Deduplicate runs of lines across a corpus, keeping the first occurrence.

Each document is encoded as a sequence of line ids. In the suffix array of these sequences, suffixes
that start with the same run of lines form a longest common prefix (LCP) interval. Its minimum LCP is
the length of the maximal run they all share, and its earliest position is the occurrence to keep.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.documents import document_key, merge_spans
from ledgerlens.llm.suffix_array import build_suffix_array
from ledgerlens.operators.joins import HotKeys, lookup_join
from ledgerlens.operators.ordering import add_running_totals
from ledgerlens.sources.storage import materialize

MIN_LINES = 3
MIN_CHARS = 40

_WHITESPACE = " \t\r\n"
# Blank lines do not count as separate lines: they stay attached to the preceding line.
_LINE_BREAK_PATTERN = r"\n(?=[ \t\r]*+[^\n])"


def _split_lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), _LINE_BREAK_PATTERN)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``(row_no, key, at, chars, high, low)`` per line, with a 128-bit hash in two columns."""
    keyed_df = docs.select(
        F.monotonically_increasing_id().alias("row_no"), document_key(), "text"
    )
    lines = keyed_df.select(
        "row_no", "key", F.posexplode(_split_lines("text")).alias("at", "line")
    )
    return lines.withColumn("line", F.btrim("line", F.lit(_WHITESPACE))).selectExpr(
        "* EXCEPT (line)",
        "length(line) AS chars",
        "xxhash64(line) AS high",
        "xxhash64(1, line) AS low",
    )


def _find_repeated_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines that occur more than once, with their line id as ``symbol``.

    Unique lines can be dropped because a repeated run cannot contain one.
    """
    hash_cols = ["high", "low"]
    non_empty_df = lines.filter("chars > 0")
    repeated_df = non_empty_df.groupBy(hash_cols).count().filter("count > 1")
    line_ids = materialize(
        repeated_df.select(*hash_cols, F.monotonically_increasing_id().alias("symbol"))
    )
    return materialize(lookup_join(non_empty_df, line_ids, hash_cols).drop(*hash_cols))


def _find_duplicate_runs(lines: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return ``(key, at, run_lines)`` for all but the first occurrence of each qualifying run.

    Only LCP intervals up to depth ``min_lines`` are needed: deeper intervals are nested inside
    them, so their duplicates are already covered.
    """
    depths = range(1, min_lines + 1)
    line_window = Window.partitionBy("row_no").orderBy("at")
    run_chars = F.array(
        *(
            F.sum("chars").over(line_window.rowsBetween(0, depth - 1))
            for depth in depths
        )
    )
    suffixes = (
        build_suffix_array(lines.selectExpr("row_no AS key", "at", "symbol"))
        .withColumnRenamed("key", "row_no")
        .join(
            lines.select("row_no", "at", "key", run_chars.alias("chars")),
            ["row_no", "at"],
        )
    )
    start_flags = {
        f"interval_{depth}": (F.col("lcp") < depth).cast("long") for depth in depths
    }
    members = (
        materialize(add_running_totals(suffixes, ["place"], start_flags))
        .select("*", F.posexplode(F.array(*start_flags)).alias("above", "interval"))
        .filter(
            f"above < size AND (above + 1 = {min_lines} OR chars[above] >= {min_chars})"
        )
        .selectExpr(
            "key", "at", "above", "interval", "IF(lcp > above, lcp, NULL) AS shared"
        )
    )
    intervals = members.groupBy("interval", "above").agg(
        F.min("shared").alias("run_lines"), F.min(F.struct("key", "at")).alias("first")
    )
    occurrences = lookup_join(
        members, intervals.filter("run_lines IS NOT NULL"), ["interval", "above"]
    )
    return occurrences.filter("struct(key, at) != first").select(
        "key", "at", "run_lines"
    )


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``(doc_id, text, n_lines, removed)`` for each ``(doc_id, text)`` row.

    A line is removed if it belongs to a run of at least ``min_lines`` lines or ``min_chars``
    characters that also starts earlier in this document or in one with a smaller id. Short lines
    that repeat by chance are therefore kept, as is the first occurrence of every line. ``removed``
    holds the maximal zero-based, half-open ranges of removed lines.

    Lines are trimmed before comparison, and blank lines belong to the preceding line. Null text
    stays null, and both null and empty text have zero lines. Rows with the same id and text are
    treated as one document: they get identical results and are not duplicates of each other.
    """
    if min_lines < 1:
        raise ValueError("a run has at least one line")
    hashed_df = materialize(_hash_lines(docs))
    duplicate_runs = _find_duplicate_runs(
        _find_repeated_lines(hashed_df), min_lines, min_chars
    )
    span = F.expr("struct(bigint(at) AS start, at + run_lines AS end)")
    removed_spans = duplicate_runs.groupBy("key").agg(
        merge_spans(F.collect_set(span)).alias("removed")
    )

    hot_keys = HotKeys(hashed_df.filter("at = 0").select("key"))
    joined_df = lookup_join(
        docs.select(document_key(), "text"), removed_spans, "key", "left", hot_keys
    )
    retained_slices = F.zip_with(
        F.expr("array_prepend(removed.end, 0L)"),
        F.expr("array_append(removed.start, bigint(size(lines)))"),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    deduped_text = F.array_join(F.flatten(retained_slices), "\n")
    return joined_df.withColumn("lines", _split_lines("text")).select(
        "key.doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.expr("bigint(IF(text != '', size(lines), 0)) AS n_lines"),
        F.expr("coalesce(removed, array()) AS removed"),
    )
