"""Data quality checks on the ledger and account lists, to review before relying on a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning
from ledgerlens.functions.catalog import DIMENSIONS
from ledgerlens.operators.features import clean_transfer_details
from ledgerlens.operators.filters import bloom_prefilter
from ledgerlens.operators.relations import deduplicate_with_counts
from ledgerlens.schema import (
    ALERT,
    LIST_NAMES,
    PREDICT,
    TRANSFER_COLUMNS,
    require_columns,
)
from ledgerlens.sources.literals import create_literal_df


def get_account_presence(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Return per-list row counts and ``has_transfers`` for each listed account, including null."""
    require_columns(ledger, TRANSFER_COLUMNS, "the ledger")
    endpoints = ledger.select(
        F.explode(F.array("from_acct", "to_acct")).alias("acct")
    ).dropna()
    occurrences = lists.unionByName(
        bloom_prefilter(endpoints, lists.select("acct")), allowMissingColumns=True
    )
    presence = occurrences.groupBy("acct").agg(
        *(F.count_if(F.col("list_name") == name).alias(name) for name in LIST_NAMES),
        F.max(F.col("list_name").isNull()).alias("has_transfers"),
    )
    return presence.filter(f"{ALERT} + {PREDICT} > 0")


def get_trainable_accounts(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Return ``(label, acct)`` for the positives and candidates without computing features."""
    active_accounts = get_account_presence(ledger, lists).filter("has_transfers")
    labelled = active_accounts.selectExpr(
        f"stack(2, 1, {ALERT}, 0, {PREDICT}) AS (label, listings)", "acct"
    )
    return labelled.filter("listings > 0").drop("listings")


def audit_account_lists(ledger: DataFrame, lists: DataFrame) -> DataFrame:
    """Report each list's duplicates, overlap and activity, and whether training is possible."""

    def build_list_metrics(name: str) -> Column:
        is_listed = f"acct IS NOT NULL AND {name} > 0"
        return F.expr(f"""struct(
                '{name}' AS list_name,
                coalesce(sum({name}), 0) AS list_rows,
                coalesce(sum({name}) FILTER (WHERE acct IS NULL), 0) AS null_rows,
                count_if({is_listed}) AS accounts,
                count_if({is_listed} AND {name} > 1) AS repeated_accounts,
                count_if({is_listed} AND {ALERT} > 0 AND {PREDICT} > 0) AS on_both_lists,
                count_if({is_listed} AND has_transfers) AS with_transfers
            ) AS of_{name}""")

    summary = get_account_presence(ledger, lists).agg(
        *map(build_list_metrics, LIST_NAMES)
    )
    return summary.selectExpr(
        f"inline(array(of_{ALERT}, of_{PREDICT}))",
        f"of_{ALERT}.with_transfers BETWEEN 1 AND of_{PREDICT}.with_transfers AS trainable",
    )


def _is_unknown_value(column_name: str) -> Column:
    """Return whether a ledger column holds a value that no feature recognizes."""
    value = F.col(column_name)
    if column_name == "txn_time":
        return ~cleaning.is_time_of_day(value)
    if column_name == "channel_type":
        value = cleaning.normalize_channel(value)
    known_values = next(
        (dim.values for dim in DIMENSIONS if dim.column == column_name), None
    )
    return F.lit(False) if known_values is None else ~value.isin(*known_values)


def audit_column_values(ledger: DataFrame) -> DataFrame:
    """Count the distinct transfers with a missing or unknown value in each ledger column."""
    require_columns(ledger, TRANSFER_COLUMNS, "the ledger")

    def build_column_checks(name: str) -> list[Column]:
        value = cleaning.nan_to_null(F.col(name)) if name == "txn_amt" else F.col(name)
        return [
            F.lit(name),
            value.isNull(),
            F.when(_is_unknown_value(name), value.cast("string")),
        ]

    stack_args = (
        expr for name in TRANSFER_COLUMNS for expr in build_column_checks(name)
    )
    stacked = F.stack(F.lit(len(TRANSFER_COLUMNS)), *stack_args)
    check_columns = stacked.alias("column_name", "missing", "unknown")
    check_results = deduplicate_with_counts(ledger).select(check_columns, "copies")
    value_counts = check_results.groupBy("column_name", "missing", "unknown").agg(
        F.count("*").alias("transfers"), F.sum("copies").alias("copies")
    )
    audit = value_counts.groupBy("column_name").agg(
        F.expr("sum(transfers) AS transfer_count"),
        F.expr("sum(copies - transfers) AS repeated_rows"),
        F.expr("sum(transfers) FILTER (WHERE missing) AS missing_count"),
        F.expr("sum(transfers) FILTER (WHERE unknown IS NOT NULL) AS unknown_count"),
        F.expr(
            "min_by(unknown, struct(-transfers, unknown)) FILTER (WHERE unknown IS NOT NULL)"
        ).alias("top_unknown"),
    )
    columns_df = create_literal_df(
        ledger.sparkSession, zip(TRANSFER_COLUMNS), "column_name string"
    )
    return columns_df.join(audit, "column_name", "left").fillna(0)


def compute_category_drift(ledger: DataFrame) -> DataFrame:
    """Compute each dimension's weekly total variation distance from its overall distribution.

    Values that no feature recognizes are grouped into one additional category.
    """
    transfers = ledger.dropna(subset=["txn_date"]).distinct()
    cleaned = clean_transfer_details(
        transfers.withColumn("week_no", cleaning.day_to_week(F.col("txn_date")))
    )
    stack_args = ", ".join(
        f"'{dim.name}', coalesce(array_position(array{dim.values}, {dim.column}), 0)"
        for dim in DIMENSIONS
    )
    stack_sql = f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, category)"
    counts = (
        cleaned.selectExpr("week_no", stack_sql)
        .groupBy("week_no", "dimension", "category")
        .count()
    )
    shares = counts.selectExpr(
        "*",
        "count / sum(count) OVER (PARTITION BY dimension, week_no) AS in_week",
        "sum(count) OVER (PARTITION BY dimension, category)"
        " / sum(count) OVER (PARTITION BY dimension) AS overall",
    )
    # Both distributions sum to 1, so half the L1 distance equals the sum of positive differences.
    return shares.groupBy("week_no", "dimension").agg(
        F.sum("count").alias("txn_count"),
        F.expr("sum(greatest(in_week - overall, 0)) AS drift"),
    )
