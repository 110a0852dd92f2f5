"""Transformations that prepare account lists for other operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import add_row_numbers
from ledgerlens.schema import ALERT, PREDICT, require_columns
from ledgerlens.sources.storage import materialize


def tag_account_list(accounts: DataFrame, list_name: str) -> DataFrame:
    """Return ``(list_name, acct)`` for every row of one list, including duplicates and nulls."""
    require_columns(accounts, ["acct"], f"the {list_name} list")
    return accounts.select(F.lit(list_name).alias("list_name"), "acct")


def union_account_lists(alerts: DataFrame, roster: DataFrame) -> DataFrame:
    """Union the alert list and the roster as ``(list_name, acct)`` rows."""
    return tag_account_list(alerts, ALERT).unionByName(
        tag_account_list(roster, PREDICT)
    )


def count_account_listings(lists: DataFrame) -> DataFrame:
    """Count the rows per list and non-null account, returning ``(list_name, acct, listings)``."""
    non_null_accounts = lists.filter(F.col("acct").isNotNull())
    return non_null_accounts.groupBy("list_name", "acct").agg(
        F.count("*").alias("listings")
    )


def get_distinct_accounts(accounts: DataFrame) -> DataFrame:
    """Return the distinct non-null accounts."""
    return accounts.select("acct").dropna().distinct()


def add_account_ordinals(accounts: DataFrame) -> DataFrame:
    """Return ``(group_p, acct)``, numbering the list rows in account order with nulls last."""
    # The tie-breaker lets a heavily duplicated account span several range partitions. It is
    # materialized first so that a retried task cannot assign a row to a different partition.
    with_tiebreaker = materialize(
        accounts.select("acct", F.monotonically_increasing_id().alias("tie"))
    )
    order_by = [F.asc_nulls_last("acct"), "tie"]
    return add_row_numbers(with_tiebreaker, order_by, "group_p").select(
        "group_p", "acct"
    )
