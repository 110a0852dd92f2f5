"""The four relations between a listed account S and the ledger's transfers.

=============  ==================================================================================
``FROM``       S is the payer.
``TO``         S is the payee.
``FROM_NEXT``  The payer is an account that S paid on any day.
``TO_BEFORE``  The payee is an account that S paid and that is on the same list. In ``upstream``
               mode, the payee is any account that paid S.
=============  ==================================================================================

Every relation selects all transfers on one ``side`` (paid or received) of some account ``via``. A
*link* maps S and a flag to a ``(via, side)`` join key, and a *leg* is a transfer keyed by one of its
two accounts. The view joins links to legs. Statistics avoid that join by pre-aggregating the legs,
so a hub with m transfers and k listed payers costs m + k rows rather than m * k.

Rows that match on all ledger columns are duplicates of one transfer. Null accounts never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.tallies import FeatureAggregator, quote_identifier
from ledgerlens.operators.filters import can_prefilter, bloom_prefilter, get_unseen_rows
from ledgerlens.operators.grouping import (
    preaggregate_hot_keys,
    split_by_hot_keys,
    sum_duplicates,
)
from ledgerlens.operators.joins import HotKeys, fanout_join, lookup_join, repeat_rows
from ledgerlens.operators.lists import count_account_listings
from ledgerlens.schema import (
    DETAIL_COLUMNS,
    LISTED_PAYEE,
    TO_BEFORE_MODES,
    TRANSFER_COLUMNS,
    VIEW_COLUMNS,
    InputError,
    require_columns,
)
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.stored_table import StoredTable

PAID = "paid"
RECEIVED = "received"
LEG_KEY = ["via", "side"]
SEED_COLUMNS = ["list_name", "acct", "listings"]


def explode_legs(transfers: DataFrame, *columns: str | Column) -> DataFrame:
    """Unpivot each transfer into ``(via, side, *columns)`` rows for its non-null payer and payee."""
    leg_keys = F.expr(
        f"stack(2, from_acct, '{PAID}', to_acct, '{RECEIVED}') AS (via, side)"
    )
    return transfers.select(leg_keys, *columns).filter(F.col("via").isNotNull())


def _join_counterparties(
    ledger: DataFrame, seeds: DataFrame, account_col: str, counterparty_col: str
) -> DataFrame:
    """Join each seed account to its distinct counterparties, returned in column ``via``."""
    pairs = ledger.select(
        F.col(account_col).alias("acct"), F.col(counterparty_col).alias("via")
    ).dropna()
    pairs = bloom_prefilter(pairs, seeds.select("acct")).distinct()
    return lookup_join(pairs, seeds, "acct", hot=HotKeys(ledger.select(account_col)))


def _explode_links(
    df: DataFrame, keep_cols: Sequence[str], via_col: str, flags_expr: str
) -> DataFrame:
    """Emit one link to the account in ``via_col`` for each flag in the SQL array ``flags_expr``."""
    side_expr = f"IF(flag IN ('FROM', 'FROM_NEXT'), '{PAID}', '{RECEIVED}') AS side"
    flagged = df.selectExpr(
        *keep_cols, f"explode({flags_expr}) AS flag", f"{via_col} AS via"
    )
    return flagged.selectExpr("*", side_expr)


def build_self_links(seeds: DataFrame) -> DataFrame:
    """Build the seed accounts' ``FROM`` and ``TO`` links, which do not depend on any transfer."""
    return _explode_links(seeds, seeds.columns, "acct", "array('FROM', 'TO')")


def build_payee_links(payees: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Build a ``FROM_NEXT`` link per payee ``via``, plus a ``TO_BEFORE`` link if ``payee_listed``."""
    flags_expr = "IF(payee_listed, array('FROM_NEXT', 'TO_BEFORE'), array('FROM_NEXT'))"
    return _explode_links(payees, keep_cols, "via", flags_expr)


def build_neighbour_links(
    ledger: DataFrame, seeds: DataFrame, to_before: str = LISTED_PAYEE
) -> DataFrame:
    """Build ``FROM_NEXT`` and ``TO_BEFORE`` links for seeds from ``count_account_listings``."""
    if to_before not in TO_BEFORE_MODES:
        raise InputError(f"to_before must be one of {', '.join(TO_BEFORE_MODES)}")
    payees = _join_counterparties(ledger, seeds, "from_acct", "to_acct")
    if to_before == LISTED_PAYEE:
        payees = with_payee_listed(
            payees, "via", seeds, HotKeys(ledger.select("to_acct"))
        )
        return build_payee_links(payees, seeds.columns)
    payers = _join_counterparties(ledger, seeds, "to_acct", "from_acct")
    return _explode_links(
        payees, seeds.columns, "via", "array('FROM_NEXT')"
    ).unionByName(_explode_links(payers, seeds.columns, "via", "array('TO_BEFORE')"))


def collect_list_memberships(
    seeds: DataFrame, account_col: str, lists_col: str
) -> DataFrame:
    """Return each listed account as ``account_col``, with its sorted list names in ``lists_col``."""
    grouped = seeds.groupBy(F.col("acct").alias(account_col))
    return grouped.agg(F.sort_array(F.collect_set("list_name")).alias(lists_col))


def with_payee_listed(
    pairs: DataFrame, payee_col: str, seeds: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Add ``payee_listed``: whether the payee is on the list that the row belongs to."""
    joined = lookup_join(
        pairs,
        collect_list_memberships(seeds, payee_col, "payee_lists"),
        payee_col,
        "left",
        hot_keys,
    )
    is_listed = F.coalesce(
        F.array_contains("payee_lists", F.col("list_name")), F.lit(False)
    )
    return joined.withColumn("payee_listed", is_listed).drop("payee_lists")


def build_relation_links(
    ledger: DataFrame, lists: DataFrame, to_before: str = LISTED_PAYEE
) -> DataFrame:
    """Build and materialize ``(list_name, acct, listings, flag, via, side)`` for all four relations."""
    require_columns(ledger, TRANSFER_COLUMNS, "the ledger")
    seeds = count_account_listings(lists)
    return materialize(
        build_self_links(seeds).unionByName(
            build_neighbour_links(ledger, seeds, to_before)
        )
    )


def find_new_links(
    transfers: DataFrame,
    seeds: DataFrame,
    links_table: StoredTable,
    to_before: str = LISTED_PAYEE,
) -> DataFrame:
    """Return the links that new transfers add to ``links_table``, which may be empty."""
    candidate_links = build_neighbour_links(transfers, seeds, to_before)
    if not links_table.batches():
        return build_self_links(seeds).unionByName(candidate_links)
    candidate_links = materialize(candidate_links)
    return get_unseen_rows(candidate_links, links_table.read(near=candidate_links))


def _get_identity_columns(ledger: DataFrame) -> list[Column]:
    """Return the columns that distinguish transfers with identical detail columns."""
    other_cols = [name for name in ledger.columns if name.lower() not in DETAIL_COLUMNS]
    return [
        F.col(quote_identifier(name)).alias(f"identity_{n}")
        for n, name in enumerate(other_cols)
    ]


def get_linked_legs(ledger: DataFrame, links: DataFrame) -> DataFrame:
    """Return the legs of deduplicated transfers that match the links, and possibly others.

    ``copies`` is the number of ledger rows per leg. Columns beyond the standard ten are part of the
    deduplication key but are dropped from the output.
    """
    identity_cols = _get_identity_columns(ledger)
    filter_keys = links.select(*LEG_KEY)
    if can_prefilter(filter_keys):
        legs = bloom_prefilter(
            explode_legs(ledger, *DETAIL_COLUMNS, *identity_cols), filter_keys
        )
        # Co-locate an account's legs in one partition so a later aggregation shuffles a single row.
        hot_legs, regular_legs = split_by_hot_keys(
            legs, LEG_KEY, HotKeys(explode_legs(ledger))
        )
        deduplicated = deduplicate_with_counts(
            regular_legs.repartition(*LEG_KEY)
        ).union(deduplicate_with_counts(hot_legs))
        return deduplicated.select(*LEG_KEY, *DETAIL_COLUMNS, "copies")
    transfers = deduplicate_with_counts(
        ledger.select("from_acct", "to_acct", *DETAIL_COLUMNS, *identity_cols)
    )
    return explode_legs(transfers, *DETAIL_COLUMNS, "copies")


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return df.groupBy(*map(quote_identifier, df.columns)).agg(
        F.count("*").alias("copies")
    )


def build_view_rows(ledger: DataFrame, links: DataFrame, *extra_cols: str) -> DataFrame:
    """Join links to the ledger to build view rows, repeated per listing of each link's account.

    ``extra_cols`` names additional link or leg columns to keep.
    """
    pair_cols = ["from_acct", "to_acct"]
    transfers = ledger.select(
        *pair_cols,
        *DETAIL_COLUMNS,
        *_get_identity_columns(ledger),
        F.expr("1L AS copies"),
    )
    transfers = preaggregate_hot_keys(transfers, pair_cols, "copies")
    legs = bloom_prefilter(
        explode_legs(transfers, *transfers.drop(*pair_cols).columns),
        links.select(*LEG_KEY),
    )
    repeated_links = repeat_rows(links, "listings")
    joined = fanout_join(
        repeated_links,
        legs,
        LEG_KEY,
        explode_legs(ledger),
        lambda df: sum_duplicates(df, "copies"),
    )
    view_cols = (F.col(name).alias(name.upper()) for name in VIEW_COLUMNS)
    return joined.select("list_name", *view_cols, *extra_cols)


def build_relation_view(
    ledger: DataFrame, lists: DataFrame, to_before: str = LISTED_PAYEE
) -> DataFrame:
    """Build one row per list row, flag and related transfer, with the ten upper-case view columns.

    Transfers that differ only in their accounts are kept and appear as duplicate rows.
    """
    return build_view_rows(ledger, build_relation_links(ledger, lists, to_before))


def aggregate_over_links(
    links: DataFrame,
    leg_aggs: DataFrame,
    aggregator: FeatureAggregator,
    group_cols: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Merge ``(via, side)`` aggregates into view aggregates per ``(list_name, acct, *group_cols)``."""
    joined = lookup_join(links, leg_aggs, LEG_KEY, hot=hot_keys)
    return (
        joined.groupBy(*SEED_COLUMNS, *group_cols)
        .agg(*aggregator.merged("listings"))
        .drop("listings")
    )
