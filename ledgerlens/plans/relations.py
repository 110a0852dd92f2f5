"""Queries on the relations between listed accounts and ledger transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.catalog import AMOUNT_FEATURES
from ledgerlens.jobs.export_views import export_views
from ledgerlens.operators import relation_reports, timeline
from ledgerlens.operators.features import compute_ledger_features
from ledgerlens.operators.lists import add_account_ordinals
from ledgerlens.operators.relations import (
    get_linked_legs,
    build_relation_links,
    build_relation_view,
)
from ledgerlens.plans import shared_sql as sql
from ledgerlens.plans.bank import BankTables
from ledgerlens.schema import ALERT, PREDICT, UPSTREAM, VIEW_COLUMNS


def export_relation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the direct and neighbouring transfers of both account lists and return the rows."""
    bank = BankTables(spark, data_dir)
    return export_views(spark, *bank.job_inputs, bank.output_dir("views")).rows


EXPORT_RELATION_VIEWS_SQL = f"""
WITH {sql.VIEWS_CTES} SELECT list_name, {sql.build_uppercase_aliases(VIEW_COLUMNS)} FROM views
"""


def relation_view_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the views with ``TO_BEFORE`` as an upstream hop: transfers to an account's payers."""
    bank = BankTables(spark, data_dir)
    return build_relation_view(bank.ledger, bank.lists, UPSTREAM)


RELATION_VIEW_UPSTREAM_SQL = f"""
WITH {sql.TRANSFERS_CTE}, {sql.LISTS_CTE}
SELECT list_name, {sql.build_uppercase_aliases(VIEW_COLUMNS)} FROM ({sql.build_view_query(upstream=True)})
"""


def relation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transfer count and amount statistics per listed account and relation."""
    bank = BankTables(spark, data_dir)
    features = compute_ledger_features(
        bank.ledger, bank.lists, by_flag=True, dimensions=()
    )
    return features.select(
        "list_name", "acct", "flag", "total_txn_count", *AMOUNT_FEATURES
    )


RELATION_SUMMARY_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT list_name, acct, flag, count(*) AS total_txn_count, {sql.AMOUNT_STATS_EXPRS}
FROM views GROUP BY list_name, acct, flag
"""


def relation_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each relation before and after deduplicating transfers."""
    bank = BankTables(spark, data_dir)
    links = build_relation_links(bank.ledger, bank.lists)
    return relation_reports.compute_relation_sizes(
        links, get_linked_legs(bank.ledger, links)
    )


RELATION_DEDUP_AUDIT_SQL = f"""
WITH {sql.VIEWS_CTES}, raw_views AS ({sql.build_view_query("acct_transaction")}),
relations AS (
    SELECT list_name, unnest(['FROM', 'TO', 'FROM_NEXT', 'TO_BEFORE']) AS flag
    FROM (VALUES ('alert'), ('predict')) names(list_name))
SELECT *, rows_before - rows_after AS rows_removed FROM (
    SELECT list_name, flag,
           (SELECT count(*) FROM raw_views v WHERE v.list_name = r.list_name AND v.flag = r.flag)
               AS rows_before,
           (SELECT count(*) FROM views v WHERE v.list_name = r.list_name AND v.flag = r.flag)
               AS rows_after
    FROM relations r)
"""


def relation_fanout_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 neighbours per list and relation by number of view rows contributed."""
    bank = BankTables(spark, data_dir)
    return relation_reports.find_fanout_hubs(
        bank.ledger, build_relation_links(bank.ledger, bank.lists)
    )


RELATION_FANOUT_HUBS_SQL = f"""
WITH {sql.TRANSFERS_CTE}, {sql.LISTS_CTE},
paid AS (
    SELECT list_name, to_acct AS neighbour, count(*) AS list_rows
    FROM lists JOIN (SELECT DISTINCT from_acct, to_acct FROM transfers) ON from_acct = acct
    GROUP BY ALL),
loads AS (
    SELECT paid.*, 'FROM_NEXT' AS flag, count(*) AS transfer_count
    FROM paid JOIN transfers ON from_acct = neighbour GROUP BY ALL
    UNION ALL
    SELECT paid.*, 'TO_BEFORE', count(*)
    FROM paid JOIN transfers ON to_acct = neighbour
    JOIN seeds ON seeds.list_name = paid.list_name AND seeds.acct = neighbour GROUP BY ALL)
SELECT list_name, flag, neighbour,
       row_number() OVER (
           PARTITION BY list_name, flag ORDER BY list_rows * transfer_count DESC, neighbour
       )::INT AS hub_rank,
       list_rows, transfer_count, list_rows * transfer_count AS view_rows
FROM loads QUALIFY hub_rank <= 100
"""


def seed_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each list row a surrogate key: its row number within the list, ordered by account."""
    bank = BankTables(spark, data_dir)
    alerts, roster = (
        add_account_ordinals(accounts).select(F.lit(list_name).alias("list_name"), "*")
        for list_name, accounts in ((ALERT, bank.alerts), (PREDICT, bank.roster))
    )
    return alerts.unionByName(roster)


SEED_ORDINALS_SQL = f"""
WITH {sql.LISTS_CTE}
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY acct NULLS LAST) AS group_p,
       acct
FROM lists
"""


def listed_account_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers involving a listed account, keeping payer and payee for investigators."""
    bank = BankTables(spark, data_dir)
    return relation_reports.get_listed_transfers(bank.ledger, bank.lists)


LISTED_ACCOUNT_TRANSFERS_SQL = f"""
WITH {sql.TRANSFERS_CTE}, {sql.LISTS_CTE}
SELECT list_name, bool_or(as_payer) AS payer_listed, bool_or(NOT as_payer) AS payee_listed,
       * EXCLUDE (list_name, as_payer)
FROM (SELECT list_name, true AS as_payer, t.* FROM transfers t JOIN seeds ON acct = from_acct
      UNION ALL SELECT list_name, false, t.* FROM transfers t JOIN seeds ON acct = to_acct)
GROUP BY ALL
"""


def seed_payee_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the (listed account, payee) pairs that define the two neighbour relations."""
    bank = BankTables(spark, data_dir)
    return relation_reports.summarize_payee_pairs(bank.ledger, bank.lists)


SEED_PAYEE_PAIRS_SQL = f"""
WITH {sql.TRANSFERS_CTE}, {sql.LISTS_CTE}
SELECT s.list_name, s.acct, to_acct AS payee, p.acct IS NOT NULL AS payee_listed,
       count(*) AS transfer_count, min(txn_date) AS first_day, max(txn_date) AS last_day
FROM seeds s JOIN transfers ON from_acct = s.acct
LEFT JOIN seeds p ON p.list_name = s.list_name AND p.acct = to_acct
WHERE to_acct IS NOT NULL GROUP BY ALL
"""


def bankwide_relation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity statistics across all four relations for every account, including hubs."""
    return relation_reports.compute_bankwide_activity(
        BankTables(spark, data_dir).ledger
    )


BANKWIDE_RELATION_STATS_SQL = f"""
WITH {sql.TRANSFERS_CTE},
seeds AS (
    SELECT DISTINCT 'all' AS list_name, unnest([from_acct, to_acct]) AS acct FROM transfers)
SELECT acct, {sql.ACTIVITY_STATS_EXPRS} FROM ({sql.build_view_query(lists="seeds")}) GROUP BY acct
"""


def weekly_account_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each listed account's relations by week to expose spikes hidden in the totals."""
    bank = BankTables(spark, data_dir)
    return timeline.compute_weekly_stats(bank.ledger, bank.lists)


WEEKLY_ACCOUNT_STATS_SQL = f"""
WITH {sql.VIEWS_CTES},
weeks AS (
    SELECT list_name, acct, flag, {sql.WEEK_EXPR} AS week_no, count(*) AS txn_count,
           avg({sql.AMOUNT_EXPR}) AS txn_amt_mean, max({sql.AMOUNT_EXPR}) AS txn_amt_max
    FROM views WHERE txn_date IS NOT NULL GROUP BY ALL)
SELECT w.*, coalesce(p.txn_count, 0) AS previous_count,
       w.txn_count / sum(w.txn_count) OVER (PARTITION BY w.list_name, w.acct, w.flag) AS week_share
FROM weeks w LEFT JOIN weeks p
    ON (p.list_name, p.acct, p.flag, p.week_no) = (w.list_name, w.acct, w.flag, w.week_no - 1)
"""


def stats_before_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time relation statistics for each alerted account before its first alert."""
    bank = BankTables(spark, data_dir)
    return timeline.compute_pre_alert_stats(bank.ledger, bank.alerts)


STATS_BEFORE_ALERT_SQL = f"""
WITH {sql.TRANSFERS_CTE},
cutoffs AS (SELECT acct, min(alert_date) AS cutoff_day FROM acct_alert GROUP BY acct),
payees AS (
    SELECT DISTINCT acct, cutoff_day, to_acct AS payee
    FROM cutoffs JOIN transfers ON from_acct = acct AND txn_date < cutoff_day),
related AS (
    SELECT acct, 'FROM' AS flag, cutoff_day, t.* FROM cutoffs JOIN transfers t ON from_acct = acct
    UNION ALL SELECT acct, 'TO', cutoff_day, t.* FROM cutoffs JOIN transfers t ON to_acct = acct
    UNION ALL SELECT acct, 'FROM_NEXT', cutoff_day, t.*
    FROM payees JOIN transfers t ON from_acct = payee
    UNION ALL SELECT p.acct, 'TO_BEFORE', p.cutoff_day, t.*
    FROM payees p JOIN transfers t ON to_acct = payee
    JOIN cutoffs c ON c.acct = payee AND c.cutoff_day <= p.cutoff_day)
SELECT acct, flag, cutoff_day, count(*) AS txn_count,
       avg({sql.AMOUNT_EXPR}) AS txn_amt_mean, max({sql.AMOUNT_EXPR}) AS txn_amt_max
FROM related WHERE txn_date < cutoff_day GROUP BY ALL
"""


def onward_transfers_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payee's outgoing transfers, overall and after the listed account first paid it."""
    bank = BankTables(spark, data_dir)
    return timeline.compute_onward_timing(bank.ledger, bank.lists)


ONWARD_TRANSFERS_IN_TIME_SQL = f"""
WITH {sql.TRANSFERS_CTE}, {sql.LISTS_CTE}, {sql.TIMED_TRANSFERS_CTE},
pairs AS (
    SELECT list_name, acct, to_acct AS payee, min(moment) AS first_paid
    FROM seeds JOIN timed ON from_acct = acct AND to_acct <> acct GROUP BY ALL)
SELECT list_name, acct, payee, first_paid, count(moment) AS onward_total,
       count(*) FILTER (moment > first_paid) AS onward_after,
       count(*) FILTER (moment - first_paid BETWEEN 1 AND 86400) AS onward_within_day,
       min(moment - first_paid) FILTER (moment > first_paid) AS wait_seconds
FROM pairs LEFT JOIN timed ON from_acct = payee GROUP BY list_name, acct, payee, first_paid
"""
