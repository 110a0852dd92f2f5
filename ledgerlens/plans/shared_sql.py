"""Shared SQL fragments for the reference statements defined alongside the queries.

The reference SQL implements each definition directly, for example by building the full relation
view, so it shares no optimizations with the Spark code that is validated against it.
"""

from collections.abc import Sequence

from ledgerlens.functions.catalog import DIMENSIONS, get_selected_features

NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
VALID_TIME_EXPR = r"""(
    regexp_full_match(txn_time, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
    AND try_cast(split_part(txn_time, ':', 1) AS INT) <= 23
    AND try_cast(split_part(txn_time, ':', 2) AS INT) <= 59
    AND try_cast(split_part(txn_time, ':', 3) AS INT) <= 59)"""
HOUR_EXPR = f"CASE WHEN {VALID_TIME_EXPR} THEN try_cast(split_part(txn_time, ':', 1) AS INT) ELSE -1 END"
CHANNEL_EXPR = (
    "if(regexp_full_match(channel_type, '0[0-9]'), channel_type[2], channel_type)"
)
AMOUNT_EXPR = "CASE WHEN NOT isnan(txn_amt) THEN txn_amt END"
WEEK_EXPR = "(floor((txn_date - 1) / 7) + 1)::INT"

TRANSFERS_CTE = "transfers AS (SELECT DISTINCT * FROM acct_transaction)"
DELIVERED_CTE = "delivered AS (SELECT DISTINCT * EXCLUDE (record_id, delivery_day) FROM txn_delivery)"
ALERTED_CTE = "alerted AS (SELECT DISTINCT acct FROM acct_alert WHERE acct IS NOT NULL)"
LISTS_CTE = """lists AS (
    SELECT 'alert' AS list_name, acct FROM acct_alert
    UNION ALL SELECT 'predict', acct FROM acct_predict),
seeds AS (SELECT DISTINCT * FROM lists WHERE acct IS NOT NULL)"""
TIMED_TRANSFERS_CTE = f"""timed AS (
    SELECT from_acct, to_acct,
           txn_date::BIGINT * 86400 + try_cast(split_part(txn_time, ':', 1) AS BIGINT) * 3600
           + try_cast(split_part(txn_time, ':', 2) AS BIGINT) * 60
           + try_cast(split_part(txn_time, ':', 3) AS BIGINT) AS moment
    FROM transfers WHERE txn_date IS NOT NULL AND {VALID_TIME_EXPR})"""

AMOUNT_STATS_EXPRS = f"""
    avg({AMOUNT_EXPR}) AS txn_amt_mean, coalesce(stddev_samp({AMOUNT_EXPR}), 0) AS txn_amt_std,
    max({AMOUNT_EXPR}) AS txn_amt_max, min({AMOUNT_EXPR}) AS txn_amt_min"""
ACTIVITY_STATS_EXPRS = f"""
    count(*) AS total_txn_count, {AMOUNT_STATS_EXPRS},
    max(txn_date::DOUBLE) AS txn_date_max, min(txn_date::DOUBLE) AS txn_date_min,
    txn_date_max - txn_date_min AS txn_date_range,
    CASE WHEN txn_date_range = 0 THEN count(*) ELSE count(*) / (txn_date_range + 1e-6) END
        AS txn_frequency"""
FEATURE_EXPRS = ACTIVITY_STATS_EXPRS + "".join(
    f""",
    count(*) FILTER ({dim.column} = {value!r}) AS {dim.feature(value, "count")},
    count(*) FILTER ({dim.column} = {value!r}) / count(*) AS {dim.feature(value, "ratio")}"""
    for dim in DIMENSIONS
    for value in dim.values
)


def build_view_query(
    transfers: str = "transfers", lists: str = "lists", upstream: bool = False
) -> str:
    """Build the relation view query, with the account that each transfer joined on in ``via``."""
    pairs_subquery = (
        f"(SELECT DISTINCT from_acct AS payer, to_acct AS payee FROM {transfers})"
    )
    if upstream:
        to_before_joins = f"JOIN {pairs_subquery} ON payee = l.acct JOIN {transfers} t ON t.to_acct = payer"
    else:
        to_before_joins = f"""JOIN {pairs_subquery} ON payer = l.acct
            JOIN seeds s ON s.acct = payee AND s.list_name = l.list_name
            JOIN {transfers} t ON t.to_acct = payee"""
    joins_by_flag = {
        "FROM": f"JOIN {transfers} t ON t.from_acct = l.acct",
        "TO": f"JOIN {transfers} t ON t.to_acct = l.acct",
        "FROM_NEXT": f"JOIN {pairs_subquery} ON payer = l.acct JOIN {transfers} t ON t.from_acct = payee",
        "TO_BEFORE": to_before_joins,
    }
    return "\nUNION ALL ".join(
        f"""SELECT l.list_name, '{flag}' AS flag, l.acct, t.* EXCLUDE (from_acct, to_acct),
                   t.{"from" if flag.startswith("FROM") else "to"}_acct AS via
            FROM {lists} l {joins}"""
        for flag, joins in joins_by_flag.items()
    )


def build_cleaning_query(source_table: str, textual: bool = False) -> str:
    """Build a query that cleans view rows and casts them to the model input types."""
    numeric_casts = "".join(
        f", if(regexp_full_match({name}, {NUMBER_PATTERN}), try_cast({name} AS DOUBLE), NULL) AS {name}"
        for name in ("txn_amt", "txn_date")
    )
    return f"""SELECT * RENAME (txn_time AS txn_hour) FROM (SELECT * REPLACE (
        {HOUR_EXPR} AS txn_time, coalesce(currency_type, 'UNK') AS currency_type,
        {CHANNEL_EXPR} AS channel_type {numeric_casts if textual else ""}) FROM {source_table})"""


def build_uppercase_aliases(columns: Sequence[str]) -> str:
    """Build a select list that aliases each column to its uppercase name."""
    return ", ".join(f'{name} AS "{name.upper()}"' for name in columns)


VIEWS_CTES = f"{TRANSFERS_CTE}, {LISTS_CTE}, views AS ({build_view_query()})"
MATRIX_CTES = f"""{VIEWS_CTES},
features AS (SELECT list_name, acct, {FEATURE_EXPRS} FROM ({build_cleaning_query("views")}) GROUP BY list_name, acct),
matrix AS (
    SELECT (list_name = 'alert')::INT AS label, acct,
           {", ".join(f"coalesce({name}, 0)::DOUBLE AS {name}" for name in get_selected_features())}
    FROM features)"""
