"""Data quality queries that validate the inputs before a run."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.catalog import DIMENSIONS
from ledgerlens.operators import audits
from ledgerlens.plans import shared_sql as sql
from ledgerlens.plans.bank import BankTables
from ledgerlens.schema import TRANSFER_COLUMNS


def check_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both lists for duplicates, overlap, inactive accounts and class balance feasibility."""
    bank = BankTables(spark, data_dir)
    return audits.audit_account_lists(bank.ledger, bank.lists)


CHECK_TRAINING_INPUTS_SQL = f"""
WITH {sql.LISTS_CTE},
marked AS (
    SELECT *, 1 AS one, count(*) OVER (PARTITION BY list_name, acct) > 1 AS repeated,
           count(DISTINCT list_name) OVER (PARTITION BY acct) = 2 AS on_both,
           acct IN (SELECT unnest([from_acct, to_acct]) FROM acct_transaction) AS active
    FROM lists),
figures AS (
    SELECT list_name, count(one) AS list_rows, count(one) - count(acct) AS null_rows,
           count(DISTINCT acct) AS accounts,
           count(DISTINCT acct) FILTER (repeated) AS repeated_accounts,
           count(DISTINCT acct) FILTER (on_both) AS on_both_lists,
           count(DISTINCT acct) FILTER (active) AS with_transfers
    FROM (VALUES ('alert'), ('predict')) names(list_name) LEFT JOIN marked USING (list_name)
    GROUP BY list_name)
SELECT *, (SELECT with_transfers FROM figures WHERE list_name = 'alert')
    BETWEEN 1 AND (SELECT with_transfers FROM figures WHERE list_name = 'predict') AS trainable
FROM figures
"""


def ledger_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and values unknown to the feature catalog in each ledger column."""
    return audits.audit_column_values(BankTables(spark, data_dir).ledger)


_KNOWN_VALUE_PREDICATES = {
    dim.column: f"{dim.column} IN {dim.values}" for dim in DIMENSIONS
} | {
    "channel_type": "regexp_full_match(channel_type, '0?[1-7]|99|UNK')",
    "txn_time": sql.VALID_TIME_EXPR,
}
LEDGER_VALUE_AUDIT_SQL = f"WITH {sql.TRANSFERS_CTE}" + "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS transfer_count,
           (SELECT count(*) FROM acct_transaction) - count(*) AS repeated_rows,
           count(*) - count({sql.AMOUNT_EXPR if name == "txn_amt" else name}) AS missing_count,
           count(*) FILTER (NOT {_KNOWN_VALUE_PREDICATES.get(name, "true")}) AS unknown_count,
           (SELECT {name}::VARCHAR FROM transfers WHERE NOT {_KNOWN_VALUE_PREDICATES.get(name, "true")}
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_unknown
    FROM transfers
    """ for name in TRANSFER_COLUMNS)


def weekly_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift from the overall code and hour distributions, as a retraining signal."""
    return audits.compute_category_drift(BankTables(spark, data_dir).ledger)


_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT {sql.WEEK_EXPR} AS week_no, '{dim.name}' AS dimension,
               CASE WHEN {dim.column} IN {dim.values} THEN {dim.column}::VARCHAR ELSE 'other' END
                   AS category
        FROM dated""" for dim in DIMENSIONS
)
WEEKLY_CATEGORY_DRIFT_SQL = f"""
WITH {sql.TRANSFERS_CTE},
dated AS (SELECT * FROM ({sql.build_cleaning_query("transfers")}) WHERE txn_date IS NOT NULL),
cells AS ({_CATEGORIES_SQL}),
weeks AS (SELECT week_no, dimension, count(*) AS txn_count FROM cells GROUP BY ALL),
usual AS (
    SELECT dimension, category, count(*) / (SELECT count(*) FROM dated) AS usual_share
    FROM cells GROUP BY dimension, category),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
SELECT week_no, dimension, txn_count,
       sum(abs(coalesce(n, 0) / txn_count - usual_share)) / 2 AS drift
FROM weeks JOIN usual USING (dimension) LEFT JOIN counts USING (week_no, dimension, category)
GROUP BY week_no, dimension, txn_count
"""
