"""Queries that compute account features from transfers and profile those features."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.catalog import ALL_FEATURES, DIMENSIONS, get_selected_features
from ledgerlens.learning import diagnostics
from ledgerlens.learning.matrix import build_matrix_from_ledger, build_matrix_from_views
from ledgerlens.operators import features
from ledgerlens.plans import shared_sql as sql
from ledgerlens.plans.bank import BankTables
from ledgerlens.schema import FLAGS
from ledgerlens.settings import ScoringSettings

_BRANCH_VIEW_TABLE = "branch_view"
_ACCOUNT_KEY = ["list_name", "acct"]


def account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 121 features for each listed account, aggregated across its four relations."""
    bank = BankTables(spark, data_dir)
    return features.compute_ledger_features(bank.ledger, bank.lists)


ACCOUNT_FEATURES_SQL = f"WITH {sql.MATRIX_CTES} SELECT * FROM features"


def account_features_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the 121 features of each of the four relations into columns, filling nulls with 0."""
    bank = BankTables(spark, data_dir)
    flag_features = features.compute_ledger_features(
        bank.ledger, bank.lists, by_flag=True
    )
    return features.pivot_flag_features(flag_features, _ACCOUNT_KEY, FLAGS)


_PIVOT_COLUMNS_SQL = ", ".join(
    f"coalesce(max({name}) FILTER (flag = '{flag}'), 0) AS {flag}_{name}"
    for flag in FLAGS
    for name in ALL_FEATURES
)
ACCOUNT_FEATURES_BY_FLAG_SQL = f"""
WITH {sql.VIEWS_CTES}
SELECT list_name, acct, {_PIVOT_COLUMNS_SQL} FROM (
    SELECT list_name, acct, flag, {sql.FEATURE_EXPRS}
    FROM ({sql.build_cleaning_query("views")}) GROUP BY list_name, acct, flag)
GROUP BY list_name, acct
"""


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default model input: label, account and 88 zero-filled features sorted by name."""
    bank = BankTables(spark, data_dir)
    return build_matrix_from_ledger(bank.ledger, bank.lists).as_columns()


MODEL_MATRIX_SQL = f"WITH {sql.MATRIX_CTES} SELECT * FROM matrix"


def clean_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a branch's string-typed view rows and cast them to the model input types."""
    return features.clean_transfer_details(
        BankTables(spark, data_dir).table(_BRANCH_VIEW_TABLE)
    )


CLEAN_VIEW_ROWS_SQL = sql.build_cleaning_query(_BRANCH_VIEW_TABLE, textual=True)


def one_hot_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical columns of a branch's view using the observed values."""
    return features.one_hot_encode(
        BankTables(spark, data_dir).table(_BRANCH_VIEW_TABLE), ["line_no"]
    )


ONE_HOT_VIEW_ROWS_SQL = f"""
WITH named AS (
    SELECT line_no, unnest([{", ".join(f"'{dim.name}_' || {dim.column}" for dim in DIMENSIONS)}]) AS name
    FROM ({CLEAN_VIEW_ROWS_SQL})),
numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY name) - 1)::INT AS n FROM named WHERE name IS NOT NULL)
SELECT line_no, (SELECT max(n) + 1 FROM numbered) AS indicator_count,
       list(n ORDER BY n) AS active_indexes, list(name ORDER BY n) AS active_names
FROM numbered GROUP BY line_no
"""


def view_flag_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the flags in a branch's view and mark those that a per-flag model would use."""
    return features.summarize_flags(
        BankTables(spark, data_dir).table(_BRANCH_VIEW_TABLE)
    )


VIEW_FLAG_CENSUS_SQL = """
SELECT *, EXISTS (
    FROM branch_view v WHERE v.list_name = 'alert' AND acct IS NOT NULL AND upper(v.flag) = c.flag
) AS used_by_model
FROM (SELECT list_name, upper(flag) AS flag, count(*) AS row_count,
             count(DISTINCT acct) AS account_count
      FROM branch_view GROUP BY ALL) c
"""


def discovered_flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-zero per-flag features of a view whose flags are not known in advance."""
    view = BankTables(spark, data_dir).table(_BRANCH_VIEW_TABLE)
    flag_features = features.compute_view_features(view, _ACCOUNT_KEY, by_flag=True)
    return features.to_sparse_flag_features(flag_features, _ACCOUNT_KEY)


DISCOVERED_FLAG_FEATURES_SQL = f"""
SELECT list_name, acct, flag || '_' || name AS feature, feature_value FROM (
    UNPIVOT (
        SELECT list_name, acct, upper(flag) AS flag, {sql.FEATURE_EXPRS}
        FROM ({CLEAN_VIEW_ROWS_SQL}) WHERE acct IS NOT NULL AND flag IS NOT NULL GROUP BY 1, 2, 3)
    ON COLUMNS(* EXCLUDE (list_name, acct, flag)) INTO NAME name VALUE feature_value)
WHERE feature_value <> 0
"""


def aligned_flag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-flag feature matrix for both classes, aligned to the alert list's flags.

    The ordered feature names are in the metadata of the ``features`` column.
    """
    view = BankTables(spark, data_dir).table(_BRANCH_VIEW_TABLE)
    return build_matrix_from_views(
        view, ScoringSettings(by_flag=True)
    ).with_names_attached()


ALIGNED_FLAG_MATRIX_SQL = f"""
WITH usable AS (SELECT * FROM branch_view WHERE acct IS NOT NULL AND flag IS NOT NULL),
layout AS (
    SELECT flag || '_' || unnest({list(get_selected_features())}) AS feature
    FROM (SELECT DISTINCT upper(flag) AS flag FROM usable WHERE list_name = 'alert')),
cells AS (
    SELECT *, unnest((SELECT list(feature) FROM layout)) AS feature
    FROM (SELECT DISTINCT list_name, acct FROM usable WHERE list_name IN ('alert', 'predict')))
SELECT (list_name = 'alert')::INT AS label, acct,
       list(coalesce(feature_value, 0) ORDER BY feature) AS features
FROM cells LEFT JOIN ({DISCOVERED_FLAG_FEATURES_SQL}) USING (list_name, acct, feature)
GROUP BY list_name, acct
"""


def class_feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model feature across classes to reveal predictive features or label leakage."""
    bank = BankTables(spark, data_dir)
    return diagnostics.class_contrast(build_matrix_from_ledger(bank.ledger, bank.lists))


_UNPIVOTED_FEATURES_CTE = "cells AS (UNPIVOT matrix ON COLUMNS(* EXCLUDE (label, acct)) INTO NAME feature VALUE v)"
CLASS_FEATURE_CONTRAST_SQL = f"""
WITH {sql.MATRIX_CTES}, {_UNPIVOTED_FEATURES_CTE}
SELECT feature, avg(v) FILTER (label = 1) AS alert_mean, avg(v) FILTER (label = 0) AS predict_mean,
       median(v) FILTER (label = 1) AS alert_median, median(v) FILTER (label = 0) AS predict_median,
       count(*) FILTER (label = 1 AND abs(v) > 1e-9) AS alert_nonzero,
       count(*) FILTER (label = 0 AND abs(v) > 1e-9) AS predict_nonzero
FROM cells GROUP BY feature
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations; redundant features dilute each other's importance."""
    bank = BankTables(spark, data_dir)
    return diagnostics.correlations(build_matrix_from_ledger(bank.ledger, bank.lists))


FEATURE_CORRELATIONS_SQL = f"""
WITH {sql.MATRIX_CTES}, {_UNPIVOTED_FEATURES_CTE}
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM cells a JOIN cells b USING (label, acct) WHERE a.feature < b.feature GROUP BY 1, 2
"""
