"""Queries over the settings and scores saved by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.jobs import results
from ledgerlens.operators import ranking
from ledgerlens.operators.lists import get_distinct_accounts
from ledgerlens.operators.ordering import get_top_n
from ledgerlens.operators.relation_reports import build_case_files
from ledgerlens.plans import shared_sql as sql
from ledgerlens.plans.bank import BankTables
from ledgerlens.schema import ALERT
from ledgerlens.settings import ScoringSettings
from ledgerlens.sources.storage import materialize

TOP_N = ScoringSettings.top_n

_RUN_SCORES_TABLE = "run_scores"
_VALID_SCORES_CTES = """valid AS (
    SELECT DISTINCT * FROM run_scores WHERE acct IS NOT NULL AND probability BETWEEN 0 AND 1),
placed AS (
    SELECT *,
           row_number() OVER (PARTITION BY run_timestamp ORDER BY probability DESC, acct) AS place
    FROM valid)"""


def log_run_parameters(
    spark: SparkSession,
    data_dir: str,
    timestamp: str = "20310105_060000",
    output_dir: str = "reviews/current",
) -> DataFrame:
    """Record a run with the default settings and return the updated run log."""
    bank = BankTables(spark, data_dir)
    run_log = results.RunLog(spark, bank.output_dir("runs"))
    run_log.add_history(bank.table("run_params"))
    run_log.record(ScoringSettings(), output_dir, timestamp)
    return run_log.read()


LOG_RUN_PARAMETERS_SQL = """
SELECT * FROM run_params WHERE run_timestamp <> '20310105_060000'
UNION ALL
SELECT '20310105_060000', 'no', 240, 240, 'reviews/current',
       true, false, true, true, true, true, true, true, false
"""


def blend_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each account's score across the saved runs and label the top 240 as positive."""
    return ranking.blend_scores(
        BankTables(spark, data_dir).table(_RUN_SCORES_TABLE), TOP_N
    )


BLEND_RUN_SCORES_SQL = f"""
WITH {_VALID_SCORES_CTES}
SELECT *, (row_number() OVER (ORDER BY probability DESC, acct) <= 240)::INT AS label FROM (
    SELECT acct, count(*) AS run_count, avg(v.probability) AS probability,
           min(v.probability) AS probability_min, max(v.probability) AS probability_max
    FROM valid v GROUP BY acct)
"""


def export_blended_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the blended scores to the roster and write the two result files in roster order."""
    bank = BankTables(spark, data_dir)
    submission = materialize(
        ranking.build_blended_submission(
            bank.table(_RUN_SCORES_TABLE), bank.roster, TOP_N
        )
    )
    output_dir = bank.output_dir("blend")
    results.write_submission(
        submission, "roster_position", output_dir, results.new_timestamp()
    )
    return submission


EXPORT_BLENDED_SUBMISSION_SQL = f"""
SELECT row_number() OVER (ORDER BY line_no) AS roster_position, acct,
       coalesce(probability, 0) AS probability, coalesce(label, 0) AS label
FROM acct_predict LEFT JOIN ({BLEND_RUN_SCORES_SQL}) USING (acct)
"""


def submission_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows and the five highest-scoring rows of the blended submission."""
    bank = BankTables(spark, data_dir)
    submission = ranking.build_blended_submission(
        bank.table(_RUN_SCORES_TABLE), bank.roster, TOP_N
    )
    return ranking.build_preview(submission, "roster_position")


SUBMISSION_PREVIEW_SQL = f"""
WITH lines AS ({EXPORT_BLENDED_SUBMISSION_SQL})
SELECT * FROM (
    SELECT 'head' AS preview, roster_position::INT AS preview_rank, * FROM lines
    UNION ALL
    SELECT 'top',
           row_number() OVER (ORDER BY probability DESC, acct NULLS LAST, roster_position)::INT, *
    FROM lines)
WHERE preview_rank <= 5
"""


def run_label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account counts and score statistics per run and label, using each run's top N."""
    bank = BankTables(spark, data_dir)
    return ranking.compute_label_distribution(
        bank.table(_RUN_SCORES_TABLE), bank.table("run_params")
    )


RUN_LABEL_DISTRIBUTION_SQL = f"""
WITH {_VALID_SCORES_CTES}
SELECT run_timestamp, (place <= n_to_predict_positive)::INT AS label, count(*) AS account_count,
       min(probability) AS probability_min, max(probability) AS probability_max,
       avg(probability) AS probability_mean
FROM placed JOIN run_params USING (run_timestamp) GROUP BY ALL
"""


def run_top_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ranking stability between each pair of runs by top-N overlap and score agreement."""
    return ranking.compute_run_agreement(
        BankTables(spark, data_dir).table(_RUN_SCORES_TABLE), TOP_N
    )


RUN_TOP_OVERLAP_SQL = f"""
WITH {_VALID_SCORES_CTES}, runs AS (SELECT DISTINCT run_timestamp AS run_b FROM valid)
SELECT a.run_timestamp AS run_a, run_b, count(b.acct) AS shared_accounts,
       count(*) FILTER (a.place <= 240 AND b.place <= 240) AS shared_top,
       avg(abs(a.probability - b.probability)) AS mean_abs_change,
       nullif(corr(a.probability, b.probability), 'NaN'::DOUBLE) AS correlation
FROM placed a JOIN runs ON a.run_timestamp < run_b
LEFT JOIN placed b ON b.run_timestamp = run_b AND b.acct = a.acct
GROUP BY ALL
"""


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each blended-rank cutoff, evaluated on later alerts."""
    changes = BankTables(spark, data_dir).table("list_changes")
    confirmed_alerts = get_distinct_accounts(
        changes.filter(f"list_name = '{ALERT}' AND change_kind = 'add'")
    )
    return ranking.sweep_cutoffs(blend_run_scores(spark, data_dir), confirmed_alerts)


CUTOFF_SWEEP_SQL = f"""
WITH marked AS (
    SELECT acct, probability, EXISTS (
        FROM list_changes c WHERE c.acct = b.acct AND list_name = 'alert' AND change_kind = 'add'
    ) AS confirmed FROM ({BLEND_RUN_SCORES_SQL}) b),
swept AS (
    SELECT row_number() OVER best AS top_n, acct, probability,
           count(*) FILTER (confirmed) OVER best AS hits, count(*) FILTER (confirmed) OVER () AS k
    FROM marked WINDOW best AS (ORDER BY probability DESC, acct))
SELECT * EXCLUDE (k), hits / top_n AS precision_at_n, hits / nullif(k, 0) AS recall_at_n,
       2 * hits / (top_n + k) AS f1_at_n
FROM swept
"""


def top_account_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each top-N account's transfer counts, main payees and alerted counterparties."""
    bank = BankTables(spark, data_dir)
    top_accounts = get_top_n(
        blend_run_scores(spark, data_dir),
        ranking.get_ranking_order(),
        TOP_N,
        "case_rank",
    )
    return build_case_files(
        top_accounts.select("acct", "case_rank", "probability"),
        bank.ledger,
        bank.alerted,
    )


TOP_ACCOUNT_CASE_FILES_SQL = f"""
WITH {sql.TRANSFERS_CTE}, {sql.ALERTED_CTE},
payees AS (
    SELECT from_acct AS acct, list(to_acct ORDER BY n DESC, to_acct)[:3] AS main_payees
    FROM (SELECT from_acct, to_acct, count(*) AS n FROM transfers
          WHERE from_acct <> to_acct GROUP BY ALL)
    GROUP BY from_acct),
contacts AS (
    SELECT acct, list(other ORDER BY other) AS alerted_contacts
    FROM (SELECT from_acct AS acct, to_acct AS other FROM transfers
          UNION SELECT to_acct, from_acct FROM transfers)
    WHERE other <> acct AND other IN (FROM alerted) GROUP BY acct)
SELECT acct, row_number() OVER (ORDER BY probability DESC, acct)::INT AS case_rank, probability,
       (SELECT count(*) FROM transfers WHERE from_acct = b.acct) AS sent_count,
       (SELECT count(*) FROM transfers WHERE to_acct = b.acct) AS received_count,
       coalesce(main_payees, []) AS main_payees, coalesce(alerted_contacts, []) AS alerted_contacts
FROM ({BLEND_RUN_SCORES_SQL}) b LEFT JOIN payees USING (acct) LEFT JOIN contacts USING (acct)
WHERE label = 1
"""
