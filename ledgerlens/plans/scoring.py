"""Queries that train, apply and evaluate the random forest ensemble.

Queries that train a model default to ``QUICK_SETTINGS`` regardless of data size. Pass
``ScoringSettings()`` as ``settings`` to use the jobs' default of 240 members with 200 trees each.
"""

from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.catalog import FEATURE_GROUPS
from ledgerlens.jobs import results
from ledgerlens.jobs.rescoring import RescoringRun
from ledgerlens.jobs.review import PeriodInputs, ReviewPeriod
from ledgerlens.jobs.scoring import ScoringRun
from ledgerlens.learning import diagnostics
from ledgerlens.learning.bags import sample_bags
from ledgerlens.learning.clusters import cluster_points
from ledgerlens.learning.evaluation import Backtest, size_sweep
from ledgerlens.learning.matrix import build_matrix_from_ledger
from ledgerlens.learning.training import TrainingSet, compute_oob_scores
from ledgerlens.operators.audits import get_trainable_accounts
from ledgerlens.plans.bank import DELIVERIES_TABLE, LEDGER_TABLE, BankTables
from ledgerlens.plans.upkeep import apply_list_changes
from ledgerlens.schema import PREDICT
from ledgerlens.session import map_concurrently
from ledgerlens.settings import ScoringSettings
from ledgerlens.sources.storage import materialize

QUICK_SETTINGS = ScoringSettings(members=8, trees=50)
LAST_TRAINING_DAY = 90

_SUBMISSION_COLUMNS = ("line_no", "acct", "probability", "label")


def _build_training_set(bank: BankTables, settings: ScoringSettings) -> TrainingSet:
    return TrainingSet.of(
        build_matrix_from_ledger(bank.ledger, bank.lists, settings), settings
    )


def _prepare_rescoring_run(bank: BankTables, settings: ScoringSettings) -> RescoringRun:
    ensemble = _build_training_set(bank, settings).train(bank.output_dir("ensemble"))
    return RescoringRun(bank.spark, ensemble.folder, bank.output_dir("scores"))


def _build_backtest(bank: BankTables) -> Backtest:
    return Backtest.after_day(bank.ledger, bank.alerts, bank.roster, LAST_TRAINING_DAY)


def score_accounts(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Run the full scoring job on the ledger and both lists to score and label each roster row."""
    bank = BankTables(spark, data_dir)
    run = ScoringRun(spark, bank.output_dir("scores"), settings)
    return run.from_ledger(*bank.job_inputs).lines.select(*_SUBMISSION_COLUMNS)


def score_accounts_by_flag(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Run the full job with separate features for outgoing, incoming and neighbouring transfers."""
    return score_accounts(spark, data_dir, replace(settings, by_flag=True))


def score_view_files(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Run the scoring job on a branch's view files and roster files."""
    bank = BankTables(spark, data_dir)
    run = ScoringRun(spark, bank.output_dir("scores"), settings)
    result = run.from_views(bank.path("view_files"), bank.path("roster_files"))
    return result.lines.select(*_SUBMISSION_COLUMNS).withColumnRenamed(
        "line_no", "roster_position"
    )


def resume_scoring_run(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Stop a scoring run after training half of the ensemble, then resume it to completion."""
    bank = BankTables(spark, data_dir)
    initial_run = ScoringRun(spark, bank.output_dir("scores"), settings)
    initial_run.from_ledger(*bank.job_inputs, member_budget=settings.members // 2)
    resumed_run = ScoringRun(
        spark, initial_run.output_dir, settings, initial_run.timestamp
    )
    return resumed_run.from_ledger(*bank.job_inputs).lines


def export_feature_importances(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Rank features by mean importance across the ensemble and write the ranking to a file."""
    bank = BankTables(spark, data_dir)
    importances = materialize(_build_training_set(bank, settings).train().importances())
    results.write_importances(
        importances, bank.output_dir("scores"), results.new_timestamp()
    )
    return importances


def balanced_bags(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Sample each member's training set: all positives and an equal number of random candidates."""
    bank = BankTables(spark, data_dir)
    accounts = materialize(get_trainable_accounts(bank.ledger, bank.lists))
    return sample_bags(accounts, settings.members, settings.seed).contents(accounts)


def member_probabilities(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return each member's probability for each candidate to show variance within the ensemble."""
    return _build_training_set(BankTables(spark, data_dir), settings).member_scores()


def out_of_bag_scores(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Compute the in-bag and out-of-bag scores of each candidate."""
    return compute_oob_scores(member_probabilities(spark, data_dir, settings))


def ensemble_size_sweep(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Measure how the ranking changes as the ensemble size is repeatedly halved."""
    scores = member_probabilities(spark, data_dir, settings)
    return size_sweep(scores, settings.members, settings.top_n)


def feature_group_importances(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Compute importance by relation and feature group for a model with all features enabled."""
    full_settings = replace(
        settings, by_flag=True, feature_groups=tuple(FEATURE_GROUPS)
    )
    return diagnostics.group_importances(
        _build_training_set(BankTables(spark, data_dir), full_settings).train()
    )


def score_with_saved_ensemble(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train and save the ensemble, then score the updated roster using only the saved model."""
    bank = BankTables(spark, data_dir)

    def build_updated_roster() -> DataFrame:
        updated_lists = apply_list_changes(spark, data_dir)
        return materialize(
            updated_lists.filter(F.col("list_name") == PREDICT).select("acct")
        )

    tasks = [partial(_prepare_rescoring_run, bank, settings), build_updated_roster]
    run, roster = map_concurrently(spark, call, tasks)
    scores = run.from_ledger(bank.path(LEDGER_TABLE), roster)
    return scores.select("acct", "scored", "probability", "label")


def rescore_view_files(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Train and save the ensemble, then score another branch's files using the saved model."""
    bank = BankTables(spark, data_dir)
    run = _prepare_rescoring_run(bank, settings)
    return run.from_views(
        bank.path("view_files"), bank.path("roster_files")
    ).selectExpr(
        "line_no AS roster_position", "acct", "total_txn_count", "probability", "label"
    )


def close_review_period(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Ingest deliveries, files and list changes, then retrain and mark newly flagged accounts."""
    bank = BankTables(spark, data_dir)
    extra_tables = (
        DELIVERIES_TABLE,
        "ledger_files",
        "list_changes",
        "run_params",
        "run_scores",
    )
    inputs = PeriodInputs(*bank.job_inputs, *map(bank.path, extra_tables))
    return ReviewPeriod(spark, bank.output_dir("review"), settings).close(inputs)


def explain_top_accounts(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return the five features that increased each top-N account's score the most."""
    bank = BankTables(spark, data_dir)
    training_set = _build_training_set(bank, settings)
    return diagnostics.explain_top(
        training_set.train(voting=True), training_set.candidates
    )


def backtest_later_alerts(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Return backtest scores, treating accounts alerted after day 90 as unlabelled roster rows."""
    return _build_backtest(BankTables(spark, data_dir)).scores(settings)


def compare_model_settings(
    spark: SparkSession, data_dir: str, settings: ScoringSettings = QUICK_SETTINGS
) -> DataFrame:
    """Backtest twelve configurations: the default, two other views, nine feature group toggles."""
    return _build_backtest(BankTables(spark, data_dir)).compare(settings)


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listed accounts into eight behavioural clusters to find those similar to alerts."""
    bank = BankTables(spark, data_dir)
    return cluster_points(
        build_matrix_from_ledger(bank.ledger, bank.lists).ratio_points()
    )
