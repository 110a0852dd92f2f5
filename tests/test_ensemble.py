"""Tests for ensemble sampling, training, scoring and evaluation."""

from collections import Counter
from dataclasses import replace
from threading import Barrier

import numpy as np
import pytest

from ledgerlens.functions.catalog import FEATURE_GROUPS, get_selected_features
from ledgerlens.learning import ensemble as ensembles
from ledgerlens.learning import members as forests
from ledgerlens.learning.bags import sample_bags
from ledgerlens.learning.ensemble import Ensemble
from ledgerlens.learning.matrix import FeatureMatrix
from ledgerlens.learning.training import TrainingSet
from ledgerlens.plans import scoring
from ledgerlens.schema import FLAGS, InputError
from ledgerlens.session import CONCURRENT_JOBS_SETTING, override_conf
from ledgerlens.settings import ScoringSettings
from tests.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    fetch_sql_rows,
)

SMALL_SETTINGS = ScoringSettings(members=6, trees=15, top_n=10)
TWO_MEMBER_SETTINGS = replace(SMALL_SETTINGS, members=2, trees=3)


def pairwise_auc(scores, targets):
    positive_scores = scores[targets][:, None]
    negative_scores = scores[~targets]
    return np.mean(
        (positive_scores > negative_scores) + (positive_scores == negative_scores) / 2
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic features for 60 alerts and 200 candidates; ``hidden`` candidates share the alerts' distribution."""
    rng = np.random.default_rng(0)
    cohorts = [(1, "alert", 60, 2.5), (0, "hidden", 20, 2.5), (0, "plain", 178, 0.0)]
    rows = [
        (
            label,
            f"{prefix}{n}",
            [float(rng.normal(signal_mean)), float(rng.normal()), 1.0],
        )
        for label, prefix, size, signal_mean in cohorts
        for n in range(size)
    ]
    rows += [(0, name, [1.0, 0.0, 1.0]) for name in ("twin1", "twin2")]
    df = spark.createDataFrame(rows, "label int, acct string, features array<double>")
    return FeatureMatrix(df, ("signal", "noise", "constant")).stored()


@pytest.fixture(scope="module")
def training(planted):
    return TrainingSet.of(planted, SMALL_SETTINGS)


@pytest.fixture(scope="module")
def ensemble(training, tmp_path_factory):
    return training.train(tmp_path_factory.mktemp("models") / "planted")


@pytest.fixture
def loaded(monkeypatch):
    """Record the path of every model loaded from storage."""
    paths = []
    original_load = ensembles.RandomForestClassificationModel.load

    def load_spy(path):
        paths.append(path)
        return original_load(path)

    monkeypatch.setattr(ensembles.RandomForestClassificationModel, "load", load_spy)
    return paths


def collect_scores(ensemble, candidates):
    return {
        row.acct: row.probability
        for row in ensemble.probabilities(candidates).collect()
    }


def assert_detects_signal(ensemble, candidates):
    scores = collect_scores(ensemble, candidates)
    is_hidden = np.array([name.startswith("hidden") for name in scores])
    assert len(scores) == 200 and all(0 <= score <= 1 for score in scores.values())
    assert pairwise_auc(np.array(list(scores.values())), is_hidden) > 0.9
    assert scores["twin1"] == scores["twin2"]
    importances = sorted(
        ensemble.importances().collect(), key=lambda row: row.importance_rank
    )
    assert [row.feature for row in importances] == ["signal", "noise", "constant"]
    assert sum(row.importance_mean for row in importances) == pytest.approx(1)
    assert importances[-1].importance_mean == 0
    return scores


def test_ensemble_detects_signal(ensemble, training):
    assert_detects_signal(ensemble, training.candidates)


def test_split_forests_score_close_to_single_model_forests(
    training, ensemble, monkeypatch, tmp_path
):
    monkeypatch.setattr(forests, "NODES_PER_MODEL", 400)
    monkeypatch.setattr(ensembles, "_MODELS_PER_PASS", 5)
    scores = assert_detects_signal(training.train(tmp_path), training.candidates)
    assert len(list(tmp_path.glob("members/*/trees-*"))) == 2 * SMALL_SETTINGS.members
    baseline = collect_scores(ensemble, training.candidates)
    assert np.mean([abs(scores[name] - baseline[name]) for name in scores]) < 0.05


def test_scores_do_not_depend_on_row_order_or_session_config(
    spark, planted, training, ensemble
):
    shuffled = planted.with_rows(planted.rows.repartition(5, "features"))
    with override_conf(
        spark, {CONCURRENT_JOBS_SETTING: "2", "spark.sql.shuffle.partitions": "3"}
    ):
        scores = collect_scores(
            TrainingSet.of(shuffled, SMALL_SETTINGS).train(), training.candidates
        )
    assert scores == collect_scores(ensemble, training.candidates)


def test_caching_node_ids_does_not_change_trees(planted, monkeypatch):
    original_fit = forests.RandomForestClassifier.fit
    trees_by_cache_flag = {}

    def fit_with_and_without_cache(estimator, df):
        for variant in (estimator.copy().setCacheNodeIds(False), estimator):
            forest = original_fit(variant, df)
            trees_by_cache_flag[variant.getCacheNodeIds()] = forest.toDebugString
        return forest

    monkeypatch.setattr(
        forests.RandomForestClassifier, "fit", fit_with_and_without_cache
    )
    TrainingSet.of(planted, replace(SMALL_SETTINGS, members=1)).train()
    assert trees_by_cache_flag[True] == trees_by_cache_flag[False]


def test_large_sample_is_fitted_on_all_rows_in_few_partitions(
    spark, tmp_path, monkeypatch
):
    def check_sample_and_abort(_, sample_df):
        assert (sample_df.count(), sample_df.rdd.getNumPartitions()) == (300_000, 2)
        raise OSError("interrupted")

    monkeypatch.setattr(forests.RandomForestClassifier, "fit", check_sample_and_abort)
    df = make_labelled_df(spark, 150_000, 150_000).selectExpr(
        "*", "array(1D) AS features"
    )
    with pytest.raises(OSError, match="interrupted"):
        forests.fit_member(df, 300_000, 1, SMALL_SETTINGS, str(tmp_path), 0)


def test_small_trees_are_batched_into_one_fit(planted, monkeypatch):
    monkeypatch.setattr(forests, "NODES_PER_MODEL", 100)
    ensemble = TrainingSet.of(
        planted.keeping(["constant"]), replace(SMALL_SETTINGS, members=1)
    ).train()
    models = forests.Member.load(ensemble.spark, ensemble.folder, 0).models
    assert [(model.trees, model.nodes) for model in models] == [(2, 2), (13, 13)]


def test_single_member_fits_models_concurrently_with_same_scores(
    spark, planted, monkeypatch
):
    monkeypatch.setattr(forests, "NODES_PER_MODEL", 1)
    training_set = TrainingSet.of(planted, replace(SMALL_SETTINGS, members=1, trees=3))
    with override_conf(spark, {CONCURRENT_JOBS_SETTING: "1"}):
        baseline = collect_scores(training_set.train(), training_set.candidates)
    barrier = Barrier(2, timeout=120)
    original_fit = forests.RandomForestClassifier.fit

    def fit_after_barrier(estimator, df):
        if estimator.getSeed() != SMALL_SETTINGS.seed:
            barrier.wait()
        return original_fit(estimator, df)

    monkeypatch.setattr(forests.RandomForestClassifier, "fit", fit_after_barrier)
    assert collect_scores(training_set.train(), training_set.candidates) == baseline


def test_scoring_neither_copies_nor_shuffles_feature_vectors(
    ensemble, training, monkeypatch
):
    passes = []
    original_materialize = ensembles.materialize
    monkeypatch.setattr(
        ensembles,
        "materialize",
        lambda df: passes.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(ensembles, "_MODELS_PER_PASS", 4)
    scores_df = ensemble.probabilities(training.candidates)
    assert len(passes) == 2 and "features" not in get_executed_plan(scores_df)
    assert not any(
        operator in get_executed_plan(df)
        for df in passes
        for operator in ("Exchange", "Generate")
    )


def test_scoring_passes_run_concurrently_with_same_scores(
    ensemble, training, monkeypatch
):
    baseline = collect_scores(ensemble, training.candidates)
    barrier = Barrier(3, timeout=120)
    original_materialize = ensembles.materialize

    def materialize_after_barrier(df):
        barrier.wait()
        return original_materialize(df)

    monkeypatch.setattr(ensembles, "materialize", materialize_after_barrier)
    monkeypatch.setattr(ensembles, "_MODELS_PER_PASS", 2)
    assert collect_scores(ensemble, training.candidates) == baseline


def test_scoring_caches_vectors_across_passes_then_unpersists(
    ensemble, training, monkeypatch
):
    passes = []
    original_materialize = ensembles.materialize

    def materialize_spy(df):
        passes.append((df, get_executed_plan(df)))
        return original_materialize(df)

    monkeypatch.setattr(ensembles, "materialize", materialize_spy)
    monkeypatch.setattr(ensembles, "_MODELS_PER_PASS", 3)
    ensemble.probabilities(training.candidates)
    assert ["InMemoryTableScan" in plan for _, plan in passes] == [True, True]
    assert not any(
        "InMemoryTableScan" in get_executed_plan(df.select("*")) for df, _ in passes
    )


def test_saved_ensemble_rejects_mismatched_features(spark, ensemble, planted, tmp_path):
    for feature_names in (["signal", "noise"], ["noise", "signal", "constant"]):
        with pytest.raises(InputError, match="features differ"):
            ensemble.probabilities(planted.keeping(feature_names))
    with pytest.raises(InputError, match="no complete ensemble"):
        Ensemble.load(spark, str(tmp_path))


def test_training_does_not_overwrite_unrelated_files(
    planted, training, ensemble, tmp_path
):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(InputError, match="is in use"):
        training.train(tmp_path)
    subset = planted.with_rows(planted.rows.where("acct != 'twin1'"))
    with pytest.raises(InputError, match="different samples"):
        TrainingSet.of(subset, SMALL_SETTINGS).train(ensemble.folder)


def test_bags_are_balanced_uniform_and_independent(spark, small_dir):
    rows = collect_rows(scoring.balanced_bags(spark, small_dir))
    active_filter = (
        "acct IN (SELECT unnest([from_acct, to_acct]) FROM acct_transaction)"
    )
    positives, candidates = (
        {
            row[0]
            for row in fetch_sql_rows(
                small_dir, f"SELECT acct FROM {table} WHERE {active_filter}"
            )
        }
        for table in ("acct_alert", "acct_predict")
    )
    assert len(set(rows)) == len(rows)
    assert Counter(row[:2] for row in rows) == {
        (bag, label): len(positives) for bag in range(240) for label in (0, 1)
    }
    assert {account for _, label, account in rows if label} == positives
    sample_counts = Counter(account for _, label, account in rows if not label)
    sample_rate = len(positives) / len(candidates)
    assert sample_counts.keys() == candidates
    binomial_stddev = (240 * sample_rate * (1 - sample_rate)) ** 0.5
    assert np.std(list(sample_counts.values())) == pytest.approx(
        binomial_stddev, rel=0.15
    )


def make_labelled_df(spark, num_positives, num_candidates):
    return spark.range(num_positives + num_candidates).selectExpr(
        f"int(id < {num_positives}) AS label", "string(id) AS acct"
    )


def test_all_candidates_are_sampled_when_class_sizes_match(spark):
    accounts_df = make_labelled_df(spark, 3, 3)
    assert (
        sample_bags(accounts_df, members=2, seed=42).contents(accounts_df).count() == 12
    )


@pytest.mark.parametrize(
    "positives, complaint", [(0, "no positives"), (4, "too few candidates")]
)
def test_sampling_raises_when_classes_cannot_be_balanced(spark, positives, complaint):
    with pytest.raises(InputError, match=complaint):
        sample_bags(make_labelled_df(spark, positives, 3), members=2, seed=42)


def test_member_scores_match_ensemble_mean_bags_and_out_of_bag_scores(spark, odd_dir):
    members_pdf = scoring.member_probabilities(
        spark, odd_dir, SMALL_SETTINGS
    ).toPandas()
    assert len(members_pdf) == SMALL_SETTINGS.members * members_pdf.acct.nunique()
    sampled_df = (
        scoring.balanced_bags(spark, odd_dir, SMALL_SETTINGS)
        .where("label = 0")
        .select("bag", "acct")
    )
    assert_same_rows(
        sampled_df, members_pdf[members_pdf.in_bag][["bag", "acct"]].values
    )
    means = members_pdf.groupby("acct").probability.mean()
    for row in scoring.score_accounts(spark, odd_dir, SMALL_SETTINGS).collect():
        assert row.probability == pytest.approx(means.get(row.acct, 0), abs=1e-12)
    for row in scoring.out_of_bag_scores(spark, odd_dir, SMALL_SETTINGS).collect():
        account_pdf = members_pdf[members_pdf.acct == row.acct]
        for suffix, scores in (
            ("in", account_pdf[account_pdf.in_bag]),
            ("out", account_pdf[~account_pdf.in_bag]),
        ):
            assert row[f"members_{suffix}"] == len(scores)
            expected_mean = (
                pytest.approx(scores.probability.mean()) if len(scores) else None
            )
            assert row[f"probability_{suffix}"] == expected_mean


def test_size_sweep_compares_first_n_members_with_full_ensemble(spark, odd_dir):
    members_pdf = scoring.member_probabilities(
        spark, odd_dir, SMALL_SETTINGS
    ).toPandas()
    means = {
        n: members_pdf[members_pdf.bag < n].groupby("acct").probability.mean()
        for n in (1, 3, 6)
    }
    top_accounts = {
        n: set(scores.nlargest(SMALL_SETTINGS.top_n).index)
        for n, scores in means.items()
    }
    abs_diffs = {n: (scores - means[6]).abs() for n, scores in means.items()}
    expected = [
        (n, len(top_accounts[n] & top_accounts[6]), diff.mean(), diff.max())
        for n, diff in abs_diffs.items()
    ]
    assert_same_rows(
        scoring.ensemble_size_sweep(spark, odd_dir, SMALL_SETTINGS), expected
    )


def test_importances_cover_every_feature_and_group(spark, tiny_dir):
    features = scoring.export_feature_importances(
        spark, tiny_dir, SMALL_SETTINGS
    ).collect()
    assert sorted(row.feature for row in features) == list(get_selected_features())
    ranked_features = sorted(
        features, key=lambda row: (-row.importance_mean, row.feature)
    )
    assert [row.importance_rank for row in ranked_features] == list(range(1, 89))
    groups = scoring.feature_group_importances(
        spark, tiny_dir, SMALL_SETTINGS
    ).collect()
    assert sorted(row[:3] for row in groups) == sorted(
        (flag, group, len(names))
        for flag in FLAGS
        for group, names in FEATURE_GROUPS.items()
    )
    assert sum(row.importance for row in groups) == pytest.approx(1)


def test_importances_are_zero_when_trees_never_split(planted):
    leaf_only_ensemble = TrainingSet.of(
        planted, replace(SMALL_SETTINGS, min_leaf_rows=500)
    ).train()
    assert [
        row.importance_mean for row in leaf_only_ensemble.importances().collect()
    ] == [0, 0, 0]


def test_top_account_explanations_rank_features_by_contribution(spark, tiny_dir):
    reasons_pdf = scoring.explain_top_accounts(
        spark, tiny_dir, SMALL_SETTINGS
    ).toPandas()
    top_accounts = (
        scoring.score_accounts(spark, tiny_dir, SMALL_SETTINGS)
        .where("label = 1")
        .collect()
    )
    assert set(zip(reasons_pdf.acct, reasons_pdf.probability)) == {
        row[1:3] for row in top_accounts
    }
    for _, account_pdf in reasons_pdf.sort_values("reason_rank").groupby("acct"):
        assert account_pdf.reason_rank.tolist() == [1, 2, 3, 4, 5]
        assert (
            account_pdf.contribution.is_monotonic_decreasing
            and account_pdf.feature.is_unique
        )


def test_held_out_alerts_rank_high_under_every_setting(spark, small_dir):
    settings = replace(SMALL_SETTINGS, top_n=240)
    scores_pdf = scoring.backtest_later_alerts(spark, small_dir, settings).toPandas()
    auc = pairwise_auc(
        scores_pdf.probability.to_numpy(), scores_pdf.held_out.to_numpy()
    )
    assert auc > 0.75 and scores_pdf.label.sum() == 240
    trials = scoring.compare_model_settings(spark, small_dir, settings).collect()
    trials = {row.setting: row for row in trials}
    hits = (scores_pdf.held_out & (scores_pdf.label == 1)).sum()
    assert trials["default"][3:] == (
        len(scores_pdf),
        scores_pdf.held_out.sum(),
        pytest.approx(auc),
        hits,
    )
    feature_counts = [88, 352, 88, 86, 91, 84, 82, 84, 84, 70, 38, 118]
    setting_names = ["default", "by_flag", "upstream", *FEATURE_GROUPS]
    assert {name: row.feature_count for name, row in trials.items()} == dict(
        zip(setting_names, feature_counts)
    )
    assert all(row.auc > 0.7 for row in trials.values())


def test_resumed_training_combines_votes_of_new_and_saved_members(
    spark, planted, loaded, tmp_path
):
    training = TrainingSet.of(planted, TWO_MEMBER_SETTINGS)
    assert training.train(tmp_path, member_budget=1, voting=True) is None
    scores = collect_scores(training.train(tmp_path, voting=True), training.candidates)
    assert loaded == [f"{tmp_path}/members/0/trees-0"]
    assert scores == collect_scores(
        Ensemble.load(spark, str(tmp_path)), training.candidates
    )


def test_large_sample_is_fitted_on_all_rows_sorted_by_similarity(spark, monkeypatch):
    samples = []

    def capture_sample_and_abort(_, sample_df):
        samples.append([(row.label, *row.features) for row in sample_df.collect()])
        raise OSError("interrupted")

    monkeypatch.setattr(forests.RandomForestClassifier, "fit", capture_sample_and_abort)
    features_expr = "array(double(hash(acct)), double(acct), double('inf')) AS features"
    df = make_labelled_df(spark, 5_000, 5_000).selectExpr(
        "label", "md5(acct) AS acct", features_expr
    )
    for input_df in (df, df.repartition(5, "features")):
        matrix = FeatureMatrix(input_df, ("noise", "signal", "endless"))
        with pytest.raises(OSError, match="interrupted"):
            TrainingSet.of(matrix, replace(SMALL_SETTINGS, members=1)).train()
    labels, _, signal, _ = np.array(samples[0]).T
    assert samples[0] == samples[1] and sorted(signal) == list(range(10_000))
    assert labels[:5_000].mean() > 0.9


def test_member_scores_do_not_load_models_even_for_split_forests(
    planted, loaded, monkeypatch
):
    monkeypatch.setattr(forests, "NODES_PER_MODEL", 100)
    training = TrainingSet.of(planted, TWO_MEMBER_SETTINGS)
    scores = training.member_scores().drop("in_bag").collect()
    assert loaded == []
    reloaded_scores = (
        training.train().member_probabilities(training.candidates).collect()
    )
    assert len(loaded) == 2 * TWO_MEMBER_SETTINGS.members and sorted(scores) == sorted(
        reloaded_scores
    )


def test_saved_ensemble_sorts_within_partitions_before_scoring(
    spark, planted, monkeypatch
):
    monkeypatch.setattr("ledgerlens.learning.training._FEWEST_ROWS_TO_ORDER", 1)
    training = TrainingSet.of(planted, TWO_MEMBER_SETTINGS)
    saved_ensemble = Ensemble.load(spark, training.train().folder)
    passes = []
    original_materialize = ensembles.materialize
    monkeypatch.setattr(
        ensembles,
        "materialize",
        lambda df: passes.append(df) or original_materialize(df),
    )
    scores = collect_scores(saved_ensemble, training.candidates)
    assert "Sort" in get_executed_plan(
        passes[0]
    ) and "Exchange" not in get_executed_plan(passes[0])
    assert scores == collect_scores(
        replace(saved_ensemble, cuts=()), training.candidates
    )
