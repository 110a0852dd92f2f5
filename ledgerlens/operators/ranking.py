"""Rank and label scores, join them to rosters, and compare runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import NO_HOT_KEYS, lookup_join, add_membership_flag
from ledgerlens.operators.ordering import (
    get_top_n,
    get_top_n_per_group,
    add_row_numbers,
    add_running_totals,
)
from ledgerlens.schema import InputError, require_columns
from ledgerlens.sources.storage import materialize

# Up to this many labelled accounts are collected and broadcast; larger counts use a range sort.
MAX_COLLECTED_ROWS = 100_000


def get_ranking_order() -> list[Column]:
    """Return the ranking order: probability descending, with ties broken by ascending account."""
    return [F.desc("probability"), F.asc_nulls_last("acct")]


def label_top_n(scores: DataFrame, top_n: int) -> DataFrame:
    """Add ``label``: 1 for the top N, else 0. Expects materialized scores, one row per account."""
    if top_n < 0:
        raise InputError("the number of accounts to label must not be negative")
    if top_n > MAX_COLLECTED_ROWS:
        ranked = add_row_numbers(scores, get_ranking_order(), "label")
        return ranked.withColumn("label", (F.col("label") <= top_n).cast("int"))
    top_accounts = (
        scores.orderBy(*get_ranking_order())
        .limit(top_n)
        .select("acct", F.lit(1).alias("label"))
    )
    return scores.join(F.broadcast(top_accounts), "acct", "left").fillna(0, ["label"])


def join_scores_to_roster(roster: DataFrame, scores: DataFrame) -> DataFrame:
    """Left join the scores to the roster, filling missing scores with zero."""
    score_cols = [name for name in scores.columns if name != "acct"]
    joined = lookup_join(roster, scores, "acct", "left")
    return joined.fillna(0, score_cols).select(*roster.columns, *score_cols)


def get_valid_scores(run_scores: DataFrame) -> DataFrame:
    """Return the distinct saved scores with a non-null account and a probability in [0, 1]."""
    columns = ["run_timestamp", "acct", "probability"]
    require_columns(run_scores, columns, "the saved scores")
    valid_scores = run_scores.filter("acct IS NOT NULL AND probability BETWEEN 0 AND 1")
    return valid_scores.select(*columns).distinct()


def blend_scores(run_scores: DataFrame, top_n: int) -> DataFrame:
    """Compute each account's mean, min and max score over the runs that scored it, and label it."""
    # A decimal mean does not depend on the order of the runs, so equal scores stay tied.
    mean = F.avg(F.col("probability").cast("decimal(28, 27)")).cast("double")
    blended = (
        get_valid_scores(run_scores)
        .groupBy("acct")
        .agg(
            F.count("*").alias("run_count"),
            mean.alias("probability"),
            F.min("probability").alias("probability_min"),
            F.max("probability").alias("probability_max"),
        )
    )
    return label_top_n(materialize(blended), top_n)


def build_blended_submission(
    run_scores: DataFrame, roster: DataFrame, top_n: int
) -> DataFrame:
    """Return ``(roster_position, acct, probability, label)`` per roster row, numbered by ``line_no``."""
    require_columns(roster, ["line_no", "acct"], "the roster")
    numbered_roster = add_row_numbers(
        roster.select("line_no", "acct"), ["line_no"], "roster_position"
    )
    scores = blend_scores(run_scores, top_n).select("acct", "probability", "label")
    return join_scores_to_roster(
        numbered_roster.select("roster_position", "acct"), scores
    )


def build_preview(
    submission: DataFrame, position_col: str, num_rows: int = 5
) -> DataFrame:
    """Return the first rows as preview ``head`` and the highest-scoring rows as preview ``top``."""
    head, top = (
        get_top_n(submission, order_by, num_rows, "preview_rank").select(
            F.lit(name).alias("preview"), "preview_rank", *submission.columns
        )
        for name, order_by in (
            ("head", [position_col]),
            ("top", [*get_ranking_order(), position_col]),
        )
    )
    return head.unionByName(top)


def compute_label_distribution(run_scores: DataFrame, run_log: DataFrame) -> DataFrame:
    """Compute account counts and score statistics per logged run and label, using each run's top N.

    Tie-breaking does not affect these statistics, so only distinct scores are ranked, and the
    accounts tied at the cutoff are split between the two labels.
    """
    run_col = "run_timestamp"
    score_counts = (
        get_valid_scores(run_scores)
        .groupBy(run_col, "probability")
        .agg(F.count("*").alias("tied"))
    )
    ranked = add_running_totals(
        score_counts, [F.desc("probability")], {"reached": F.col("tied")}, [run_col]
    )
    ranked = lookup_join(
        ranked, run_log.select(run_col, "n_to_predict_positive"), run_col
    )
    positive_count = (
        "least(tied, greatest(0, n_to_predict_positive - (reached - tied)))"
    )
    label_counts = ranked.selectExpr(
        run_col,
        "probability",
        f"stack(2, 1, {positive_count}, 0, tied - {positive_count}) AS (label, accounts)",
    )
    return (
        label_counts.filter("accounts > 0")
        .groupBy(run_col, "label")
        .agg(
            F.sum("accounts").alias("account_count"),
            F.min("probability").alias("probability_min"),
            F.max("probability").alias("probability_max"),
            F.expr("sum(probability * accounts) / sum(accounts) AS probability_mean"),
        )
    )


def _build_run_pairs(scores: DataFrame) -> DataFrame:
    """Return ``(run_a, run_b, a, b)`` per pair of runs that scored an account. Assumes few runs."""
    sorted_runs = F.sort_array(F.collect_list(F.struct("run_timestamp", "probability")))
    account_runs = scores.groupBy("acct").agg(sorted_runs.alias("runs"))
    account_runs = account_runs.select("runs", F.posexplode("runs").alias("n", "one"))
    pairs = account_runs.selectExpr(
        "one", "explode(slice(runs, n + 2, size(runs))) AS other"
    )
    return pairs.selectExpr(
        "one.run_timestamp AS run_a",
        "other.run_timestamp AS run_b",
        "one.probability AS a",
        "other.probability AS b",
    )


def compute_run_agreement(run_scores: DataFrame, top_n: int) -> DataFrame:
    """Compute account overlap, top-N overlap and score similarity for each pair of runs."""
    scores = materialize(get_valid_scores(run_scores))
    pair_cols = ["run_a", "run_b"]
    runs = scores.selectExpr(
        "run_timestamp", "'' AS acct", "0D AS probability"
    ).distinct()
    top_scores = get_top_n_per_group(
        scores, ["run_timestamp"], get_ranking_order(), top_n, "place"
    )
    top_overlap = (
        _build_run_pairs(top_scores)
        .groupBy(*pair_cols)
        .agg(F.count("*").alias("shared_top"))
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    agreement = (
        _build_run_pairs(scores)
        .groupBy(*pair_cols)
        .agg(
            F.count("*").alias("shared_accounts"),
            F.expr("avg(abs(a - b)) AS mean_abs_change"),
            F.expr(
                f"IF(min(a) < max(a) AND min(b) < max(b), greatest(-1, least(1, {pearson})), NULL)"
            ).alias("correlation"),
        )
    )
    return (
        _build_run_pairs(runs)
        .join(agreement, pair_cols, "left")
        .join(top_overlap, pair_cols, "left")
        .select(
            *pair_cols,
            "shared_accounts",
            "shared_top",
            "mean_abs_change",
            "correlation",
        )
        .fillna(0, ["shared_accounts", "shared_top"])
    )


def sweep_cutoffs(scores: DataFrame, confirmed_accounts: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 against the confirmed accounts at every top-N cutoff."""
    scores = scores.select("acct", "probability")
    flagged = add_membership_flag(
        scores, "acct", confirmed_accounts, "confirmed", NO_HOT_KEYS
    )
    totals = {"top_n": F.lit(1), "hits": F.col("confirmed").cast("int")}
    return add_running_totals(flagged, get_ranking_order(), totals).selectExpr(
        "top_n",
        "acct",
        "probability",
        "hits",
        "hits / top_n AS precision_at_n",
        "try_divide(hits, hits_overall) AS recall_at_n",
        "2 * hits / (top_n + hits_overall) AS f1_at_n",
    )
