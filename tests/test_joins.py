"""Tests that skew-aware joins and ordering operators match plain Spark results and balance partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.filters import bloom_prefilter, get_unseen_rows
from ledgerlens.operators.joins import (
    HotKeys,
    IterativeLookupJoin,
    fanout_join,
    lookup_join,
    repeat_rows,
)
from ledgerlens.operators.ordering import add_row_numbers, add_running_totals
from ledgerlens.operators.ranking import MAX_COLLECTED_ROWS, label_top_n
from ledgerlens.schema import InputError
from ledgerlens.session import HOT_KEY_ROWS_SETTING, override_conf
from tests.compare import assert_same_rows


@pytest.fixture(autouse=True)
def many_partitions(spark, as_if_large):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: "200",
    }
    with override_conf(spark, conf):
        yield


def make_skewed_df(spark, num_rows, hot_key="0"):
    """Create a DataFrame in which half of the rows share one hot key."""
    return spark.range(num_rows).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id % 997) AS key", "id"
    )


def get_max_partition_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(500).selectExpr("id DIV 2 AS key", "id AS v")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["0", "NULL"])
def test_lookup_join_spreads_hot_key_across_partitions(spark, hot):
    df = make_skewed_df(spark, 8000, hot)
    lookup_df = spark.range(997).toDF("key")
    assert get_max_partition_share(df.join(lookup_df, "key", "left")) > 0.5
    assert get_max_partition_share(lookup_join(df, lookup_df, "key", "left")) < 0.3


def test_iterative_lookup_join_preserves_rows_and_balances_partitions(spark):
    df = make_skewed_df(spark, 8000)
    lookup_df = spark.range(997).toDF("key")
    with IterativeLookupJoin(df, "key") as iterative_join:
        assert_same_rows(iterative_join.join(lookup_df), df)
        assert get_max_partition_share(iterative_join.join(lookup_df)) < 0.3


def test_fanout_join_handles_skew_on_both_sides(spark):
    left_df = make_skewed_df(spark, 700)
    right_df = make_skewed_df(spark, 900).withColumnRenamed("id", "other")
    joined_df = fanout_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert get_max_partition_share(joined_df) < 0.3


@pytest.mark.parametrize(
    "threshold, most", [("10MB", 2000), ("1KB", 2000), ("-1", 40_000)]
)
def test_bloom_prefilter_keeps_all_matches_and_bounds_false_positives(
    spark, threshold, most
):
    df = spark.range(40_000)
    keys_df = spark.range(0, 40_000, 20)
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        filtered_df = bloom_prefilter(df, keys_df)
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() <= most


def test_hot_key_detection_filters_rare_keys_before_ranking(spark, monkeypatch):
    keys_df = spark.range(20_000).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    (hot_key_hash,) = spark.range(1).select(F.xxhash64("id")).first()
    ranked_row_counts = []
    original_take = type(keys_df).take

    def take_spy(df, num):
        ranked_row_counts.append(df.count())
        return original_take(df, num)

    monkeypatch.setattr(type(keys_df), "take", take_spy)
    assert HotKeys(keys_df).hashes == [hot_key_hash]
    assert ranked_row_counts == [2]


def test_bloom_prefilter_keeps_matches_when_key_types_differ(spark):
    df = spark.range(100)
    assert bloom_prefilter(df, df.selectExpr("int(id) AS id")).count() == 100


def test_repeat_rows_supports_counts_above_max_sequence_length(spark):
    df = spark.createDataFrame([(1,), (10_000,), (25_001,)], "times long")
    counts_df = repeat_rows(df, "times").distinct().groupBy("times").count()
    assert_same_rows(counts_df, [(1, 1), (10_000, 10_000), (25_001, 25_001)])


def test_get_unseen_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), (None, "a")], "x string, y string"
    )
    assert_same_rows(get_unseen_rows(df, df.filter("x = 'a'")), [(None, "a")])


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    numbered_df = add_row_numbers(spark.range(5000), [F.desc("id")], "position")
    assert_same_rows(numbered_df, [(n, 5000 - n) for n in range(5000)])


def test_running_totals_match_window_sums(spark):
    df = make_skewed_df(spark, 5000)
    window = Window.partitionBy("key")
    expected_df = df.select(
        "*", F.sum("id").over(window.orderBy("id")), F.sum("id").over(window)
    )
    assert_same_rows(
        add_running_totals(df, ["id"], {"total": F.col("id")}, ["key"]), expected_df
    )


@pytest.mark.parametrize(
    "count, labelled",
    [(0, ""), (2, "ad"), (9, "abcd"), (MAX_COLLECTED_ROWS + 1, "abcd")],
)
def test_label_top_n_breaks_ties_by_account(spark, count, labelled):
    rows = [("c", 0.5), ("d", 0.9), ("a", 0.5), ("b", 0.5)]
    scores_df = label_top_n(
        spark.createDataFrame(rows, "acct string, probability double"), count
    )
    assert_same_rows(scores_df, [(*row, int(row[0] in labelled)) for row in rows])


def test_label_top_n_rejects_negative_count(spark):
    with pytest.raises(InputError):
        label_top_n(spark.range(1), -1)
