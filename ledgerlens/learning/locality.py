"""Sort feature rows so that similar accounts are adjacent, improving CPU cache locality.

Large forests do not fit in the CPU cache, so tree traversal is dominated by memory latency. A row
that is similar to the previous one visits many nodes that are still cached.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.learning.matrix import FeatureMatrix

# (feature index, threshold) pairs, each splitting the accounts into a low and a high group.
FeatureSplits = Sequence[tuple[int, float]]

_SAMPLE_ROWS = 2_000
_KEY_BITS = 63


def select_feature_splits(matrix: FeatureMatrix) -> FeatureSplits:
    """Return the median splits that best separate a materialized matrix's labels, best first.

    The splits come from a hash-based sample of a few thousand accounts and only affect row order.
    """
    sample_df = matrix.rows.filter(
        F.xxhash64("acct") % max(1, matrix.size // _SAMPLE_ROWS) == 0
    )
    values_df = sample_df.select(
        "label", F.posexplode("features").alias("position", "value")
    )
    values_df = values_df.withColumn(
        "cut", F.median("value").over(Window.partitionBy("position"))
    )
    scaled_cov_sql = "count(*) * count_if(label = 1 AND value > cut) - sum(label) * count_if(value > cut)"
    splits_df = values_df.groupBy("position", "cut").agg(
        F.expr(f"abs({scaled_cov_sql}) AS contrast")
    )
    top_splits = splits_df.orderBy(F.desc("contrast"), "position").take(_KEY_BITS)
    return [(row.position, row.cut) for row in top_splits]


def sort_partitions_by_splits(
    df: DataFrame, splits: FeatureSplits, *tiebreakers: str
) -> DataFrame:
    """Sort each partition by a bitmask of split outcomes; without splits, return ``df`` as is."""
    if not splits:
        return df
    bit_exprs = (
        f"IF(features[{feature_idx}] > double('{threshold}'), {1 << bit}L, 0L)"
        for bit, (feature_idx, threshold) in enumerate(reversed(splits))
    )
    keyed_df = df.withColumn("sides", F.expr(" | ".join(bit_exprs)))
    return keyed_df.sortWithinPartitions("sides", *tiebreakers).drop("sides")
