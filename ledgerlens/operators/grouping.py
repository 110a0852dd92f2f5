"""Deduplication and aggregation for data in which most rows are unique.

A standard aggregation first builds a map-side hash table in each scan task. For mostly distinct
rows, that does not reduce the data and spills all of it. These helpers pre-aggregate only hot keys
before the shuffle, and partition by a key that downstream steps can reuse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.tallies import quote_identifier
from ledgerlens.operators.joins import HotKeys


def sum_duplicates(df: DataFrame, *sum_columns: str) -> DataFrame:
    """Sum ``sum_columns`` grouped by all other columns, or deduplicate if none are given."""
    keys = [quote_identifier(name) for name in df.columns if name not in sum_columns]
    totals = [F.sum(name).alias(name) for name in sum_columns]
    return df.groupBy(*keys).agg(*totals) if sum_columns else df.distinct()


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a hot key, which could overload a task, and all other rows."""
    hot_keys = hot_keys or HotKeys(df.select(*keys))
    is_hot = F.lit(False) if hot_keys.negligible else hot_keys.slices(keys) > 1
    return df.filter(is_hot), df.filter(~is_hot)


def preaggregate_hot_keys(
    df: DataFrame, keys: Sequence[str], *sum_columns: str
) -> DataFrame:
    """Apply ``sum_duplicates`` to rows with a hot key; other rows pass through unshuffled."""
    hot_df, cold_df = split_by_hot_keys(df, keys)
    return cold_df.unionByName(sum_duplicates(hot_df, *sum_columns))


def repartition_and_sum(
    df: DataFrame, keys: Sequence[str], *sum_columns: str
) -> DataFrame:
    """Apply ``sum_duplicates``, partitioning by ``keys`` so grouping by them needs no shuffle."""
    return sum_duplicates(
        preaggregate_hot_keys(df, keys, *sum_columns).repartition(*keys), *sum_columns
    )
