"""Global row numbers and running totals that avoid a single-partition sort."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33

_ROWS_PER_PARTITION = 50_000


def add_row_numbers(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in ``order_by`` order.

    Each range partition is sorted and counted by its own task. Only one row count per partition is
    collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        partitioned.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS)
    row_index = F.col(output_col) % (1 << _ROW_BITS)
    row_counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(n, 0) for n in range(max(row_counts, default=0))), initial=1
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<long>")[
        partition_id.cast("int")
    ]
    return materialized.withColumn(output_col, offset + row_index)


def add_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    totals: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add running totals in ``order_by`` order, grouped by the non-null columns ``group_cols``.

    For each entry in ``totals``, column ``name`` holds the sum up to and including the current row,
    and ``name_overall`` holds the group total. A large group spans many range partitions and tasks.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    materialized = materialize(partitioned)
    partition_cols = [*group_cols, "range_no"]
    subtotals = materialized.groupBy(*partition_cols).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = subtotals.select(
        *partition_cols,
        *(
            (F.sum(name).over(group_window.orderBy("range_no")) - F.col(name)).alias(
                f"{name}_ahead"
            )
            for name in totals
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in totals),
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialized.join(offsets, partition_cols).select(
        *df.columns,
        *(
            (F.col(f"{name}_ahead") + F.sum(value).over(running_window)).alias(name)
            for name, value in totals.items()
        ),
        *(f"{name}_overall" for name in totals),
    )


def repartition_deterministically(
    df: DataFrame,
    row_count: int,
    key_cols: Sequence[str],
    fewest_partitions: int = 8,
    rows_per_partition: int = _ROWS_PER_PARTITION,
) -> DataFrame:
    """Partition and sort ``row_count`` rows deterministically by the unique key ``key_cols``.

    MLlib's random sampling depends on a row's partition and position, so this makes it reproducible.
    """
    num_partitions = max(fewest_partitions, ceil(row_count / rows_per_partition))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def get_top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ranked from 1. Each task emits at most ``n`` rows."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark also applies limits of up to 1,000 before the shuffle, which trims large groups early.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
