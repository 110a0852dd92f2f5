"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed partition only when both sides come directly from a
shuffle. That does not apply when one side is aggregated by the join key, the usual case here. These
joins therefore let Spark broadcast a small side, and otherwise salt the hot keys explicitly.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizes import fits_broadcast, has_small_inputs
from ledgerlens.session import get_hot_key_threshold, get_shuffle_partitions
from ledgerlens.sources.storage import materialize, materialize_with_count

_MIN_ROWS_TO_SALT = 500
_SAMPLED_ROWS_PER_HOT_KEY = 25

# Output row budget per salt grid cell in a many-to-many join, as a multiple of the hot key threshold.
_CELL_OUTPUT_FACTOR = 40
_MAX_BROADCAST_ROWS = 1_000_000
_MAX_SEQUENCE_LENGTH = 10_000


class HotKeys:
    """The most frequent keys in a DataFrame of join keys, detected lazily and cached."""

    def __init__(self, keys_df: DataFrame | None) -> None:
        self._keys = keys_df

    @cached_property
    def negligible(self) -> bool:
        """Whether the input is small enough to skip hot key detection."""
        return self._keys is None or has_small_inputs(self._keys)

    @cached_property
    def hashes(self) -> list[int]:
        """Hashes of all keys with more than half the rows of an average task.

        This limits the result to two keys per shuffle partition. The keys are found by sampling,
        which affects only partitioning, never the join result.
        """
        spark = self._keys.sparkSession
        min_rows = min(_MIN_ROWS_TO_SALT, get_hot_key_threshold(spark))
        max_keys = 2 * get_shuffle_partitions(spark)
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample = self._keys.sample(fraction, seed=0).select(
            F.xxhash64("*").alias("key")
        )
        # Without the filter, every task would send ``max_keys`` keys to the driver, even rare ones.
        frequent_keys = (
            sample.rollup("key").count().filter(F.col("count") >= min_rows * fraction)
        )
        counts = dict(frequent_keys.orderBy(F.desc("count")).take(max_keys + 1))
        min_count = max(counts.pop(None, 0) / max_keys, min_rows * fraction)
        return [key for key, count in counts.items() if count >= min_count]

    def slices(self, columns: Sequence[str]) -> Column:
        """Return the salt bucket count: the number of shuffle partitions for a hot key, else 1."""
        if not self.hashes:
            return F.lit(1)
        is_hot = (
            f"xxhash64({', '.join(columns)}) IN ({', '.join(map(str, self.hashes))})"
        )
        return F.expr(
            f"IF({is_hot}, {get_shuffle_partitions(self._keys.sparkSession)}, 1)"
        )


# Skips hot key detection for data known to have only one or a few rows per key.
NO_HOT_KEYS = HotKeys(None)


def _add_salt(rows: DataFrame, num_salts: Column) -> DataFrame:
    return rows.withColumn("salt", F.pmod(F.hash("*"), num_salts))


def _replicate_per_salt(lookup: DataFrame, num_salts: Column) -> DataFrame:
    return lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one or a few rows per key.

    Hot keys are salted across all partitions, and their lookup rows are replicated for each salt.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: the hot keys of ``rows``, if already known or cheaper to detect on another DataFrame.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot = hot or HotKeys(rows.select(*keys))
    if hot.negligible or fits_broadcast(lookup) or not hot.hashes:
        return rows.join(lookup, keys, how)
    num_salts = hot.slices(keys)
    return (
        _add_salt(rows, num_salts)
        .join(_replicate_per_salt(lookup, num_salts), [*keys, "salt"], how)
        .drop("salt")
    )


class IterativeLookupJoin(AbstractContextManager):
    """``lookup_join`` for materialized rows joined to a new lookup table on every iteration.

    The rows are salted, shuffled and sorted at most once, so later iterations shuffle only the
    lookup table. If an executor is lost, its partitions are recomputed from the materialized rows.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str]) -> None:
        self._rows = rows
        self._keys = [on] if isinstance(on, str) else list(on)
        self._hot = HotKeys(rows.select(*self._keys))
        self._placed: DataFrame | None = None

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the rows to the current iteration's lookup table."""
        if self._hot.negligible or fits_broadcast(lookup):
            return self._rows.join(lookup, self._keys)
        num_salts = self._hot.slices(self._keys)
        keys = [*self._keys, "salt"]
        if self._placed is None:
            num_partitions = get_shuffle_partitions(self._rows.sparkSession)
            partitioned = _add_salt(self._rows, num_salts).repartition(
                num_partitions, *keys
            )
            self._placed = partitioned.sortWithinPartitions(*keys).persist()
        return self._placed.join(_replicate_per_salt(lookup, num_salts), keys).drop(
            "salt"
        )

    def __exit__(self, *_: object) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def _compute_salt_grids(left_keys: DataFrame, right_keys: DataFrame) -> DataFrame:
    """Return keys too large for one grid cell, with salt counts ``left_bands`` and ``right_bands``."""
    spark = left_keys.sparkSession
    rows_per_band = isqrt(_CELL_OUTPUT_FACTOR * get_hot_key_threshold(spark))
    tagged_keys = left_keys.withColumn("origin", F.lit("left")).unionByName(
        right_keys.withColumn("origin", F.lit("right"))
    )

    def count_bands(side: str) -> Column:
        required_bands = f"count_if(origin = '{side}') DIV {rows_per_band} + 1"
        return F.expr(
            f"least({required_bands}, {get_shuffle_partitions(spark)}) AS {side}_bands"
        )

    grids = tagged_keys.groupBy(*left_keys.columns).agg(
        count_bands("left"), count_bands("right")
    )
    return grids.filter("left_bands * right_bands > 1")


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_keys: DataFrame | None = None,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join where a key can be skewed on both sides.

    Unless ``left`` can be broadcast, hot keys are salted on both sides, forming a grid whose cells
    are joined by separate tasks. ``right_keys`` is a cheaper DataFrame for counting the right keys.
    ``deduplicate`` merges duplicate right rows and needs no shuffle beyond that of the join.
    """
    keys = list(on)
    left, left_count = materialize_with_count(left)
    if left_count <= _MAX_BROADCAST_ROWS and fits_broadcast(left):
        return F.broadcast(left).join(
            deduplicate(right) if deduplicate else right, keys
        )
    right_keys = (right if right_keys is None else right_keys).select(*keys)
    grids = materialize(_compute_salt_grids(left.select(*keys), right_keys))

    def assign_grid_cells(
        rows: DataFrame, side: str, other_side: str, hot: HotKeys | None
    ) -> DataFrame:
        with_bands = lookup_join(rows, grids, keys, "left", hot).fillna(
            1, ["left_bands", "right_bands"]
        )
        return with_bands.select(
            *rows.columns,
            F.pmod(F.xxhash64(*rows.columns), F.col(f"{side}_bands")).alias(
                f"{side}_band"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_bands") - 1)).alias(
                f"{other_side}_band"
            ),
        )

    salt_cols = ["left_band", "right_band"]
    salted_left = assign_grid_cells(left, "left", "right", None)
    salted_right = assign_grid_cells(right, "right", "left", HotKeys(right_keys))
    if deduplicate:
        salted_right = deduplicate(salted_right.repartition(*keys, *salt_cols))
    return salted_left.join(salted_right, [*keys, *salt_cols]).drop(*salt_cols)


def add_membership_flag(
    rows: DataFrame,
    account_col: str,
    accounts: DataFrame,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a non-null boolean for whether ``account_col`` is in ``accounts``, which must be distinct."""
    members = accounts.select(
        F.col("acct").alias(account_col), F.lit(True).alias(flag_col)
    )
    return lookup_join(rows, members, account_col, "left", hot).fillna(
        False, [flag_col]
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``repeat_no``."""
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_MAX_SEQUENCE_LENGTH))
    chunk_end = F.least(
        F.col(count_col), F.col("repeat_no") + (_MAX_SEQUENCE_LENGTH - 1)
    )
    chunks = rows.withColumn("repeat_no", F.explode(chunk_starts))
    return chunks.withColumn("repeat_no", F.explode(F.sequence("repeat_no", chunk_end)))
