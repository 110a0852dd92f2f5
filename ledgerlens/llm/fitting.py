"""Shared training utilities for small models: bounded sampling, a holdout split, an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import get_top_n, get_top_n_per_group
from ledgerlens.sources.storage import materialize

# Oversample slightly so that random variation rarely leaves a sample below its target size.
_OVERSAMPLING_FACTOR = 1.2


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set; null IDs are always held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def lot(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random sampling key in [0, 1), named ``lot``."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)).alias(
        "lot"
    )


def get_sampling_threshold(sample_size: int, row_count: int) -> float:
    """Return the ``lot`` cutoff expected to keep just over ``sample_size`` of ``row_count`` rows."""
    return _OVERSAMPLING_FACTOR * (sample_size + 20) / max(row_count, 1)


def bottom_k_sample(
    df: DataFrame, limit: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``limit`` distinct rows with the smallest ``lot``, overall or per group.

    Intended for a small number of groups. Only the sampling keys are ranked and broadcast, so the
    full rows, which may be large, are never gathered in a single task.
    """
    distinct_df = materialize(df.distinct())
    join_keys = [*group_cols, "lot"]
    if group_cols:
        sampled_keys_df = get_top_n_per_group(
            distinct_df.select(join_keys), group_cols, ["lot"], limit, "place"
        )
    else:
        sampled_keys_df = get_top_n(
            distinct_df.select(join_keys), ["lot"], limit, "place"
        )
    return distinct_df.join(
        F.broadcast(sampled_keys_df.select(join_keys)), join_keys, "left_semi"
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows and add their ``lot`` column.

    The sample does not depend on row order or partitioning.
    """
    keyed_df = df.select("*", lot(*df.columns))
    return bottom_k_sample(
        keyed_df.filter(F.col("lot") < get_sampling_threshold(limit, df.count())), limit
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


class Adam:
    """Adam optimiser that updates parameter arrays in place (Kingma and Ba, 2015)."""

    _MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step, given a gradient for each parameter array."""
        self._steps += 1
        for (param, mean, mean_square), gradient in zip(
            self._state, gradients, strict=True
        ):
            mean += (1 - self._MEAN_DECAY) * (gradient - mean)
            mean_square += (1 - self._SQUARE_DECAY) * (
                gradient * gradient - mean_square
            )
            rms = np.sqrt(mean_square / (1 - self._SQUARE_DECAY**self._steps)) + 1e-8
            param -= learning_rate / (1 - self._MEAN_DECAY**self._steps) * mean / rms
