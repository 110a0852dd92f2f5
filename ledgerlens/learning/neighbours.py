"""Approximate nearest neighbour search with a k-means (IVF) index, avoiding an all-pairs comparison.

Targets are partitioned into cells. Each query first searches its own cell, which gives an upper
bound on the distance to its k-th neighbour, then probes every cell whose boundary lies within a
fraction of that bound. Queries near cell boundaries therefore probe more cells, and no cell is
skipped because of its size. The probe fraction is calibrated as the smallest value that reaches
the target recall against an exact search on a sample of queries.
"""

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.learning import distances
from ledgerlens.learning.clusters import fit_kmeans
from ledgerlens.learning.distances import (
    to_numpy_matrix,
    boundary_distances,
    find_nearest_in_block,
    squared_distances,
    iter_chunk_slices,
)
from ledgerlens.operators.joins import lookup_join
from ledgerlens.operators.ordering import get_top_n_per_group
from ledgerlens.session import register_pickle_by_value
from ledgerlens.sources.storage import materialize, materialize_with_count

register_pickle_by_value(distances)

_TRAINING_POINTS_PER_CELL = 256
_POINTS_PER_BLOCK = 2_000
_FRACTION_STEPS = 20


def _assign_cell(centroids: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def find_nearest_centroid(batch: pa.Array) -> pa.Array:
        points = to_numpy_matrix(batch)
        chunks = iter_chunk_slices(len(batch), len(centroids))
        cell_ids = [
            squared_distances(points[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
        return pa.array(np.concatenate(cell_ids), pa.int32())

    return find_nearest_centroid("point")


def _select_probe_cells(centroids: np.ndarray, probe_fraction: Column) -> Column:
    """Return the cells within ``probe_fraction`` of a query's ``bound``, or all cells if it is null."""

    @F.arrow_udf("array<int>")
    def find_cells_in_radius(batch: pa.Array, radius: pa.Array) -> pa.Array:
        points = to_numpy_matrix(batch)
        radii = np.asarray(radius)
        cell_lists = []
        for chunk in iter_chunk_slices(len(points), len(centroids)):
            in_radius = (
                boundary_distances(points[chunk], centroids) <= radii[chunk, None]
            )
            offsets = np.append(0, in_radius.sum(axis=1).cumsum()).astype(np.int32)
            cell_lists.append(
                pa.ListArray.from_arrays(
                    offsets, in_radius.nonzero()[1].astype(np.int32)
                )
            )
        return pa.concat_arrays(cell_lists)

    return find_cells_in_radius(
        "point", F.coalesce(F.col("bound") * probe_fraction, F.lit(float("inf")))
    )


def _search_cells(queries_df: DataFrame, targets_df: DataFrame, k: int) -> DataFrame:
    """Find the nearest targets in each query's ``cell``, excluding self-matches.

    Large cells are split into blocks on both the query and target sides.
    """
    block_counts = [
        df.groupBy("cell").agg(
            F.ceil(F.count("*") / _POINTS_PER_BLOCK).alias(f"{side}_blocks")
        )
        for side, df in (("query", queries_df), ("target", targets_df))
    ]
    block_counts_df = materialize(block_counts[0].join(block_counts[1], "cell"))

    def assign_block_pairs(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return lookup_join(df, block_counts_df, "cell").selectExpr(
            "cell AS searched",
            f"pmod(xxhash64(acct), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
            "acct",
            "point",
        )

    def search_block(query_block: pa.Table, target_block: pa.Table) -> pa.Table:
        return find_nearest_in_block(query_block, target_block, k + 1)

    group_keys = ["searched", "query_block", "target_block"]
    acct_type = dict(queries_df.dtypes)["acct"]
    grouped = assign_block_pairs(queries_df, "query", "target").groupBy(*group_keys)
    grouped = grouped.cogroup(
        assign_block_pairs(targets_df, "target", "query").groupBy(*group_keys)
    )
    matches_df = grouped.applyInArrow(
        search_block, f"acct {acct_type}, match {acct_type}, distance double"
    )
    return matches_df.filter("acct != match")


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    ranked_df = get_top_n_per_group(
        matches_df, ["acct"], ["distance", "match"], k, "match_rank"
    )
    return ranked_df.select("acct", "match", "match_rank", "distance")


def _calibrate_probe_fraction(
    queries_df: DataFrame,
    targets_df: DataFrame,
    centroids: np.ndarray,
    k: int,
    target_recall: float,
    sample_size: int,
) -> float:
    """Return the smallest fraction whose sample recall exceeds the target by two standard errors."""
    sample_df = materialize(queries_df.orderBy(F.xxhash64("acct")).limit(sample_size))
    all_cells_df = sample_df.withColumn(
        "cell", F.expr(f"explode(sequence(0, {len(centroids) - 1}))")
    )
    ground_truth_df = _select_top_k(_search_cells(all_cells_df, targets_df, k), k)
    ground_truth_df = ground_truth_df.join(
        targets_df.selectExpr("acct AS match", "cell AS wanted"), "match"
    )
    trials_df = sample_df.withColumn(
        "step", F.expr(f"explode(sequence(0, {_FRACTION_STEPS}))")
    )
    trials_df = trials_df.withColumn(
        "cells", _select_probe_cells(centroids, F.col("step") / _FRACTION_STEPS)
    )
    recall_sql = "avg(int(array_contains(cells, wanted)))"
    recall_lower_bound = F.expr(
        f"{recall_sql} - 2 * sqrt({recall_sql} * (1 - {recall_sql}) * {k} / count(*))"
    )
    recalls = (
        trials_df.join(ground_truth_df, "acct")
        .groupBy("step")
        .agg(recall_lower_bound)
        .collect()
    )
    return min(
        (
            step / _FRACTION_STEPS
            for step, lower_bound in recalls
            if lower_bound > target_recall
        ),
        default=1.0,
    )


def find_nearest_accounts(
    queries_df: DataFrame,
    targets_df: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    calibration_size: int = 500,
) -> DataFrame:
    """Return ``(acct, match, match_rank, distance)`` for the ``k`` nearest targets of each query.

    Both DataFrames have ``acct`` and ``point`` columns, and self-matches are excluded. With high
    probability, recall is at least ``target_recall``; a value of 1 makes the search exact. The
    probe fraction is calibrated by searching ``calibration_size`` queries exactly, with a margin
    for sampling error. The number of cells, and hence the cost per query, scales with the square
    root of the number of targets.
    """
    # Among targets with an identical point, only the first k + 1 by account can ever be returned.
    targets_df = get_top_n_per_group(targets_df, ["point"], ["acct"], k + 1, "copy")
    targets_df, target_count = materialize_with_count(
        targets_df.select("acct", "point")
    )
    cell_count = min(isqrt(target_count), ceil(target_count / (10 * k)))
    if cell_count < 2:
        queries_df, targets_df = (
            df.withColumn("cell", F.lit(0)) for df in (queries_df, targets_df)
        )
        return _select_top_k(
            _search_cells(materialize(queries_df), materialize(targets_df), k), k
        )

    stride = ceil(target_count / (cell_count * _TRAINING_POINTS_PER_CELL))
    train_df = targets_df.filter(F.pmod(F.xxhash64("acct"), F.lit(stride)) == 0)
    model = fit_kmeans(
        train_df,
        target_count // stride,
        k=cell_count,
        seed=0,
        maxIter=5,
        initMode="random",
    )
    centroids = np.stack(model.clusterCenters())
    queries_df, targets_df = (
        materialize(df.select("acct", "point", _assign_cell(centroids).alias("cell")))
        for df in (queries_df, targets_df)
    )
    same_cell_df = materialize(
        _select_top_k(_search_cells(queries_df, targets_df, k), k)
    )
    bounds_df = same_cell_df.filter(F.col("match_rank") == k).selectExpr(
        "acct", "distance AS bound"
    )
    queries_df = queries_df.join(bounds_df, "acct", "left")
    probe_fraction = _calibrate_probe_fraction(
        queries_df, targets_df, centroids, k, target_recall, calibration_size
    )
    other_cells = F.array_remove(
        _select_probe_cells(centroids, F.lit(probe_fraction)), F.col("cell")
    )
    probes_df = materialize(queries_df.withColumn("cell", other_cells)).withColumn(
        "cell", F.explode("cell")
    )
    return _select_top_k(
        same_cell_df.drop("match_rank").union(_search_cells(probes_df, targets_df, k)),
        k,
    )
