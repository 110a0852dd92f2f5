"""Train and load ensemble members, each an MLlib random forest saved in its own directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.learning.locality import FeatureSplits, sort_partitions_by_splits
from ledgerlens.operators.ordering import repartition_deterministically
from ledgerlens.session import map_concurrently
from ledgerlens.settings import ScoringSettings
from ledgerlens.sources.storage import list_child_names, publish, read_json, write_json

# MLlib holds a model in one JVM, so a forest that could exceed this is split into several models.
NODES_PER_MODEL = 500_000

# Each partition builds and shuffles a histogram for every node, however few of its rows reach that
# node. Each fit therefore uses a few large partitions, and concurrent fits use the remaining cores.
_ROWS_PER_PARTITION = 250_000

_MEMBERS_DIR = "members"
_SUMMARY_FILE = "member.json"


class SavedModel(NamedTuple):
    """Metadata for a saved MLlib model holding some or all of the trees of member ``bag``."""

    bag: int
    path: str
    trees: int
    nodes: int


class _FitResult(NamedTuple):
    name: str
    trees: int
    nodes: int
    importances: np.ndarray


@dataclass(frozen=True)
class Member:
    """An ensemble member's saved models and normalized impurity-based feature importances."""

    models: Sequence[SavedModel]
    importances: Sequence[float]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, bag: int) -> "Member":
        """Read a completed member's summary without loading its trees."""
        member_dir = f"{folder}/{_MEMBERS_DIR}/{bag}"
        summary = read_json(spark, member_dir, _SUMMARY_FILE)
        models = [
            SavedModel(bag, f"{member_dir}/{name}", **counts)
            for name, counts in summary["models"].items()
        ]
        return cls(models, summary["importances"])


def list_completed_members(spark: SparkSession, folder: str) -> set[int]:
    """Return the IDs of the members that are fully written to the ensemble directory."""
    return {
        int(name)
        for name in list_child_names(spark, f"{folder}/{_MEMBERS_DIR}")
        if name.isdigit()
    }


def fit_member(
    rows: DataFrame,
    size: int,
    feature_count: int,
    settings: ScoringSettings,
    folder: str,
    bag: int,
    max_concurrent_fits: int = 1,
    on_fit: Callable[[SavedModel, RandomForestClassificationModel], None] | None = None,
    cuts: FeatureSplits = (),
) -> None:
    """Train a member on ``size`` rows of ``(label, acct, features)`` and save it.

    The result depends only on the rows, settings and ``cuts``, not on the session or cluster.
    The ``on_fit`` callback receives each fitted model while it is still in memory.
    """
    spark = rows.sparkSession
    sorted_df = repartition_deterministically(
        rows,
        size,
        ["acct", "label"],
        fewest_partitions=1,
        rows_per_partition=_ROWS_PER_PARTITION,
    )
    sorted_df = sort_partitions_by_splits(sorted_df, cuts, "acct", "label")
    train_df = sorted_df.select("label", array_to_vector("features").alias("features"))
    max_nodes_per_tree = 2 * min(
        2**settings.max_depth, ceil(size / settings.min_leaf_rows)
    )
    safe_tree_count = max(1, NODES_PER_MODEL // max_nodes_per_tree)

    def fit_forest(output_dir: str, tree_ids: range) -> _FitResult:
        forest = RandomForestClassifier(
            numTrees=len(tree_ids),
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(isqrt(feature_count)),
            seed=settings.seed + bag + (tree_ids.start << 32),
            # Cache each row's node ID to avoid traversing every tree from the root at each level.
            cacheNodeIds=True,
            checkpointInterval=-1,
        ).fit(train_df)
        name = f"trees-{tree_ids.start}"
        node_count = forest.totalNumNodes
        forest.save(f"{output_dir}/{name}")
        if on_fit:
            path = f"{folder}/{_MEMBERS_DIR}/{bag}/{name}"
            # Copying drops the training summary, which cannot be serialized into a task.
            on_fit(SavedModel(bag, path, len(tree_ids), node_count), forest.copy())
        return _FitResult(
            name, len(tree_ids), node_count, forest.featureImportances.toArray()
        )

    def write_member(output_dir: str) -> None:
        tree_ids = range(settings.trees)
        first_fit = fit_forest(output_dir, tree_ids[:safe_tree_count])
        remaining_ids = tree_ids[safe_tree_count:]
        # Every fit re-bins all rows, and trees are usually far smaller than the worst case. Size
        # the remaining models from the first fit, with headroom for trees twice as large.
        batch_size = max(
            safe_tree_count, NODES_PER_MODEL * first_fit.trees // (2 * first_fit.nodes)
        )
        batches = [
            remaining_ids[i : i + batch_size]
            for i in range(0, len(remaining_ids), batch_size)
        ]
        results = [
            first_fit,
            *map_concurrently(
                spark, partial(fit_forest, output_dir), batches, max_concurrent_fits
            ),
        ]
        models = {
            result.name: {"trees": result.trees, "nodes": result.nodes}
            for result in results
        }
        weighted_importances = sum(
            result.trees * result.importances for result in results
        )
        importances = (
            weighted_importances / (weighted_importances.sum() or 1)
        ).tolist()
        write_json(
            spark,
            output_dir,
            _SUMMARY_FILE,
            {"models": models, "importances": importances},
        )

    train_df.persist()
    try:
        publish(spark, f"{folder}/{_MEMBERS_DIR}", str(bag), write_member)
    finally:
        train_df.unpersist()
