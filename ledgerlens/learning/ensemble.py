"""Ensemble of saved MLlib random forests, and batch scoring of accounts with it.

The full ensemble has 48,000 trees and grows with the alert list, so it is never loaded all at once.
Each pass over the materialized accounts applies a batch of models and materializes their votes.
Only the votes are shuffled, not the feature vectors.
"""

from collections.abc import Callable, Container, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from math import ceil
from operator import add

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.learning.locality import FeatureSplits, sort_partitions_by_splits
from ledgerlens.learning.matrix import FeatureMatrix
from ledgerlens.learning.members import NODES_PER_MODEL, Member, SavedModel
from ledgerlens.operators.ordering import get_top_n
from ledgerlens.schema import InputError
from ledgerlens.session import get_max_concurrent_jobs, map_concurrently
from ledgerlens.settings import ScoringSettings
from ledgerlens.sources.literals import create_literal_df
from ledgerlens.sources.storage import exists, materialize, read_json, write_json

_METADATA_FILE = "ensemble.json"
_MODELS_PER_PASS = 16

# Run passes concurrently to keep the cores busy while one pass loads and distributes its models.
_MAX_CONCURRENT_PASSES = 4
_NODES_PER_PASS = 2 * NODES_PER_MODEL // _MAX_CONCURRENT_PASSES

# Decimal sums are exact, so they do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(24, 15)"


def _vectors(matrix: FeatureMatrix, cuts: FeatureSplits) -> DataFrame:
    rows = sort_partitions_by_splits(matrix.stored().rows, cuts)
    return rows.select("acct", array_to_vector("features").alias("features"))


def _partition_for_scoring(vectors_df: DataFrame, concurrency: int) -> DataFrame:
    """Coalesce the vectors to a partition count suited to the number of concurrent passes."""
    if concurrency <= 1:
        return vectors_df
    # Each task deserializes its own copy of the models, so use few partitions per pass, but enough
    # that half of the passes can saturate the cores.
    num_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
    return vectors_df.coalesce(ceil(2 * num_cores / concurrency))


def _compute_forest_votes(
    forest: RandomForestClassificationModel, rows: DataFrame, output_col: str
) -> tuple[DataFrame, Column]:
    """Return the rows with raw predictions in ``output_col``, and the summed class 1 tree votes."""
    forest.setRawPredictionCol(output_col).setProbabilityCol("").setPredictionCol("")
    return forest.transform(rows), vector_to_array(output_col)[1].cast(
        _EXACT_DECIMAL_TYPE
    )


class VoteCollector(AbstractContextManager):
    """Collects votes on one feature matrix from newly fitted models to avoid reloading them."""

    def __init__(
        self, matrix: FeatureMatrix, cuts: FeatureSplits, concurrency: int
    ) -> None:
        self.matrix = matrix
        self.votes: dict[SavedModel, DataFrame] = {}
        self._vectors = _vectors(matrix, cuts).persist()
        self._at_once = concurrency

    def cast(self, model: SavedModel, forest: RandomForestClassificationModel) -> None:
        """Score the matrix with one model and materialize its ``(acct, votes)``."""
        rows, votes = _compute_forest_votes(
            forest, _partition_for_scoring(self._vectors, self._at_once), "raw"
        )
        self.votes[model] = materialize(rows.select("acct", votes.alias("votes")))

    def __exit__(self, *_: object) -> None:
        self._vectors.unpersist()


@dataclass(frozen=True)
class Ensemble:
    """Ensemble members saved in a folder, with their training settings and feature layout."""

    spark: SparkSession
    folder: str
    settings: ScoringSettings
    names: Sequence[str]
    flags: Sequence[str] | None
    cuts: FeatureSplits = ()
    ballot: VoteCollector | None = None

    def member_probabilities(self, matrix: FeatureMatrix) -> DataFrame:
        """Return ``(bag, acct, probability)``: the class 1 probability per member and account."""

        def explode_votes(votes: Mapping[SavedModel, Column]) -> Column:
            pairs = (
                F.struct(F.lit(model.bag), votes_col)
                for model, votes_col in votes.items()
            )
            return F.inline(F.array(*pairs)).alias("bag", "votes")

        probability = (F.sum("votes").cast("double") / self.settings.trees).alias(
            "probability"
        )
        return (
            self._apply(matrix, explode_votes).groupBy("bag", "acct").agg(probability)
        )

    def probabilities(self, matrix: FeatureMatrix) -> DataFrame:
        """Return ``(acct, probability, members_averaged)``, averaging all members equally.

        The training negatives are unlabelled rather than confirmed, so the score is suitable for
        ranking accounts but is not a calibrated fraud probability.
        """

        def sum_votes(votes: Mapping[SavedModel, Column]) -> Column:
            num_trees = F.lit(sum(model.trees for model in votes)).alias("trees")
            return F.struct(
                reduce(add, votes.values()).alias("votes"), num_trees
            ).alias("part")

        return (
            self._apply(matrix, sum_votes)
            .groupBy("acct")
            .agg(
                F.expr("double(sum(part.votes)) / sum(part.trees) AS probability"),
                F.expr(
                    f"int(sum(part.trees) DIV {self.settings.trees}) AS members_averaged"
                ),
            )
        )

    def member_importances(self) -> DataFrame:
        """Return ``(bag, feature, importance)``: each forest's normalized impurity decrease."""
        rows = ((bag, member.importances) for bag, member in enumerate(self._members))
        members_df = create_literal_df(
            self.spark, rows, "bag int, shares array<double>"
        )
        importance_map = F.map_from_arrays(F.lit(list(self.names)), "shares")
        return members_df.select(
            "bag", F.explode(importance_map).alias("feature", "importance")
        )

    def importances(self) -> DataFrame:
        """Return ``(feature, importance_mean, importance_rank)``, most important first."""
        # Round importances down so that their means never sum to more than 1.
        total = F.sum(
            F.floor(F.col("importance").cast(_EXACT_DECIMAL_TYPE), F.lit(13))
        ).cast("double")
        mean = (total / self.settings.members).alias("importance_mean")
        means_df = self.member_importances().groupBy("feature").agg(mean)
        order_by = [F.desc("importance_mean"), "feature"]
        return get_top_n(means_df, order_by, len(self.names), "importance_rank")

    def mark_complete(self) -> None:
        """Write the metadata file that makes the ensemble loadable once all members are saved."""
        metadata = {
            "settings": asdict(self.settings),
            "feature_names": self.names,
            "flags": self.flags,
            "cuts": self.cuts,
        }
        if not Ensemble.is_saved(self.spark, self.folder):
            write_json(self.spark, self.folder, _METADATA_FILE, metadata)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Check whether a folder contains a complete ensemble."""
        return exists(spark, f"{folder}/{_METADATA_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ensemble":
        """Load a trained ensemble from a folder, such as the output of a scoring run."""
        metadata = read_json(spark, folder, _METADATA_FILE)
        if metadata is None:
            raise InputError(f"{folder} holds no complete ensemble")
        settings = ScoringSettings(**metadata["settings"])
        feature_names = metadata["feature_names"]
        flags = metadata["flags"]
        return cls(
            spark, folder, settings, feature_names, flags, metadata.get("cuts", ())
        )

    @cached_property
    def _members(self) -> list[Member]:
        return [
            Member.load(self.spark, self.folder, bag)
            for bag in range(self.settings.members)
        ]

    def _passes(
        self, scored_models: Container[SavedModel]
    ) -> Iterator[list[SavedModel]]:
        batch: list[SavedModel] = []
        for model in (
            m
            for member in self._members
            for m in member.models
            if m not in scored_models
        ):
            num_nodes = model.nodes + sum(other.nodes for other in batch)
            if batch and (
                num_nodes > _NODES_PER_PASS or len(batch) == _MODELS_PER_PASS
            ):
                yield batch
                batch = []
            batch.append(model)
        if batch:
            yield batch

    def _apply(
        self,
        matrix: FeatureMatrix,
        combine_votes: Callable[[Mapping[SavedModel, Column]], Column],
    ) -> DataFrame:
        """Apply ``combine_votes`` to the models' summed tree votes for each pass and account."""
        if list(matrix.names) != list(self.names):
            mismatched = sorted(set(matrix.names) ^ set(self.names)) or ["their order"]
            raise InputError(
                f"the features differ from those of the ensemble: {', '.join(mismatched)}"
            )
        cached_votes = (
            self.ballot.votes if self.ballot and self.ballot.matrix is matrix else {}
        )
        vote_dfs = [
            df.select("acct", combine_votes({model: df.votes}))
            for model, df in cached_votes.items()
        ]
        vectors_df = _vectors(matrix, self.cuts)
        passes = list(self._passes(cached_votes))
        concurrency = min(
            len(passes), _MAX_CONCURRENT_PASSES, get_max_concurrent_jobs(self.spark)
        )

        def run_pass(models: list[SavedModel]) -> DataFrame:
            paths = [model.path for model in models]
            rows = _partition_for_scoring(vectors_df, concurrency)
            votes = {}
            forests = map_concurrently(
                self.spark, RandomForestClassificationModel.load, paths
            )
            for model, forest in zip(models, forests):
                rows, votes[model] = _compute_forest_votes(
                    forest, rows, f"votes_{len(votes)}"
                )
            return materialize(rows.select("acct", combine_votes(votes)))

        if len(passes) > 1:
            vectors_df.persist()
        try:
            vote_dfs += map_concurrently(self.spark, run_pass, passes, concurrency)
        finally:
            vectors_df.unpersist()
        return _union_all(vote_dfs)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree to keep query planning cheap for hundreds of inputs."""
    mid = len(dfs) // 2
    return _union_all(dfs[:mid]).union(_union_all(dfs[mid:])) if mid else dfs[0]
