"""Train the ensemble: one MLlib random forest per class-balanced sample.

Members are independent, so several are fitted concurrently. Each is saved as soon as it finishes,
and rerunning training in the same directory fits only the missing members.
"""

from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.learning.bags import BagThresholds, sample_bags
from ledgerlens.learning.ensemble import VoteCollector, Ensemble
from ledgerlens.learning.locality import select_feature_splits
from ledgerlens.learning.matrix import FeatureMatrix
from ledgerlens.learning.members import list_completed_members, fit_member
from ledgerlens.schema import InputError
from ledgerlens.session import get_max_concurrent_jobs, map_concurrently
from ledgerlens.settings import SETTINGS_FILENAME, ScoringSettings
from ledgerlens.sources.storage import list_child_names, claim, new_scratch_path

# Trees trained on smaller samples stay in the CPU cache regardless of row order.
_FEWEST_ROWS_TO_ORDER = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """A materialized feature matrix and the training sample for each ensemble member."""

    matrix: FeatureMatrix
    settings: ScoringSettings
    bags: BagThresholds

    @classmethod
    def of(cls, matrix: FeatureMatrix, settings: ScoringSettings) -> "TrainingSet":
        """Sample the bags, raising if there are no positives or they outnumber the candidates."""
        matrix = matrix.stored()
        return cls(
            matrix, settings, sample_bags(matrix.rows, settings.members, settings.seed)
        )

    @cached_property
    def candidates(self) -> FeatureMatrix:
        """The feature matrix of the accounts to score (label 0)."""
        return self.matrix.with_rows(
            self.matrix.rows.filter("label = 0"), self.bags.candidates
        )

    def train(
        self,
        folder: str | None = None,
        member_budget: int | None = None,
        voting: bool = False,
    ) -> Ensemble | None:
        """Train the ensemble, save it to ``folder`` (a scratch path by default) and return it.

        With a ``member_budget``, train at most that many members and return None if more remain.
        With ``voting``, each model scores the ``candidates`` as soon as it is fitted, so the
        returned ensemble can score them without reloading the models.
        """
        spark = self.matrix.rows.sparkSession
        matrix = self.matrix
        folder = str(folder or new_scratch_path(spark, "ensemble")).rstrip("/")
        self._claim(folder)
        pending_bags = sorted(
            set(range(self.settings.members)) - list_completed_members(spark, folder)
        )
        bags_to_fit = pending_bags[:member_budget]
        sample_size = 2 * self.bags.positives
        splits = (
            select_feature_splits(matrix)
            if sample_size >= _FEWEST_ROWS_TO_ORDER
            else ()
        )
        concurrency = min(len(bags_to_fit), get_max_concurrent_jobs(spark))
        collector = (
            VoteCollector(self.candidates, splits, concurrency)
            if voting and bags_to_fit == pending_bags
            else None
        )

        def fit_bag(bag: int) -> None:
            sample_df = matrix.rows.filter(self.bags.trains_on(F.lit(bag)))
            max_concurrent_fits = max(
                1, get_max_concurrent_jobs(spark) // len(bags_to_fit)
            )
            feature_count = len(matrix.names)
            on_fit = collector.cast if collector else None
            fit_member(
                sample_df,
                sample_size,
                feature_count,
                self.settings,
                folder,
                bag,
                max_concurrent_fits,
                on_fit,
                splits,
            )

        matrix.rows.persist()
        try:
            with collector or nullcontext():
                map_concurrently(spark, fit_bag, bags_to_fit)
        finally:
            matrix.rows.unpersist()
        if bags_to_fit != pending_bags:
            return None
        ensemble = Ensemble(
            spark, folder, self.settings, matrix.names, matrix.flags, splits, collector
        )
        ensemble.mark_complete()
        return ensemble

    def member_scores(self) -> DataFrame:
        """Train the ensemble and return ``(bag, acct, in_bag, probability)`` per member and candidate."""
        scores_df = self.train(voting=True).member_probabilities(self.candidates)
        in_bag = self.bags.draws(F.col("bag")).alias("in_bag")
        return scores_df.select("bag", "acct", in_bag, "probability")

    def _claim(self, folder: str) -> None:
        """Reserve the directory, raising if it holds anything but an earlier run of this ensemble."""
        spark = self.matrix.rows.sparkSession
        visible_names = [
            name for name in list_child_names(spark, folder) if not name.startswith("_")
        ]
        if visible_names and SETTINGS_FILENAME not in visible_names:
            raise InputError(f"{folder} is in use and holds no ensemble")
        self.settings.claim(spark, folder)
        (checksum,) = self.matrix.rows.selectExpr(
            "bit_xor(xxhash64(label, acct))"
        ).head()
        claim(
            spark,
            folder,
            "samples",
            {"features": self.matrix.names, "accounts": checksum},
        )


def compute_oob_scores(member_scores_df: DataFrame) -> DataFrame:
    """Compute the mean in-bag and out-of-bag probability for each candidate.

    A member that trained on a candidate as a negative scores it too low, so ``probability_out`` is
    the less biased estimate.
    """
    in_bag = F.col("in_bag")
    probability = F.col("probability")
    return member_scores_df.groupBy("acct").agg(
        F.count_if(in_bag).cast("int").alias("members_in"),
        F.count_if(~in_bag).cast("int").alias("members_out"),
        F.avg(F.when(in_bag, probability)).alias("probability_in"),
        F.avg(F.when(~in_bag, probability)).alias("probability_out"),
    )
