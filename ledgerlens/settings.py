"""Settings that determine the output of a scoring run."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from ledgerlens.functions.catalog import DEFAULT_GROUPS, FEATURE_GROUPS
from ledgerlens.schema import LISTED_PAYEE, MAX_FLAGS, TO_BEFORE_MODES, InputError
from ledgerlens.sources.storage import claim

SETTINGS_FILENAME = "settings.json"


@dataclass(frozen=True)
class ScoringSettings:
    """Feature, ensemble and cutoff settings for a scoring run.

    Attributes:
        by_flag: compute features per relation type instead of pooling all four.
        to_before: how the ``TO_BEFORE`` relation is interpreted; see ``operators.relations``.
        feature_groups: the enabled groups from ``functions.catalog.FEATURE_GROUPS``.
        unpad_channel: treat channel ``03`` as channel ``3``.
        most_flags: with ``by_flag``, the maximum number of flags to pivot; more raise an error.
        members: number of forests in the ensemble, each trained on its own balanced sample.
        trees: number of trees per forest.
        max_depth: maximum depth of a tree.
        min_leaf_rows: minimum number of training rows in a leaf.
        max_bins: maximum number of bins per feature when searching for a split.
        seed: base random seed; member ``i`` samples and trains with ``seed + i``.
        top_n: number of highest-scoring accounts that get label 1.
    """

    by_flag: bool = False
    to_before: str = LISTED_PAYEE
    feature_groups: tuple[str, ...] = DEFAULT_GROUPS
    unpad_channel: bool = True
    most_flags: int = MAX_FLAGS
    members: int = 240
    trees: int = 200
    max_depth: int = 20
    min_leaf_rows: int = 5
    max_bins: int = 32
    seed: int = 42
    top_n: int = 240

    def __post_init__(self) -> None:
        unknown_groups = sorted(set(self.feature_groups) - set(FEATURE_GROUPS))
        if unknown_groups:
            raise InputError(f"unknown feature group(s): {', '.join(unknown_groups)}")
        if not self.feature_groups:
            raise InputError("no features: switch on at least one feature group")
        if self.to_before not in TO_BEFORE_MODES:
            raise InputError(f"to_before must be one of {', '.join(TO_BEFORE_MODES)}")
        for name in ("most_flags", "members", "trees", "max_depth", "min_leaf_rows"):
            if getattr(self, name) < 1:
                raise InputError(f"{name} must be at least 1")
        if self.max_bins < 2 or self.max_depth > 30:
            raise InputError("max_bins must be at least 2, and max_depth at most 30")
        for name in ("seed", "top_n"):
            if getattr(self, name) < 0:
                raise InputError(f"{name} must not be negative")
        ordered_groups = tuple(
            group for group in FEATURE_GROUPS if group in self.feature_groups
        )
        object.__setattr__(self, "feature_groups", ordered_groups)

    def flipping(self, group: str) -> "ScoringSettings":
        """Return a copy of these settings with one feature group toggled."""
        return replace(self, feature_groups=tuple(set(self.feature_groups) ^ {group}))

    def claim(self, spark: SparkSession, directory: str) -> None:
        """Record these settings in a job directory, or raise if it already has different ones."""
        claim(spark, directory, "settings", asdict(self))
