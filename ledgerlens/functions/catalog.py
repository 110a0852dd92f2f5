"""Catalog of the 121 account features: names, categorical values and feature groups."""

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Dimension:
    """A categorical column with a count feature and a ratio feature for each known value."""

    name: str
    values: tuple[str, ...] | tuple[int, ...]

    @property
    def column(self) -> str:
        """Name of the source column in the cleaned view rows."""
        return self.name.lower()

    @property
    def group(self) -> str:
        """Name of the feature group that enables this dimension."""
        return f"{self.column}_dist"

    def feature(self, value: str | int, metric: str) -> str:
        """Return a value's ``count`` or ``ratio`` feature name, with ``-`` written as ``minus``."""
        return f"{self.name}_{value}_{metric}".replace("-", "minus")

    @property
    def features(self) -> tuple[str, ...]:
        """All feature names for this dimension, in output order."""
        return tuple(
            self.feature(value, metric)
            for value in self.values
            for metric in ("count", "ratio")
        )


UNKNOWN = "UNK"
UNKNOWN_HOUR = -1

# Only the listed codes get features. Other values still count toward every ratio's denominator.
CURRENCIES = (
    "AUD",
    "CAD",
    "CHF",
    "CNY",
    "EUR",
    "GBP",
    "HKD",
    "JPY",
    "NZD",
    "SGD",
    "THB",
    "TWD",
    "USD",
    "ZAR",
)
DIMENSIONS = (
    Dimension("IS_SELF_TXN", ("UNK", "N", "Y")),
    Dimension("TO_ACCT_TYPE", ("01", "02")),
    Dimension("FROM_ACCT_TYPE", ("01", "02")),
    Dimension("CHANNEL_TYPE", ("1", "2", "3", "4", "5", "6", "7", "99", "UNK")),
    Dimension("txn_hour", (*range(24), UNKNOWN_HOUR)),
    Dimension("currency_type", (*CURRENCIES, "UNK")),
)

AMOUNT_FEATURES = ("txn_amt_mean", "txn_amt_std", "txn_amt_max", "txn_amt_min")
DATE_FEATURES = ("txn_date_max", "txn_date_min", "txn_date_range")
ACTIVITY_FEATURES = (
    "total_txn_count",
    *AMOUNT_FEATURES,
    *DATE_FEATURES,
    "txn_frequency",
)
ALL_FEATURES = (
    *ACTIVITY_FEATURES,
    *(name for dim in DIMENSIONS for name in dim.features),
)

FEATURE_GROUPS = {
    "txn_stats": ("total_txn_count", "txn_frequency"),
    "txn_date_stats": DATE_FEATURES,
    "txn_amt_stats": AMOUNT_FEATURES,
    **{dimension.group: dimension.features for dimension in DIMENSIONS},
}
DEFAULT_GROUPS = tuple(
    group
    for group in FEATURE_GROUPS
    if group not in ("txn_date_stats", "currency_type_dist")
)


def get_selected_features(groups: Iterable[str] = DEFAULT_GROUPS) -> tuple[str, ...]:
    """Return the feature names in the given groups in model input order (sorted by code point)."""
    return tuple(sorted({name for group in groups for name in FEATURE_GROUPS[group]}))


def get_selected_dimensions(
    groups: Iterable[str] = DEFAULT_GROUPS,
) -> tuple[Dimension, ...]:
    """Return the dimensions required by the given feature groups."""
    selected_groups = set(groups)
    return tuple(
        dimension for dimension in DIMENSIONS if dimension.group in selected_groups
    )


def get_flag_feature_name(flag: str, feature: str) -> str:
    """Return the name of a feature computed only over rows with the given flag."""
    return f"{flag}_{feature}"
