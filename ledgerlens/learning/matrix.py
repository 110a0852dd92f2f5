"""Build the feature matrix: one labelled feature array per list and account."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.catalog import (
    get_flag_feature_name,
    get_selected_dimensions,
    get_selected_features,
)
from ledgerlens.functions.tallies import quote_identifier
from ledgerlens.operators.features import (
    discover_flags,
    compute_ledger_features,
    pivot_flags,
    compute_view_features,
)
from ledgerlens.schema import ALERT, LIST_NAMES
from ledgerlens.settings import ScoringSettings
from ledgerlens.sources.storage import materialize, materialize_with_count

_TXN_COUNT_FEATURE = "total_txn_count"


@dataclass(frozen=True)
class FeatureMatrix:
    """A ``(label, acct, features)`` DataFrame with the feature name for each array index.

    Alerted accounts have label 1 and accounts to score have label 0; an account on both lists has
    one row per label. ``flags`` lists the pivoted relation flags, or is None when features are
    aggregated across flags. ``size`` is the row count, known once the matrix is materialized.
    """

    rows: DataFrame
    names: Sequence[str]
    flags: Sequence[str] | None = None
    size: int | None = None

    def with_rows(self, df: DataFrame, row_count: int | None = None) -> "FeatureMatrix":
        """Return a matrix with the given rows and the same feature layout."""
        return FeatureMatrix(df, self.names, self.flags, row_count)

    def stored(self) -> "FeatureMatrix":
        """Materialize and count the matrix, unless its size is already known."""
        return (
            self
            if self.size is not None
            else self.with_rows(*materialize_with_count(self.rows))
        )

    def keeping(self, feature_names: Sequence[str]) -> "FeatureMatrix":
        """Select a subset of the features, in the given order."""
        elements_sql = ", ".join(
            f"features[{self.names.index(name)}]" for name in feature_names
        )
        selected_df = self.rows.selectExpr(
            "label", "acct", f"array({elements_sql}) AS features"
        )
        return FeatureMatrix(selected_df, tuple(feature_names), self.flags, self.size)

    def as_columns(self) -> DataFrame:
        """Expand the feature array into one named column per feature."""
        columns = (
            f"features[{i}] AS {quote_identifier(name)}"
            for i, name in enumerate(self.names)
        )
        return self.rows.selectExpr("label", "acct", *columns)

    def with_names_attached(self) -> DataFrame:
        """Return the rows with the ordered feature names in the ``features`` column metadata."""
        return self.rows.withMetadata("features", {"feature_names": list(self.names)})

    def transfer_counts(self) -> DataFrame:
        """Return ``(acct, total_txn_count)`` summed over flags; null if the feature is disabled."""
        count_exprs = [
            f"features[{i}]"
            for i, name in enumerate(self.names)
            if name.endswith(_TXN_COUNT_FEATURE)
        ]
        return self.rows.selectExpr(
            "acct",
            f"bigint({' + '.join(count_exprs) or 'NULL'}) AS {_TXN_COUNT_FEATURE}",
        )

    def ratio_points(self) -> DataFrame:
        """Return ``(label, acct, point)`` using only the ratio features, which share a scale."""
        ratio_matrix = self.keeping(
            [name for name in self.names if name.endswith("_ratio")]
        )
        return ratio_matrix.rows.withColumnRenamed("features", "point")


def assemble_feature_matrix(
    features_df: DataFrame,
    settings: ScoringSettings,
    flags: Sequence[str] | None = None,
) -> FeatureMatrix:
    """Label the rows, select the enabled features in name order and fill nulls and NaNs with 0.

    In per-flag mode, the layout uses ``flags`` if given and the alert list's flags otherwise. Other
    flags are dropped, and an account with no rows for a flag gets zeros for that flag's features.
    """
    feature_names = get_selected_features(settings.feature_groups)
    features_sql = f"transform(array({', '.join(feature_names)}), value -> nanvl(coalesce(value, 0D), 0D))"
    labelled_df = features_df.filter(F.col("list_name").isin(*LIST_NAMES)).selectExpr(
        f"int(list_name = '{ALERT}') AS label",
        "acct",
        *(["flag"] if settings.by_flag else []),
        f"{features_sql} AS features",
    )
    if not settings.by_flag:
        return FeatureMatrix(labelled_df, feature_names)
    if flags is None:
        labelled_df = materialize(labelled_df)
        flags = discover_flags(labelled_df.filter("label = 1"), settings.most_flags)
    return _pivot_by_flag(labelled_df, feature_names, tuple(flags))


def _pivot_by_flag(
    df: DataFrame, feature_names: Sequence[str], flags: tuple[str, ...]
) -> FeatureMatrix:
    layout = sorted(
        (get_flag_feature_name(flag, name), flag_index, position)
        for flag_index, flag in enumerate(flags)
        for position, name in enumerate(feature_names, start=1)
    )
    # The global name sort splits a flag's array only where another flag's names interleave with it.
    slice_exprs = []
    for flag_index, entries in groupby(layout, key=lambda entry: entry[1]):
        positions = [position for _, _, position in entries]
        slice_sql = f"slice(flag_{flag_index}, {positions[0]}, {len(positions)})"
        slice_exprs.append(f"coalesce({slice_sql}, array_repeat(0D, {len(positions)}))")
    concat_sql = (
        f"concat({', '.join(slice_exprs)})" if slice_exprs else "array_repeat(0D, 0)"
    )
    # Arrays use sort-based aggregation. Repartition first to avoid sorting on both sides of the shuffle.
    pivoted_df = pivot_flags(
        df.repartition("label", "acct"), ["label", "acct"], flags, "features"
    )
    pivoted_df = pivoted_df.selectExpr("label", "acct", f"{concat_sql} AS features")
    return FeatureMatrix(pivoted_df, tuple(name for name, _, _ in layout), flags)


def build_matrix_from_ledger(
    ledger_df: DataFrame,
    lists_df: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
    flags: Sequence[str] | None = None,
) -> FeatureMatrix:
    """Build the feature matrix for the listed accounts that have transfers."""
    dimensions = get_selected_dimensions(settings.feature_groups)
    features_df = compute_ledger_features(
        ledger_df,
        lists_df,
        settings.by_flag,
        dimensions,
        settings.unpad_channel,
        settings.to_before,
    )
    return assemble_feature_matrix(features_df, settings, flags)


def build_matrix_from_views(
    views_df: DataFrame,
    settings: ScoringSettings = ScoringSettings(),
    flags: Sequence[str] | None = None,
) -> FeatureMatrix:
    """Build the feature matrix from view rows that have a ``list_name`` column."""
    dimensions = get_selected_dimensions(settings.feature_groups)
    features_df = compute_view_features(
        views_df,
        ["list_name", "acct"],
        settings.by_flag,
        dimensions,
        settings.unpad_channel,
    )
    return assemble_feature_matrix(features_df, settings, flags)
