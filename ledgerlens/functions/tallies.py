"""Mergeable partial aggregates of transfers, from which every feature can be derived.

A partial aggregate is a set of columns: counts, the sum and sum of squared deviations of the
amounts, and min/max values. Merging the partial aggregates of disjoint sets of transfers gives the
aggregate of their union, so a hub account's transfers can be aggregated once and the single-row
result reused for all of its counterparties.

The expressions are SQL strings because a partial aggregate has up to 64 columns, and parsing SQL is
much faster than building the same expression trees through individual calls from Python.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.catalog import Dimension

_AMOUNT_SQL = "nanvl(CAST(txn_amt AS DOUBLE), NULL)"

# Between-group sum of squares, sum(n * (mean - overall mean)^2), using Spark's co-moment
# aggregates. Subtracting raw sums of squares would lose precision on large, nearly equal amounts.
_BETWEEN_GROUP_SS_SQL = (
    "regr_sxy(amount_sum, try_divide(amount_sum, amount_count))"
    " - try_divide(sum(amount_sum), sum(amount_count))"
    " * regr_sxy(amount_count, try_divide(amount_sum, amount_count))"
)

_SUM_AGGREGATES = {
    "row_count": "count(1)",
    "amount_count": f"count({_AMOUNT_SQL})",
    "amount_sum": f"sum({_AMOUNT_SQL})",
    "amount_squares": f"var_pop({_AMOUNT_SQL}) * count({_AMOUNT_SQL})",
}
_MIN_MAX_AGGREGATES = {
    "amount_max": ("max", _AMOUNT_SQL),
    "amount_min": ("min", _AMOUNT_SQL),
    "day_max": ("max", "CAST(txn_date AS DOUBLE)"),
    "day_min": ("min", "CAST(txn_date AS DOUBLE)"),
}

# Added to the date range in the denominator of the transaction frequency.
FREQUENCY_EPSILON = 1e-6

_ACTIVITY_FEATURE_SQL = {
    "total_txn_count": "row_count",
    "txn_amt_mean": "try_divide(amount_sum, amount_count)",
    "txn_amt_std": (
        "IF(amount_max > amount_min, nanvl(sqrt(amount_squares / (amount_count - 1)), 0D), 0D)"
    ),
    "txn_amt_max": "amount_max",
    "txn_amt_min": "amount_min",
    "txn_date_max": "day_max",
    "txn_date_min": "day_min",
    "txn_date_range": "day_max - day_min",
    "txn_frequency": (
        f"row_count / IF(day_max = day_min, 1D, day_max - day_min + {FREQUENCY_EPSILON}D)"
    ),
}


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _to_aliased_columns(expressions: dict[str, str]) -> list[Column]:
    return [
        F.expr(f"{sql} AS {quote_identifier(name)}")
        for name, sql in expressions.items()
    ]


@dataclass(frozen=True)
class FeatureAggregator:
    """Builds aggregate expressions for the nine activity features and the given dimensions."""

    dimensions: tuple[Dimension, ...] = ()

    def _sums(self) -> dict[str, str]:
        return _SUM_AGGREGATES | {
            dim.feature(
                value, "count"
            ): f"count(1) FILTER (WHERE {dim.column} = {value!r})"
            for dim in self.dimensions
            for value in dim.values
        }

    def of_rows(self) -> list[Column]:
        """Return expressions that compute a partial aggregate from cleaned transfer rows."""
        min_max = {
            name: f"{func}({value})"
            for name, (func, value) in _MIN_MAX_AGGREGATES.items()
        }
        return _to_aliased_columns(self._sums() | min_max)

    def merged(self, weight_sql: str = "1") -> list[Column]:
        """Return expressions that merge partial aggregates, weighting by ``weight_sql``."""
        sums = {name: f"sum({quote_identifier(name)})" for name in self._sums()}
        sums["amount_squares"] += f" + greatest({_BETWEEN_GROUP_SS_SQL}, 0D)"
        min_max = {
            name: f"{func}({name})" for name, (func, _) in _MIN_MAX_AGGREGATES.items()
        }
        if weight_sql != "1":
            sums = {name: f"({sql}) * {weight_sql}" for name, sql in sums.items()}
        return _to_aliased_columns(sums | min_max)

    def features(self) -> list[Column]:
        """Return expressions that derive the features from an aggregate, in output order."""
        features = dict(_ACTIVITY_FEATURE_SQL)
        for dimension in self.dimensions:
            for value in dimension.values:
                count_col = dimension.feature(value, "count")
                features[count_col] = quote_identifier(count_col)
                features[dimension.feature(value, "ratio")] = (
                    f"{quote_identifier(count_col)} / row_count"
                )
        return _to_aliased_columns(features)
