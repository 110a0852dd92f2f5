"""Account features computed from the relation view or directly from the ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import cleaning
from ledgerlens.functions.catalog import DIMENSIONS, Dimension, get_flag_feature_name
from ledgerlens.functions.tallies import FeatureAggregator, quote_identifier
from ledgerlens.operators.joins import HotKeys, lookup_join
from ledgerlens.operators.ordering import add_row_numbers
from ledgerlens.operators.relations import (
    LEG_KEY,
    get_linked_legs,
    aggregate_over_links,
    build_relation_links,
)
from ledgerlens.schema import (
    ALERT,
    DETAIL_COLUMNS,
    LISTED_PAYEE,
    MAX_FLAGS,
    InputError,
    require_columns,
)
from ledgerlens.sources.storage import materialize, materialize_with_count


def clean_transfer_details(view: DataFrame, unpad_channel: bool = True) -> DataFrame:
    """Cast and normalize the transfer detail columns; all other columns come first, unchanged.

    Amount and day become doubles (null if not numeric), the time becomes ``txn_hour``, a null
    currency becomes ``UNK`` and, with ``unpad_channel``, a channel's leading zero is stripped.
    """
    require_columns(view, DETAIL_COLUMNS, "the view")
    dtypes = {name.lower(): dtype for name, dtype in view.dtypes}

    def to_double(name: str) -> Column:
        parse = (
            cleaning.try_parse_number
            if dtypes[name] == "string"
            else cleaning.nan_to_null
        )
        return parse(F.col(name)).alias(name)

    def to_string(name: str) -> Column:
        return F.col(name).cast("string")

    channel = to_string("channel_type")
    return view.select(
        *(
            quote_identifier(name)
            for name in view.columns
            if name.lower() not in DETAIL_COLUMNS
        ),
        *(
            to_string(name).alias(name)
            for name in ("from_acct_type", "to_acct_type", "is_self_txn")
        ),
        to_double("txn_amt"),
        to_double("txn_date"),
        cleaning.extract_hour(to_string("txn_time")).alias("txn_hour"),
        cleaning.fill_missing_currency(to_string("currency_type")).alias(
            "currency_type"
        ),
        (cleaning.normalize_channel(channel) if unpad_channel else channel).alias(
            "channel_type"
        ),
    )


def compute_view_features(
    view: DataFrame,
    keys: Sequence[str] = ("acct",),
    by_flag: bool = False,
    dimensions: tuple[Dimension, ...] = DIMENSIONS,
    unpad_channel: bool = True,
) -> DataFrame:
    """Compute one feature row per key, or per key and upper-cased flag, in a single aggregation.

    Rows with a null key are dropped, as are rows with a null flag when ``by_flag`` is set.
    """
    keys = [*keys, "flag"] if by_flag else list(keys)
    require_columns(view, keys, "the view")
    cleaned = clean_transfer_details(view, unpad_channel).dropna(subset=keys)
    if by_flag:
        cleaned = cleaned.withColumn("flag", F.upper("flag"))
    aggregator = FeatureAggregator(dimensions)
    return (
        cleaned.groupBy(*keys)
        .agg(*aggregator.of_rows())
        .select(*keys, *aggregator.features())
    )


def aggregate_legs(
    transfer_legs: DataFrame, aggregator: FeatureAggregator, unpad_channel: bool = True
) -> DataFrame:
    """Compute partial feature aggregates per ``(via, side)``."""
    return (
        clean_transfer_details(transfer_legs, unpad_channel)
        .groupBy(*LEG_KEY)
        .agg(*aggregator.of_rows())
    )


def compute_ledger_features(
    ledger: DataFrame,
    lists: DataFrame,
    by_flag: bool = False,
    dimensions: tuple[Dimension, ...] = DIMENSIONS,
    unpad_channel: bool = True,
    to_before: str = LISTED_PAYEE,
) -> DataFrame:
    """Compute the same features as ``compute_view_features`` without building the relation view.

    Results are grouped by list and account.
    """
    aggregator = FeatureAggregator(dimensions)
    extra_keys = ["flag"] if by_flag else []
    links = build_relation_links(ledger, lists, to_before)
    leg_aggregates = aggregate_legs(
        get_linked_legs(ledger, links), aggregator, unpad_channel
    )
    merged = aggregate_over_links(links, leg_aggregates, aggregator, extra_keys)
    return merged.select("list_name", "acct", *extra_keys, *aggregator.features())


def discover_flags(df: DataFrame, most_flags: int = MAX_FLAGS) -> tuple[str, ...]:
    """Return the sorted distinct non-null flags; raise ``InputError`` if over ``most_flags``."""
    flag_rows = df.select("flag").dropna().distinct().take(most_flags + 1)
    if len(flag_rows) > most_flags:
        raise InputError(
            f"over {most_flags} different flags: too many unless most_flags is raised"
        )
    return tuple(sorted(row.flag for row in flag_rows))


def pivot_flags(
    df: DataFrame, keys: Sequence[str], flags: Sequence[str], value_column: str
) -> DataFrame:
    """Pivot ``value_column`` into ``flag_0``, ``flag_1``... per key, with null for absent flags."""
    pivot_exprs = (
        F.first(
            F.when(F.col("flag") == flag, F.col(value_column)), ignorenulls=True
        ).alias(f"flag_{i}")
        for i, flag in enumerate(flags)
    )
    return df.groupBy(*keys).agg(*pivot_exprs) if flags else df.select(*keys).distinct()


def pivot_flag_features(
    flag_features: DataFrame,
    keys: Sequence[str] = ("acct",),
    flags: Sequence[str] | None = None,
    most_flags: int = MAX_FLAGS,
) -> DataFrame:
    """Pivot per-flag features to one row per key, with zero-filled ``<FLAG>_<feature>`` columns.

    If ``flags`` is omitted, they are inferred from the data, with at most ``most_flags`` allowed.
    """
    feature_names = [
        name for name in flag_features.columns if name not in (*keys, "flag")
    ]
    packed = flag_features.selectExpr(
        *keys,
        "flag",
        f"struct({', '.join(map(quote_identifier, feature_names))}) AS own",
    )
    if flags is None:
        packed = materialize(packed)
        flags = discover_flags(packed, most_flags)
    return pivot_flags(packed, keys, flags, "own").selectExpr(
        *keys,
        *(
            f"coalesce(flag_{i}.{quote_identifier(name)}, 0) AS {quote_identifier(get_flag_feature_name(flag, name))}"
            for i, flag in enumerate(flags)
            for name in feature_names
        ),
    )


def to_sparse_flag_features(
    flag_features: DataFrame, keys: Sequence[str] = ("acct",)
) -> DataFrame:
    """Unpivot per-flag features to ``(*keys, feature, feature_value)``, dropping nulls and zeros.

    The output schema does not depend on the flags, so any number of them is supported.
    """
    feature_names = [
        name for name in flag_features.columns if name not in (*keys, "flag")
    ]
    values_sql = ", ".join(
        f"CAST({quote_identifier(name)} AS DOUBLE)" for name in feature_names
    )
    exploded = flag_features.selectExpr(
        *keys, "flag", f"posexplode(array({values_sql})) AS (n, feature_value)"
    )
    name = F.concat_ws("_", "flag", F.lit(feature_names)[F.col("n")]).alias("feature")
    return exploded.filter("feature_value != 0").select(*keys, name, "feature_value")


def one_hot_encode(view: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-hot encode the observed values of the six categorical columns as sparse indicators.

    Indicators are indexed from 0 in name order. The vocabulary is kept as a DataFrame, so free text
    in a categorical column slows the job down but cannot exhaust memory.
    """
    columns = [dimension.column for dimension in DIMENSIONS]
    prefixed = clean_transfer_details(view).select(
        *keys,
        *(
            F.concat(F.lit(f"{dim.name}_"), dim.column).alias(dim.column)
            for dim in DIMENSIONS
        ),
    )
    categories = (
        prefixed.select(F.explode(F.array(*columns)).alias("name")).dropna().distinct()
    )
    numbered = add_row_numbers(categories, ["name"], "position")
    vocabulary, vocabulary_size = materialize_with_count(
        numbered.selectExpr("name", "int(position - 1) AS n")
    )
    indexed = prefixed
    for column in columns:
        index_lookup = vocabulary.toDF(column, f"{column}_index")
        indexed = lookup_join(
            indexed, index_lookup, column, "left", HotKeys(prefixed.select(column))
        )

    def to_sorted_array(names: Sequence[str]) -> Column:
        return F.sort_array(F.array_compact(F.array(*names)))

    return indexed.select(
        *keys,
        F.lit(vocabulary_size).cast("int").alias("indicator_count"),
        to_sorted_array([f"{column}_index" for column in columns]).alias(
            "active_indexes"
        ),
        to_sorted_array(columns).alias("active_names"),
    )


def summarize_flags(view: DataFrame) -> DataFrame:
    """Count rows and accounts per list and upper-cased flag; mark flags a per-flag model uses."""
    require_columns(view, ["list_name", "flag", "acct"], "the view")
    flag_counts = view.groupBy("list_name", F.upper("flag").alias("flag")).agg(
        F.count("*").alias("row_count"), F.count_distinct("acct").alias("account_count")
    )
    is_training_flag = (
        f"list_name = '{ALERT}' AND account_count > 0 AND flag IS NOT NULL"
    )
    return flag_counts.selectExpr(
        "*", f"max({is_training_flag}) OVER (PARTITION BY flag) AS used_by_model"
    )
