"""Scan-time prefilters that drop irrelevant rows from a large table before it is shuffled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.sizes import get_broadcast_threshold, estimate_size_bytes
from ledgerlens.schema import TRANSFER_COLUMNS

# Bloom filters use 2^16 to 2^21 64-bit words, enough for about 50 million keys.
_MIN_BLOOM_WORDS = 1 << 16
_MAX_BLOOM_WORDS = 1 << 21
_KEY_BYTES_PER_WORD = 32
_MAX_KEY_BYTES = 1 << 30

_MAX_FILTER_DAYS = 1_000

FINGERPRINT_COLUMNS = ("fingerprint_high", "fingerprint_low")


def can_prefilter(keys_df: DataFrame) -> bool:
    """Return whether broadcasting is enabled and ``keys_df`` fits in a Bloom filter."""
    return (
        get_broadcast_threshold(keys_df.sparkSession) >= 0
        and estimate_size_bytes(keys_df) <= _MAX_KEY_BYTES
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``; use only where a later join would drop them.

    Each key sets three bits in one word of a blocked Bloom filter, so the broadcast size is bounded
    regardless of the actual key count. All rows pass if the keys would saturate the filter, or if
    the key types differ between the DataFrames and would therefore hash differently.
    """
    return split_by_bloom_filter(df, keys_df)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass ``bloom_prefilter`` and definite non-matches."""
    probe_dtypes, build_dtypes = (
        side.select(*keys_df.columns).dtypes for side in (df, keys_df)
    )
    if [dtype for _, dtype in probe_dtypes] != [
        dtype for _, dtype in build_dtypes
    ] or not can_prefilter(keys_df):
        return df, df.limit(0)
    num_words = min(
        _MAX_BLOOM_WORDS,
        _MIN_BLOOM_WORDS + estimate_size_bytes(keys_df) // _KEY_BYTES_PER_WORD,
    )
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    bloom_exprs = [
        f"pmod(shiftright({key_hash}, 18), {num_words}) AS filter_word",
        f"{bitmask} AS key_bits",
    ]
    bloom = keys_df.selectExpr(*bloom_exprs).groupBy("filter_word")
    bloom = bloom.agg(F.bit_or("key_bits").alias("filter_bits"))
    probed = df.selectExpr("*", *bloom_exprs).join(
        F.broadcast(bloom), "filter_word", "left"
    )
    might_match = "key_bits & ~filter_bits = 0"
    temp_columns = ["key_bits", *bloom.columns]
    cannot_match = f"({might_match}) IS NOT TRUE"
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        cannot_match
    ).drop(*temp_columns)


def build_fingerprint_columns() -> list[Column]:
    """Hash a transfer's ten columns into a 128-bit fingerprint so lookups can skip reading them."""
    dtypes = dict.fromkeys(TRANSFER_COLUMNS, "string") | {
        "txn_amt": "double",
        "txn_date": "double",
    }
    # xxhash64 skips nulls, so pair each value with a null indicator.
    hash_args = ", ".join(
        f"{name} IS NULL, {dtype}({name})" for name, dtype in dtypes.items()
    )
    return [
        F.expr(f"xxhash64({salt}, {hash_args}) AS {column}")
        for salt, column in enumerate(FINGERPRINT_COLUMNS)
    ]


def filter_to_transfer_days(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Filter the ledger to the days in ``transfers`` with a predicate that can be pushed down.

    The ledger is returned unfiltered if there are more than ``_MAX_FILTER_DAYS`` distinct days.
    """
    days = [
        row.txn_date
        for row in transfers.select("txn_date").distinct().take(_MAX_FILTER_DAYS + 1)
    ]
    if len(days) > _MAX_FILTER_DAYS:
        return ledger
    date_filter = F.col("txn_date").isin([day for day in days if day is not None])
    return ledger.filter(
        date_filter | F.col("txn_date").isNull() if None in days else date_filter
    )


def get_candidate_matches(existing_df: DataFrame, df: DataFrame) -> DataFrame:
    """Cast ``existing_df`` to the schema of ``df`` and prefilter it to likely matches."""
    fingerprint = F.xxhash64(*df.columns).alias("fingerprint")
    aligned = existing_df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in df.dtypes)
    )
    return bloom_prefilter(
        aligned.select("*", fingerprint), df.select(fingerprint)
    ).drop("fingerprint")


def get_unseen_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, treating nulls as equal.

    Unlike an anti-join, this collapses duplicates on both sides before the shuffle.
    """
    combined = df.withColumn("seen", F.lit(False)).unionByName(
        get_candidate_matches(existing_df, df).withColumn("seen", F.lit(True))
    )
    grouped = combined.groupBy(*df.columns).agg(F.max("seen").alias("seen"))
    return grouped.filter("NOT seen").drop("seen")
