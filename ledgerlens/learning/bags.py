"""Balanced bagging: draw an exact-size random sample of candidates for each ensemble member.

Bag ``i`` orders the candidates by a hash of ``seed + i`` and the account, and takes the first N.
Only the cutoff, the key of the last sampled account, has to be computed. Membership is then a
row-level comparison, so samples are never listed, sorted or joined, and do not depend on row order.
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.schema import InputError


def _sampling_key(seed: int, bag: Column) -> Column:
    """Return an account's sort key within a bag, using the account ID to break hash ties."""
    account = F.col("acct").cast("string")
    account_hash = F.xxhash64(bag.cast("long") + seed, account)
    return F.struct(account_hash.alias("lot"), account.alias("acct"))


def bag_ids_literal(bag_ids: Iterable[int]) -> Column:
    """Return the given bag IDs as an array literal."""
    return F.expr(f"array({', '.join(map(str, bag_ids))})")


@dataclass(frozen=True)
class BagThresholds:
    """The sample for each ensemble member, represented by an inclusive sampling key cutoff."""

    seed: int
    positives: int
    candidates: int
    cutoffs: tuple[dict[str, int | str], ...]

    def draws(self, bag: Column) -> Column:
        """Check whether the candidate in column ``acct`` is sampled into the given bag."""
        cutoffs_json = F.lit(json.dumps(self.cutoffs))
        cutoffs = F.from_json(cutoffs_json, "array<struct<lot long, acct string>>")
        return _sampling_key(self.seed, bag) <= cutoffs[bag]

    def trains_on(self, bag: Column) -> Column:
        """Check whether a row with ``label`` and ``acct`` columns is in the bag's training set."""
        return (F.col("label") == 1) | self.draws(bag)

    def contents(self, accounts_df: DataFrame) -> DataFrame:
        """Return ``(bag, label, acct)`` for every training row in every bag."""
        bag = F.explode(bag_ids_literal(range(len(self.cutoffs)))).alias("bag")
        return accounts_df.select(bag, "label", "acct").filter(
            self.trains_on(F.col("bag"))
        )


def sample_bags(accounts_df: DataFrame, members: int, seed: int) -> BagThresholds:
    """Undersample label 0 accounts for each member to match the number of label 1 accounts.

    ``accounts_df`` must have one row per ``label`` and ``acct``. It is scanned three times.
    """
    positives, candidates = accounts_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).head()
    if not positives:
        raise InputError("no positives: none of the alerted accounts has a transfer")
    if positives > candidates:
        raise InputError(
            f"too few candidates: {candidates} accounts to score cannot balance "
            f"{positives} alerted ones"
        )
    exploded_df = accounts_df.filter("label = 0").withColumn(
        "bag", F.explode(bag_ids_literal(range(members)))
    )
    keys_df = exploded_df.select("bag", _sampling_key(seed, F.col("bag")).alias("draw"))

    # Count rows per hash bucket so only the cutoff's bucket (~sqrt(candidates) rows) is sorted.
    bucket_bits = max(1, candidates.bit_length() // 2)
    keys_df = keys_df.withColumn("band", F.shiftright("draw.lot", 64 - bucket_bits))
    offset = F.sum("count").over(Window.partitionBy("bag").orderBy("band")) - F.col(
        "count"
    )
    buckets_df = (
        keys_df.groupBy("bag", "band").count().withColumn("wanted", positives - offset)
    )
    cutoff_buckets_df = F.broadcast(buckets_df.filter("wanted BETWEEN 1 AND count"))
    row_num = F.row_number().over(Window.partitionBy("bag").orderBy("draw"))
    ranked_df = keys_df.join(cutoff_buckets_df, ["bag", "band"]).withColumn(
        "place", row_num
    )
    cutoffs_df = ranked_df.filter("place = wanted").select("bag", "draw")
    cutoffs = tuple(row.draw.asDict() for row in sorted(cutoffs_df.collect()))
    return BagThresholds(seed, positives, candidates, cutoffs)
