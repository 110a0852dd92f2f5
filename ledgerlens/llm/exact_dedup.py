"""Incremental exact deduplication against an index of previously seen documents.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the
text with the most code points, with ties broken by the smallest ``doc_id``; repeated rows are kept
only once. Decisions match a single run over all data, regardless of where the history is cut off.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.digest_index import SHARD_SIZE, DigestIndex
from ledgerlens.llm.documents import document_key, apply_keep_decisions
from ledgerlens.operators.joins import lookup_join
from ledgerlens.sources.storage import materialize


def compute_digests(docs: DataFrame) -> DataFrame:
    """Compute and materialize ``(row_no, key, n_chars, digest)`` per ``(doc_id, text)`` row."""
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]", ""), 256))
    return materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            document_key(),
            F.length(text).alias("n_chars"),
            digest.alias("digest"),
        )
    )


def _row_locator() -> Column:
    """Return a struct that uniquely identifies a row and sorts the row to keep first."""
    return F.struct((-F.col("n_chars")).alias("brevity"), "key", "row_no")


def _group_by_digest(digests_df: DataFrame) -> DataFrame:
    return digests_df.groupBy("digest").agg(
        F.min(_row_locator()).alias("winner"), F.count("*").alias("copies")
    )


def build_history_index(
    digests_df: DataFrame,
    previous_index: DigestIndex | None = None,
    shard_size: int = SHARD_SIZE,
) -> DigestIndex:
    """Build an index from ``compute_digests`` output, merging in ``previous_index`` if given.

    Each slot stores a digest, the locator of the row to keep, and the number of copies.
    """
    entries = _group_by_digest(digests_df)
    if previous_index is not None:
        grouped = entries.unionByName(
            previous_index.shards.select(F.inline("slots"))
        ).groupBy("digest")
        entries = grouped.agg(
            F.min("winner").alias("winner"), F.sum("copies").alias("copies")
        )
    return DigestIndex.build(entries, shard_size)


def resolve_duplicates(
    digests_df: DataFrame, index: DigestIndex, is_indexed: Column | None = None
) -> DataFrame:
    """Decide which rows of ``compute_digests`` output to keep, given a history index.

    Rows found in the index are duplicates of their slot's winner. If a new row outranks that
    winner, it is kept instead and records the previous winner in ``replaces_id``. Unmatched rows
    are deduplicated among themselves. ``is_indexed`` marks any rows already counted in the index.

    Returns ``(key, doc_id, digest, keep_id, group_size, kept, replaces_id)`` for each input row.
    """
    is_new = F.lit(True) if is_indexed is None else ~is_indexed.eqNullSafe(True)
    lookup_df = materialize(index.lookup(digests_df.withColumn("is_new", is_new)))
    matched_df = lookup_df.filter("slot IS NOT NULL")
    unmatched_df = lookup_df.filter("slot IS NULL")
    existing_groups_df = lookup_join(
        matched_df, _group_by_digest(matched_df.filter("is_new")), "digest", "left"
    )
    new_groups_df = lookup_join(unmatched_df, _group_by_digest(unmatched_df), "digest")

    indexed_winner = F.col("slot.winner")
    batch_winner = F.col("winner")
    is_new_winner = indexed_winner.isNull() | F.coalesce(
        batch_winner < indexed_winner, F.lit(False)
    )
    winner = F.when(is_new_winner, batch_winner).otherwise(indexed_winner)
    is_kept = (_row_locator() == winner) & (F.col("is_new") == is_new_winner)
    return existing_groups_df.union(new_groups_df).select(
        "key",
        "key.doc_id",
        "digest",
        winner["key"]["doc_id"].alias("keep_id"),
        F.expr("coalesce(slot.copies, 0) + coalesce(copies, 0) AS group_size"),
        is_kept.alias("kept"),
        F.when(is_kept & is_new_winner, indexed_winner["key"]["doc_id"]).alias(
            "replaces_id"
        ),
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``resolve_duplicates`` on a table, using the lower half of its integer IDs as history."""
    digests_df = compute_digests(docs)
    (median_id,) = digests_df.select(F.percentile_approx("key.doc_id", 0.5, 100)).head()
    is_history = F.col("key.doc_id") <= F.lit(median_id)
    return resolve_duplicates(
        digests_df, build_history_index(digests_df.filter(is_history)), is_history
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs``, keeping one full row for each group of duplicate texts."""
    return apply_keep_decisions(docs, find_exact_duplicates(docs))
