"""Document keys and helpers for applying an operator's keep/drop decisions to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.filters import split_by_bloom_filter
from ledgerlens.operators.joins import HotKeys, lookup_join
from ledgerlens.operators.ordering import get_top_n_per_group
from ledgerlens.sources.storage import materialize


def document_key() -> Column:
    """Return a non-null ``key`` column that identifies a document by its ID and text hash.

    Keys sort by ``doc_id``, nulls last, so the minimum key in a group is its first document.
    """
    is_null_id = F.col("doc_id").isNull().alias("unnamed")
    return F.struct(is_null_id, "doc_id", F.xxhash64("text").alias("text_hash")).alias(
        "key"
    )


def _with_document_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    # A materialized key may have nullable fields. Cast up front, because an implicit cast in the
    # join would trigger another shuffle.
    key = document_key().cast(keys.schema["key"].dataType)
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each key in ``keys``, which must be distinct."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduplicated_df = get_top_n_per_group(
        _with_document_key(docs, keys), ["key"], [tiebreaker], 1, "copy"
    )
    return deduplicated_df.join(keys, "key").select("row.*")


def apply_keep_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per kept key, given a ``(key, kept)`` decision for every row of ``docs``.

    Most documents are unique and kept, so a Bloom filter lets their text bypass the shuffle in
    ``keep_documents``.
    """
    aggregations = F.max("kept").alias("kept"), F.count("*").alias("copies")
    keys = materialize(decisions.groupBy("key").agg(*aggregations))
    affected_ids_df = keys.filter("copies > 1 OR kept IS NOT TRUE").select("key.doc_id")
    splits = split_by_bloom_filter(
        docs.select("doc_id", F.struct("*").alias("row")), affected_ids_df
    )
    candidates_df, passthrough_df = (split.select("row.*") for split in splits)
    return passthrough_df.union(
        keep_documents(candidates_df, keys.filter("kept").select("key"))
    )


def drop_documents(docs: DataFrame, keys: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the full rows of ``docs`` whose key is not in ``keys``, which must be distinct."""
    return lookup_join(
        _with_document_key(docs, keys), keys, "key", "left_anti", hot_keys
    ).select("row.*")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, end)`` intervals into a sorted array.

    With starts and ends sorted separately, a gap occurs wherever a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        last_index = F.size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return F.transform(
        F.array(F.struct(starts.alias("starts"), ends.alias("ends"))), merge
    )[0]
