"""Detect benchmark contamination in training documents using winnowing.

In each window of words, the k-gram with the minimum hash is selected as a fingerprint. The choice
depends only on the window, so two texts that share a window share a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). Documents are joined to benchmark items on fingerprint, and
each hit is extended word by word in both directions, so hash collisions cannot cause false matches.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import WordBatch, to_list_array, map_texts, to_struct_array
from ledgerlens.llm.documents import document_key, drop_documents, merge_spans
from ledgerlens.operators.joins import HotKeys, lookup_join
from ledgerlens.sources.storage import materialize, materialize_with_metrics

WINDOW_WORDS = 10
NGRAM_WORDS = 6

# The Bloom filter uses 64-bit cells and is capped at 16 MB. Overfilling it only adds false positives.
_BLOOM_CELLS_PER_FINGERPRINT = 4
_MOST_CELLS = 1 << 21
_BLOOM_PROBE_SHIFTS = (0, 6, 12)
_BLOOM_CELL_SHIFT = 18

_SEED_SCHEMA = (
    "struct<width int, fingerprint long, position long, context array<string>>"
)
_WINNOWED_SCHEMA = f"struct<n_words long, seeds array<{_SEED_SCHEMA}>>"

# Maps (window width, fingerprint hashes, word counts of their texts) to a mask of fingerprints to keep.
_FingerprintFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def _sliding_reduce(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    window_count = len(values) - width + 1
    return reduce(
        ufunc, (values[offset : offset + window_count] for offset in range(width))
    )


def _select_fingerprints(
    words: WordBatch, width: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams of all windows within one text."""
    hashes = words.gram_hashes(gram_size)
    grams_per_window = width - gram_size + 1
    if len(words.owner) < width:
        return np.zeros(0, np.int64), hashes[:0]
    minima = _sliding_reduce(np.minimum, hashes, grams_per_window)
    minima[words.owner[: len(minima)] != words.owner[width - 1 :]] = 0
    positions = np.flatnonzero(
        hashes
        == _sliding_reduce(
            np.maximum, np.pad(minima, grams_per_window - 1), grams_per_window
        )
    )
    return positions, hashes[positions]


def _winnow(
    texts: pa.Array, widths: Sequence[int], gram_words: int, sieve: _FingerprintFilter
) -> pa.Array:
    """Return each text's fingerprints, with context covering every window that can contain the k-gram."""
    words = WordBatch(texts)
    word_counts = np.diff(words.firsts)
    text_id_chunks = []
    seeds = []
    for width in widths:
        gram_size = min(gram_words, width)
        positions, hashes = _select_fingerprints(words, width, gram_size)
        keep_mask = sieve(width, hashes, word_counts[words.owner[positions]])
        positions, text_ids = positions[keep_mask], words.owner[positions[keep_mask]]
        context_indices = positions[:, None] + np.arange(gram_size - width, width)
        out_of_bounds = (context_indices < words.firsts[text_ids, None]) | (
            context_indices >= words.firsts[text_ids + 1, None]
        )
        context = words.strings.take(
            pa.array(context_indices.ravel(), mask=out_of_bounds.ravel())
        )
        text_id_chunks.append(text_ids)
        seeds.append(
            to_struct_array(
                width=np.full(len(positions), width, np.int32),
                fingerprint=hashes[keep_mask].view(np.int64),
                position=positions - words.firsts[text_ids],
                context=to_list_array(
                    context, np.full(len(positions), context_indices.shape[1])
                ),
            )
        )
    text_ids = np.concatenate(text_id_chunks)
    sorted_seeds = pa.concat_arrays(seeds).take(np.argsort(text_ids, kind="stable"))
    return to_struct_array(
        n_words=word_counts,
        seeds=to_list_array(sorted_seeds, np.bincount(text_ids, minlength=len(texts))),
    )


def _winnow_column(
    widths: Sequence[int], gram_words: int, sieve: _FingerprintFilter
) -> Column:
    winnow = partial(_winnow, widths=widths, gram_words=gram_words, sieve=sieve)
    return map_texts(winnow, "text", _WINNOWED_SCHEMA).alias("winnowed")


def _build_bloom_filter(item_seeds_df: DataFrame, count: int) -> _FingerprintFilter:
    """Build a Bloom filter of benchmark fingerprints to drop most non-matches before the shuffle."""
    cell_count = min(
        _MOST_CELLS, 1 << (_BLOOM_CELLS_PER_FINGERPRINT * count).bit_length()
    )
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    cell_index = F.expr(
        f"shiftright(fingerprint, {_BLOOM_CELL_SHIFT}) & {cell_count - 1} AS cell"
    )
    nonzero_cells = (
        item_seeds_df.groupBy(cell_index)
        .agg(F.expr(f"bit_or({' | '.join(bit_exprs)}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(cell_count, np.uint64)
    cells[nonzero_cells["cell"].to_numpy()] = (
        nonzero_cells["bits"].to_numpy().view(np.uint64)
    )

    def might_contain(
        _width: int, hashes: np.ndarray, _word_counts: np.ndarray
    ) -> np.ndarray:
        cell_bits = cells[(hashes >> _BLOOM_CELL_SHIFT) & np.uint64(cell_count - 1)]
        return (
            reduce(
                np.bitwise_and,
                (cell_bits >> (hashes >> shift & 63) for shift in _BLOOM_PROBE_SHIFTS),
                1,
            )
            > 0
        )

    return might_contain


def _extend_seed_hits(hits: DataFrame, gram_words: int) -> DataFrame:
    """Return ``(key, item_id, span)`` for hits that extend to at least one full matching window."""

    def count_leading_true(flags: Column) -> Column:
        return F.array_position(F.array_append(flags, False), False) - 1

    word_matches = F.expr(
        "zip_with(context, item_context, (one, other) -> (one = other) IS TRUE)"
    )
    width = F.col("width")
    position = F.col("position")
    left_context_size = F.greatest(width - gram_words, F.lit(0))
    start = position - count_leading_true(
        F.reverse(F.slice("agree", 1, left_context_size))
    )
    end = position + count_leading_true(F.slice("agree", left_context_size + 1, width))
    # Wrap the span in explode() so the optimiser does not repeat the comparison in the filter.
    span = F.explode(F.array(F.struct(start.alias("start"), end.alias("end"))))
    spans_df = hits.withColumn("agree", word_matches).withColumn("span", span)
    return spans_df.filter("span.end - span.start >= width").select(
        "key", "item_id", "span"
    )


def _find_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, n_words)`` per input row and ``(key, spans, item_ids)`` per matched document."""
    if min(window_words, gram_words) < 1:
        raise ValueError("windows and k-grams need at least one word")

    def matches_item_width(
        width: int, _hashes: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        return np.minimum(word_counts, window_words) == width

    item_seeds_df, metrics = materialize_with_metrics(
        benchmark_df.select(
            "item_id",
            _winnow_column(range(1, window_words + 1), gram_words, matches_item_width),
        )
        .select("item_id", F.inline("winnowed.seeds"))
        .selectExpr("item_id", "width", "fingerprint", "context AS item_context")
        .distinct(),
        count=F.count("*"),
        widths=F.collect_set("width"),
    )
    widths = metrics["widths"] or [window_words]
    bloom_filter = _build_bloom_filter(item_seeds_df, metrics["count"])
    winnowed_df = docs_df.select(
        document_key(), _winnow_column(widths, gram_words, bloom_filter)
    )
    doc_seeds_df = materialize(winnowed_df.select("key", "winnowed.*"))
    hits_df = lookup_join(
        doc_seeds_df.select("key", F.inline("seeds")),
        item_seeds_df,
        ["width", "fingerprint"],
    )
    matches_df = (
        _extend_seed_hits(hits_df, gram_words)
        .groupBy("key")
        .agg(
            merge_spans(F.collect_set("span")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return doc_seeds_df.select("key", "n_words"), materialize(matches_df)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Return ``(doc_id, n_words, spans, item_ids)`` for every ``(doc_id, text)`` row.

    A window is ``window_words`` consecutive words of a benchmark row ``(item_id, text)``, or the
    whole item if it is shorter. ``spans`` are the zero-based, half-open word ranges of a document
    covered by matching windows, and ``item_ids`` lists the items those windows come from. An item
    with no words never matches; an item with a null ID can match but is omitted from ``item_ids``.
    Duplicate rows get identical results. ``gram_words`` affects only performance.
    """
    word_counts_df, matches_df = _find_benchmark_matches(
        docs_df, benchmark_df, window_words, gram_words
    )
    return lookup_join(word_counts_df, matches_df, "key", "left").selectExpr(
        "key.doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all input columns."""
    word_counts_df, matches_df = _find_benchmark_matches(
        docs_df, benchmark_df, window_words, gram_words
    )
    return drop_documents(
        docs_df, matches_df.select("key"), HotKeys(word_counts_df.select("key"))
    )
