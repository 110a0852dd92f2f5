"""Tests for tokenization, packing plans and sequence packing."""

import os
import zlib
from collections import Counter
from itertools import accumulate, groupby
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import queries
from ledgerlens.llm.packing import split_into_pieces, join_sequences, pack_pieces
from ledgerlens.llm.packing_plan import (
    best_fit_decreasing,
    solve_pattern_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from ledgerlens.llm.tokens import DEFAULT_TOKENIZER_FILE, TokenEncoder
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)


def get_tokenizer_path(name=DEFAULT_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder.load()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces, capacity):
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence_pieces in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity


EDGE_CASE_STRINGS = [
    *" \n\x85\xa0\u2003\u3000\x1c7aé-",
    "  ",
    " a",
    "'s",
    "'LL",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.text() | st.sampled_from(EDGE_CASE_STRINGS), max_size=30
).map("".join)


def encode_to_lists(encoder, texts):
    return [ids.tolist() for ids in encoder.encode_all(texts)]


@settings(deadline=None, max_examples=500)
@given(st.lists(TEXT_STRATEGY))
def test_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    unbatched_ids = [encoder.encode(text).tolist() for text in texts]
    assert encode_to_lists(encoder, texts) == unbatched_ids == list(map(ids_of, texts))


def test_encodes_long_runs_of_repeated_characters(encoder, ids_of):
    texts = ["a b" + " " * 1_200_000 + "a", "ab" * 100_000]
    assert encode_to_lists(encoder, texts) == list(map(ids_of, texts))


def test_encoder_supports_other_tokenizer_types():
    path = get_tokenizer_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Hello  World", add_special_tokens=False).ids
    )
    assert encode_to_lists(TokenEncoder.load(path), ["Hello  World"]) == [expected]


@settings(deadline=None)
@given(st.lists(st.integers(0, 3) | st.integers(0, 10**10), min_size=1, max_size=40))
def test_plan_assigns_every_piece_exactly_once(counts):
    plan = plan_patterns(np.array([0, *counts]))
    assigned_counts = Counter()
    for pattern, pattern_count in plan.items():
        assert 0 < sum(pattern) <= len(counts) and pattern_count > 0
        for length in pattern:
            assigned_counts[length] += pattern_count
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


def test_pattern_counts_satisfy_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 900, 48))
    patterns = enumerate_full_patterns(histogram)
    weights = np.append(0.0, np.linspace(1, 3, 48))
    pattern_matrix = np.array(
        [np.bincount(pattern, minlength=49) for pattern in patterns]
    )
    pattern_counts = solve_pattern_counts(patterns, histogram, weights)
    gradient = pattern_matrix @ (
        weights * (histogram - pattern_counts @ pattern_matrix)
    )
    assert pattern_counts.min() >= 0 and gradient.max() <= 0.01
    assert np.abs(gradient[pattern_counts > 0]).max() < 1e-6


def test_pattern_plan_outperforms_greedy_best_fit():
    histogram = np.bincount([4] * 1_000 + [3] * 2_000, minlength=11)
    assert plan_patterns(histogram) == {(4, 3, 3): 1_000}
    assert best_fit_decreasing(histogram).total() == 1_167


def test_query_splits_and_packs_every_document(spark, small_dir, ids_of):
    expected = []
    for row in read_parquet_rows(small_dir, "documents"):
        ids = np.array([*ids_of(row["text"]), 2], "<u4")
        ends = sorted(range(len(ids), 0, -1_024))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    row["doc_id"],
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end]),
                )
            )
    pieces = queries.best_fit_packing(spark, small_dir).collect()
    assert_same_rows((piece[:5] for piece in pieces), expected)
    assert_contiguous(pieces, 1_024)
    min_sequences = ceil(sum(piece.length for piece in pieces) / 1_024)
    assert len({piece.sequence_id for piece in pieces}) <= 1.005 * min_sequences


@pytest.mark.parametrize("capacity", [64, 5_003])
def test_edge_case_rows_round_trip_through_packing(spark, ids_of, capacity):
    rows = EDGE_CASE_ROWS + [(n, generate_text(n, n * n % 900)) for n in range(60)]
    pieces = split_into_pieces(documents(spark, rows), TokenEncoder.load(), 2, capacity)
    packed_df = pack_pieces(
        add_conflicting_columns(spark.range(1))
        .drop("length", "piece")
        .crossJoin(pieces),
        capacity,
    )
    sequences = {
        row.sequence_id: row.ids for row in join_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    token_counts = Counter()
    assert_contiguous(pieces, capacity)
    for piece in pieces:
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        token_counts.update(
            (piece.doc_id, *token) for token in enumerate(ids.tolist(), piece.start)
        )
    assert token_counts == Counter(
        (doc_id, *token)
        for doc_id, text in rows
        for token in enumerate([*ids_of(text), 2])
    )


def test_rejects_piece_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="not from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )


def test_packing_avoids_sort_merge_join(spark, as_if_large):
    pieces_df = spark.range(9).selectExpr(
        "id AS doc_id", "0 AS piece", "2L AS length", "X'00' AS ids"
    )
    assert "SortMergeJoin" not in get_executed_plan(pack_pieces(pieces_df, 8))
