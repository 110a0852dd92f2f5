"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import pytest

from ledgerlens.llm import decontamination, queries
from ledgerlens.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def make_benchmark_df(spark, items):
    return add_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + width])):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), str(sorted(matched_positions)), str(
            sorted(matched_ids - {None})
        )


def assert_matches_brute_force(spark, rows, items, **options):
    actual = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), **options
    ).collect()
    assert all(
        a.end < b.start for row in actual for a, b in zip(row.spans, row.spans[1:])
    )
    assert_same_rows(
        (
            (
                *row[:2],
                str([pos for span in row.spans for pos in range(*span)]),
                str(row.item_ids),
            )
            for row in actual
        ),
        brute_force_contamination(rows, items),
    )


def test_query_matches_reference_sql(spark, tiny_dir):
    result_df = queries.benchmark_decontamination(spark, tiny_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_DECONTAMINATION_SQL, tiny_dir)
    assert result_df.filter("contaminated").count()


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_finds_every_window_with_two_word_vocabulary(spark, gram_words):
    rows = [(n, generate_text(n, n % 60, 2)) for n in range(150)]
    items = [
        (n, generate_text(-n, size, 2))
        for n, size in enumerate([7, 8, 9, 10, 11, 12, 25, 40], 1)
    ]
    assert_matches_brute_force(spark, rows, items, gram_words=gram_words)


def test_handles_edge_cases_short_items_and_skewed_passage(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_CELLS", 2)
    passage = generate_text("item", 14).split()
    items = [
        (1, " ".join(passage)),
        (1, " ".join(passage)),
        (10, " ".join(passage[2:])),
    ]
    items += [
        (2, "SAME, row!"),
        (3, None),
        (4, "?!"),
        (None, "id"),
        (5, "kelvin"),
        (6, "b 中文"),
    ]
    rows = [
        (n, f"{generate_text(n, n)} {'-'.join(passage[: 9 + n % 6]).upper()}")
        for n in range(30)
    ]
    rows += [(40, " ".join(passage[:7])), (41, " ".join(passage[7:]))]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + rows, items)


def test_empty_benchmark_matches_nothing(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS[:5], [])


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:-1])
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "id")]))
    assert_same_rows(clean_df, docs_df.filter("text IS NULL OR text NOT LIKE '% id%'"))
