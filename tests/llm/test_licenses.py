"""Tests for license scanning against a brute-force comparison of all blocks and templates."""

import random
import re

import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from ledgerlens.llm.licenses import BLOCK_BREAK_PATTERN, scan_licenses
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_parquet_rows,
    split_words,
)


def find_phrase_positions(text):
    words = split_words(text)
    return sorted(
        (pos, label)
        for phrase, label in LICENSE_PHRASES
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    )


def brute_force_license_scan(rows, templates, containment):
    for doc_id, text in rows:
        blocks = [
            set(split_words(block))
            for block in re.split(BLOCK_BREAK_PATTERN, text or "")
        ]
        candidates = (
            (
                block_index,
                label,
                len(block & set(split_words(template)))
                / len(set(split_words(template))),
            )
            for block_index, block in enumerate(blocks)
            for label, template in templates
        )
        matches = sorted(match for match in candidates if match[2] >= containment)
        yield doc_id, len(split_words(text)), find_phrase_positions(text), matches


def assert_matches_brute_force(spark, rows, templates, containment):
    scanned_df = scan_licenses(documents(spark, rows), templates, containment)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )
    actual = (
        (*row[:3], [match[:3] for match in row.matches]) for row in scanned_df.collect()
    )
    assert_same_rows(actual, brute_force_license_scan(rows, templates, containment))


@pytest.mark.parametrize("containment", [0.5, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    rng = random.Random(0)
    templates = [(f"t{n}", generate_text(-n, n, 25)) for n in range(2, 22)]
    rows = [
        (
            n,
            ".\n".join(
                generate_text(rng.random(), rng.randrange(40), 30) for _ in range(3)
            ),
        )
        for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, templates, containment)


def test_handles_edge_cases_and_multiline_phrases(spark):
    rows = [
        (1, "MIT.\n\nLicense mit_license; Apache LICENSE"),
        (2, "mit licenseé général public"),
    ]
    rows += [
        (3, "MİT license, mit license"),
        (4, LICENSE_TEMPLATES[2][1].replace(", ", ",\n# ")),
    ]
    assert_matches_brute_force(spark, EDGE_CASE_ROWS + rows, LICENSE_TEMPLATES, 0.9)
    assert_matches_brute_force(spark, [], LICENSE_TEMPLATES, 0.9)


def test_most_specific_variant_is_best_match(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, "Licensed under CC BY-NC-SA 4.0.")])
    ).collect()
    assert [match.label for match in row.matches if match.best] == ["cc-by-nc-sa"]
    assert len(row.matches) == 4


def test_query_combines_phrase_and_template_matches(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_dir, "documents")
    }
    rows = queries.license_scan(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row.doc_id]
        positions = [pos for pos, _ in find_phrase_positions(text)]
        phrase_labels = {label for _, label in find_phrase_positions(text)}
        bounds = min(positions, default=None), max(positions, default=None)
        assert row[1:6] == (
            len(split_words(text)),
            len(positions),
            *bounds,
            ",".join(sorted(phrase_labels)),
        )
        normalized_text = " ".join(split_words(text))
        notices = {
            "all rights reserved": "proprietary",
            "licensed under cc by nc": "cc-by-nc",
        }
        template_labels = {
            label for notice, label in notices.items() if notice in normalized_text
        }
        assert row.labels == ",".join(sorted(phrase_labels | template_labels))
        assert bool(template_labels) <= row.score <= bool(row.labels)
