"""Tests for the language and toxicity classifiers, including accuracy on held-out rows."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.fitting import (
    bounded_sample,
    held_out,
    bottom_k_sample,
    lot,
    softmax,
)
from ledgerlens.llm.language import train_language_model
from ledgerlens.llm.toxicity import drop_toxic, train_toxicity_model
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_parquet_rows,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def toxicity(spark, small_dir):
    return queries.build_toxicity_model(spark, small_dir)


@pytest.fixture(scope="module")
def falsified_dir(spark, small_dir, tmp_path_factory):
    """Write repartitioned tables with every held-out label corrupted, to detect label leakage."""
    output_dir = tmp_path_factory.mktemp("falsified")
    for name, column, corrupt_expr in (
        ("documents", "lang", "'xx'"),
        ("labels", "toxic", "1 - toxic"),
    ):
        df = queries.read_table(spark, small_dir, name).repartition(3)
        label = F.when(held_out(), F.expr(corrupt_expr)).otherwise(F.col(column))
        df.withColumn(column, label).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_df = bounded_sample(spark.range(5_000), 100)
    assert sample_df.count() == 100
    assert_same_rows(sample_df, bounded_sample(spark.range(5_000).repartition(7), 100))


@pytest.mark.parametrize("by", [[], ["lang"]])
def test_bottom_k_sample_does_not_sort_text_column(spark, by):
    df = spark.range(400).selectExpr("id % 2 AS lang", "string(id % 200) AS text")
    keyed_df = df.select("*", lot("text"))
    groups = {}
    for row in sorted(set(keyed_df.collect()), key=lambda row: row.lot):
        groups.setdefault(row.lang if by else None, []).append(row)
    sample_df = bottom_k_sample(keyed_df, 7, by).select(keyed_df.columns)
    _, ranking_plan = get_executed_plan(sample_df).split("BroadcastExchange")
    assert "text#" not in ranking_plan
    assert_same_rows(sample_df, [row for group in groups.values() for row in group[:7]])


def test_language_id_is_accurate_on_holdout_without_leakage(
    spark, small_dir, falsified_dir
):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(small_dir, "documents")
    }
    rows = queries.language_id(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert_same_rows(queries.language_id(spark, falsified_dir), rows)


def test_distinguishes_similar_languages_within_family(spark):
    # Synthetic languages: three of them differ in only one syllable.
    syllables = {
        lang: ["ka", "mo", "ri", "te", f"s{vowel}"] for lang, vowel in zip("abc", "uåy")
    }
    syllables["z"], rng = ["жи", "ва", "ло"], random.Random(0)

    def make_text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))

    rows = [(make_text(lang), lang) for lang in "abcz" * 60] + [
        (None, "a"),
        ("12", "q"),
        ("ka", None),
    ]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows * 2, "text string, lang string")
    )
    model = train_language_model(docs_df, {"family": "abc"}, sample_rows=200)
    assert [
        (list(family.languages), len(family.pair_weights)) for family in model.families
    ] == [
        (["a", "b", "c"], 3),
        (["z"], 0),
    ]
    predictions = model.predict(pa.array([make_text(lang) for lang in "abcz" * 20]))
    assert "".join(predictions.field("lang").to_pylist()) == "abcz" * 20


@pytest.mark.parametrize(
    "labelled, known", [([("some words", "en")], "en"), ([], "und")]
)
def test_texts_without_letters_are_undetermined(spark, labelled, known):
    model = train_language_model(
        spark.createDataFrame(labelled, "text string, lang string")
    )
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 ½ 😀"), (2, "文")]
    actual_df = documents(spark, rows).select("doc_id", model.identify()["lang"])
    expected = [
        (i, known if any(map(str.isalpha, text or "")) else "und") for i, text in rows
    ]
    assert_same_rows(actual_df, expected)


def test_toxicity_is_accurate_on_holdout_without_leakage(
    spark, small_dir, falsified_dir
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(small_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, small_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall >= 0.8 and false_positive_rate <= 0.02
    assert_same_rows(queries.toxicity_scores(spark, falsified_dir), rows)


def test_toxicity_generalizes_to_unseen_misspellings(toxicity, small_dir):
    # Append deliberately misspelled synthetic insults to clean text.
    clean_text = read_parquet_rows(small_dir, "benchmark")[0]["text"]
    texts = [clean_text, f"{clean_text} stupiddd iidiot worthlesss patheticc"]
    clean_score, toxic_score = toxicity.probabilities(pa.array(texts)).to_pylist()
    assert clean_score < 0.1 and toxic_score > 0.9


def test_detects_toxic_passage_anywhere_in_long_text(toxicity, small_dir):
    # Insert a synthetic insult into clean text at the start, the end and many offsets in between.
    insult = " you stupid worthless pathetic idiot, you disgusting loser and moron "
    clean_text = " ".join([read_parquet_rows(small_dir, "benchmark")[0]["text"]] * 500)
    texts = [
        clean_text[:pos] + insult + clean_text[pos:]
        for pos in (*range(0, 2_500, 25), len(clean_text))
    ]
    clean_score, *scores = toxicity.probabilities(
        pa.array([clean_text, *texts])
    ).to_pylist()
    assert clean_score < 0.1 and min(scores) > 0.9
    assert (
        toxicity.probabilities(pa.array(texts[:1]), 2 * len(clean_text))[0].as_py()
        < 0.5
    )


def test_score_uses_mean_embedding_and_is_independent_of_batch(toxicity, small_dir):
    texts = pa.array(
        [row["text"] for row in read_parquet_rows(small_dir, "documents")[:60]] + [""]
    )
    mean_embeddings = toxicity.subwords.shares(texts) @ toxicity.embeddings
    full_text_scores = softmax(mean_embeddings @ toxicity.output + toxicity.bias)[:, 1]
    assert np.allclose(toxicity.probabilities(texts, 10**9), full_text_scores)
    batch_scores = toxicity.probabilities(texts).to_numpy()
    single_scores = [
        toxicity.probabilities(texts[i : i + 1])[0].as_py() for i in range(len(texts))
    ]
    assert (
        np.allclose(batch_scores, single_scores)
        and (batch_scores >= full_text_scores - 1e-9).all()
    )


def test_drop_toxic_keeps_edge_case_rows_and_does_not_shuffle(spark, toxicity):
    # Add one synthetic insult to the edge-case rows.
    filtered_df = drop_toxic(
        documents(spark, [*EDGE_CASE_ROWS, (None, "stupid idiot")]), toxicity
    )
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert_same_rows(filtered_df, documents(spark, EDGE_CASE_ROWS))


@pytest.mark.parametrize(
    "labels", [[], [(901, 0), (904, 0), (904, 0), (905, None), (None, 1)]]
)
def test_model_trained_without_toxic_examples_drops_nothing(spark, labels):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    labels = add_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(docs_df, train_toxicity_model(docs_df, labels)).count() == len(
        EDGE_CASE_ROWS
    )
