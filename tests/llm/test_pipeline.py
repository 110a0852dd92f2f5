"""Per-stage and end-to-end tests for the corpus pipeline."""

import zlib

import corpus_pipeline
from ledgerlens.llm.documents import document_key, apply_keep_decisions, keep_documents
from ledgerlens.sources.storage import materialize
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_parquet_rows


def test_each_stage_removes_only_expected_rows(spark, small_dir):
    passage = read_parquet_rows(small_dir, "benchmark")[3]["text"]
    # Mix synthetic toxic, duplicate, near-duplicate and contaminated documents with clean ones.
    removed_by_stage = {
        "toxicity": [(1, f"{generate_text(1, 30)} you stupid worthless idiot")],
        "exact_dedup": [
            (2, generate_text(2, 50)),
            (901, None),
            (902, ""),
            (None, None),
            EDGE_CASE_ROWS[5],
        ],
        "simhash_near_dedup": [(5, generate_text(4, 2_000) + " more")],
        "benchmark_decontamination": [(6, f"{generate_text(6, 80)} {passage}")],
    }
    rows = [
        *EDGE_CASE_ROWS,
        (3, generate_text(2, 50) + "\n"),
        (4, generate_text(4, 2_000)),
    ]
    rows += [removed_rows[0] for removed_rows in removed_by_stage.values()]
    docs_df = documents(spark, rows)
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(removed_by_stage)
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, small_dir))
        for row in removed_by_stage[name]:
            rows.remove(row)
        assert_same_rows(docs_df, documents(spark, rows))
    first_pieces_df = pack_stage(spark, docs_df, small_dir).filter("piece = 0")
    assert_same_rows(first_pieces_df.select("doc_id"), docs_df.select("doc_id"))


def test_keep_documents_shuffles_text_once(spark, as_if_large):
    docs_df = materialize(documents(spark, EDGE_CASE_ROWS[:-1]))
    filtered_df = keep_documents(
        docs_df, materialize(docs_df.select(document_key()).distinct())
    )
    assert get_executed_plan(filtered_df).count("Exchange") == 2


def test_only_dropped_and_duplicate_documents_are_shuffled(spark, monkeypatch):
    shuffled_ids = []

    def spy_keep_documents(df, keys_df):
        shuffled_ids.extend(row.doc_id for row in df.collect())
        return keep_documents(df, keys_df)

    monkeypatch.setattr("ledgerlens.llm.documents.keep_documents", spy_keep_documents)
    docs_df = materialize(
        documents(spark, [(n, generate_text(n, 5)) for n in (*range(50), 7)])
    )
    decisions_df = docs_df.select(document_key(), (docs_df.doc_id != 3).alias("kept"))
    assert_same_rows(
        apply_keep_decisions(docs_df, decisions_df),
        docs_df.filter("doc_id != 3").distinct(),
    )
    assert sorted(shuffled_ids) == [3, 7, 7]


def test_every_stage_handles_empty_input(spark, tiny_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), tiny_dir).collect() == []


def test_pipeline_packs_most_documents_without_duplicates(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(tiny_dir, "documents")
    }
    pieces = corpus_pipeline.run(spark, tiny_dir).collect()
    assert all(zlib.crc32(piece.ids) == piece.ids_crc32 for piece in pieces)
    packed_doc_ids = {piece.doc_id for piece in pieces}
    assert 0.7 * len(texts) < len(packed_doc_ids) < len(set(texts.values()))
    assert len({"".join(texts[doc_id].split()) for doc_id in packed_doc_ids}) == len(
        packed_doc_ids
    )
