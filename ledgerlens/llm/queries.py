"""Queries that run each operator with default parameters on a directory of ``<table>.parquet`` tables.

The DuckDB SQL statements are reference implementations of some queries; the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.chat import render_perspectives, with_token_masks
from ledgerlens.llm.decontamination import find_contamination
from ledgerlens.llm.exact_dedup import find_exact_duplicates
from ledgerlens.llm.fitting import held_out
from ledgerlens.llm.html_extraction import train_extractor
from ledgerlens.llm.language import train_language_model
from ledgerlens.llm.licenses import scan_licenses
from ledgerlens.llm.line_dedup import dedup_lines
from ledgerlens.llm.packing import split_into_pieces, pack_pieces
from ledgerlens.llm.simhash import find_near_duplicates
from ledgerlens.llm.tokens import TokenEncoder
from ledgerlens.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    train_toxicity_model,
)

EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _join_distinct_sorted(values: Column) -> Column:
    return F.array_join(
        F.sort_array(F.array_distinct(values.cast("array<string>"))), ","
    )


def _sum_span_lengths(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document of its near-duplicate cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes; ``score`` is its best template match."""
    phrase_labels = F.col("places.label")
    template_labels = F.expr("filter(matches, match -> match.best).label")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        _join_distinct_sorted(phrase_labels).alias("base_labels"),
        _join_distinct_sorted(F.concat(phrase_labels, template_labels)).alias("labels"),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def tokenize_to_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces with the default tokenizer and add a checksum of the token ids."""
    pieces = split_into_pieces(docs, TokenEncoder.load(), EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 1,024 tokens."""
    return pack_pieces(
        tokenize_to_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    predictions = docs.select(
        "doc_id", held_out().alias("held_out"), model.identify().alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    score = build_toxicity_model(spark, data_dir).score().alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", train_extractor(pages).extract().alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, as text and masked tokens."""
    samples = render_perspectives(read_table(spark, data_dir, "conversations"))
    return with_token_masks(samples, TokenEncoder.load(special_as_text=True))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _sum_span_lengths("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(_join_distinct_sorted(F.col("item_ids")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        "n_lines",
        _sum_span_lengths("removed").alias("n_removed_lines"),
        F.size("removed").cast("long").alias("n_removed_runs"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS start,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM runs JOIN windows USING (width, run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

EXACT_DEDUP_SQL = r"""
WITH digested AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digested
"""
