"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the label
and benchmark tables. All stages except the last filter ``docs``, leaving the remaining rows and
their columns unchanged. Null text is treated as empty, both deduplication stages collapse identical
rows to one, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontamination import drop_contaminated
from ledgerlens.llm.exact_dedup import drop_exact_duplicates
from ledgerlens.llm.packing import pack_pieces
from ledgerlens.llm.queries import read_table, tokenize_to_pieces, build_toxicity_model
from ledgerlens.llm.simhash import drop_near_duplicates
from ledgerlens.llm.toxicity import drop_toxic
from ledgerlens.sources.storage import materialize, release_tables, scratch_scope


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (first on ties)."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each resulting piece a position in a sequence.

    Pieces retain their token ``ids`` so that ``packing.join_sequences`` can build full sequences.
    """
    packed_df = pack_pieces(tokenize_to_pieces(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            previous_docs, docs = docs, retain(materialize(stage(spark, docs, sf_dir)))
        release_tables(previous_docs)
    return docs
