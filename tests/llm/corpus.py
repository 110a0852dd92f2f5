"""Small document tables for tests. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "at bits blocks count digest fingerprint group key label length line lines lot piece pieces "
    "place rank removed row row_no salt score slot spans winnowed words copy"
).split()


def generate_text(seed, num_words, vocab_size=500):
    """Generate deterministic pseudo-random text with ``num_words`` words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (None, None),
    (None, "no id at all"),
    (904, "twice the same row"),
    (904, "twice the same row"),
    (905, "one id"),
    (905, "two texts"),
    (906, "Kelvin İ ÀÉ no break 😀 \x00 a_b 中文"),
    (-(2**62), generate_text("long", 70_000, 50_000)),
]


def add_conflicting_columns(df):
    """Add columns whose names collide with internal ones; they must not affect the results."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with the conflicting columns added."""
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    )


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def doc_id_sort_key(doc_id):
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0
