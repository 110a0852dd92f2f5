"""Pack tokenized documents into training sequences with minimal padding.

Only the histogram of piece lengths is collected to the driver. It is used to build a plan of length
patterns and repeat counts, and each piece is assigned to a sequence in that plan by its length rank.
"""

from collections import Counter
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import to_list_array, map_texts, to_struct_array
from ledgerlens.llm.packing_plan import Pattern, plan_patterns
from ledgerlens.llm.tokens import BYTES_PER_CALL, TokenEncoder
from ledgerlens.operators.ordering import add_row_numbers
from ledgerlens.sources.literals import create_literal_df
from ledgerlens.sources.storage import materialize

MAX_SEQUENCE_LENGTH = 1_024

# Longer sequences are planned in units of several tokens, which bounds the number of patterns.
_MAX_UNITS = 1_024
_PIECES_SCHEMA = "array<struct<piece int, start long, length long, ids binary>>"


def split_into_pieces(
    docs: DataFrame,
    encoder: TokenEncoder,
    end_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row into ``(doc_id, piece, start, length, ids)`` rows.

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents
    longer than ``capacity`` are split: the first piece may be shorter and the rest are full length.
    ``ids`` is encoded as little-endian uint32. Duplicate rows each produce their own pieces.
    """

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        pieces, counts = [], []
        for encoded in encoder.encode_all(texts.to_pylist()):
            ids = np.append(encoded, np.uint32(end_id)).astype("<u4", copy=False)
            ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            counts.append(len(ends))
            for piece, end in enumerate(ends):
                start = max(0, end - capacity)
                pieces.append((piece, start, end - start, ids[start:end].tobytes()))
        piece, start, length, ids = map(pa.array, zip(*pieces))
        structs = to_struct_array(
            piece=piece.cast(pa.int32()), start=start, length=length, ids=ids
        )
        return to_list_array(structs, counts)

    pieces = docs.select(
        "doc_id",
        map_texts(tokenize_and_split, "text", _PIECES_SCHEMA, BYTES_PER_CALL).alias(
            "pieces"
        ),
    )
    return pieces.select("doc_id", F.inline("pieces"))


def _plan_to_rank_ranges(
    plan: Counter[Pattern],
) -> list[tuple[int, int, int, int, int]]:
    """Map piece ranks to sequences as ``(units, first_rank, end_rank, first_sequence, each)`` rows."""
    allocations, first_sequence = [], 0
    for pattern, count in sorted(plan.items()):
        allocations += [
            (units, first_sequence, per_sequence, count)
            for units, per_sequence in Counter(pattern).items()
        ]
        first_sequence += count
    rank_ranges, rank = [], 1
    for units, first_sequence, per_sequence, count in sorted(allocations):
        rank_ranges.append(
            (units, rank, rank + per_sequence * count, first_sequence, per_sequence)
        )
        rank += per_sequence * count
    return rank_ranges


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of equal
    length are assigned in ``doc_id``, ``piece`` order. All other columns, such as the token ids,
    are preserved and shuffled only once.
    """
    unit_size = ceil(capacity / _MAX_UNITS)
    capacity_units = capacity // unit_size
    length = F.col("length")
    units = F.when(
        length.between(1, capacity),
        F.least(F.ceil(length / unit_size), F.lit(capacity_units)),
    )
    rows = pieces.drop("sequence_id", "offset").select(
        units.alias("units"),
        F.monotonically_increasing_id().alias("row_no"),
        F.struct("*").alias("row"),
    )
    rows = materialize(rows)
    counts = dict(rows.groupBy("units").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} piece(s) are not from 1 to {capacity} tokens long"
        )
    plan = plan_patterns(
        np.array([counts.get(units, 0) for units in range(capacity_units + 1)])
    )

    # Safe to broadcast: a few patterns for each of at most 1,024 lengths, regardless of piece count.
    schema = (
        "units long, first_rank long, end_rank long, first_sequence long, each long"
    )
    rank_ranges = F.broadcast(
        create_literal_df(pieces.sparkSession, _plan_to_rank_ranges(plan), schema)
    )
    metadata_df = rows.select(
        "units", "row.doc_id", "row.piece", "row_no", "row.length"
    )
    end_offset = F.sum(length).over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    assignments = (
        add_row_numbers(metadata_df, ["units", "doc_id", "piece", "row_no"], "rank")
        .join(rank_ranges, "units")
        .filter("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) DIV each")
        )
        .select("row_no", "sequence_id", (end_offset - length).alias("offset"))
    )
    # Build the hash table on the small side and stream the token rows; a sort-merge join would sort them.
    return rows.join(assignments.hint("shuffle_hash"), "row_no").select(
        "row.*", "sequence_id", "offset"
    )


def join_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one ``(sequence_id, ids, doc_ids, lengths)`` row per sequence."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
