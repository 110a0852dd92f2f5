"""Build training samples from multi-speaker dialogues, one from each speaker's perspective.

For every participant, the dialogue is rendered in ChatML with that speaker as the assistant and all
others as named users. The loss mask covers only the assistant's messages and their end markers.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import to_list_array, to_struct_array, slices
from ledgerlens.llm.tokens import BYTES_PER_CALL, TokenEncoder
from ledgerlens.operators.joins import fanout_join, lookup_join
from ledgerlens.operators.ordering import add_running_totals
from ledgerlens.sources.storage import materialize

SYSTEM_ROLE = "system"
START, END = "<|im_start|>", "<|im_end|>"
TURNS_PER_PART = 512


def _escape_markers(text: Column) -> Column:
    """Escape ChatML markers by inserting a backslash wherever one could begin."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign part numbers to materialized turns. Only long dialogues need the distributed sort."""
    turn_counts_df = turns_df.groupBy("dialogue").count()
    long_dialogues_df = materialize(
        turn_counts_df.filter(F.col("count") > turns_per_part).select("dialogue")
    )
    numbered_df = add_running_totals(
        lookup_join(turns_df, long_dialogues_df, "dialogue"),
        ["turn"],
        {"place": F.lit(1)},
        ["dialogue"],
    )
    parts_df = numbered_df.selectExpr(
        "dialogue", "turn", f"(place - 1) DIV {turns_per_part} AS part"
    )
    return parts_df.union(
        lookup_join(turns_df, long_dialogues_df, "dialogue", "left_anti").withColumn(
            "part", F.lit(0)
        )
    )


def render_perspectives(
    turns_df: DataFrame, speaker_col: str = "role", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``(conv_id, perspective, part, n_turns, text, loss_spans)`` per dialogue participant.

    ``turns_df`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``.
    ``loss_spans`` are half-open code point ranges in the text. Dialogues longer than
    ``turns_per_part`` turns are split into parts, numbered from 0, to bound row size.

    Turns are deduplicated and ordered by ``turn`` (nulls last), speaker and text. Null text is
    treated as empty, and all null IDs form one dialogue. A null speaker is rendered as an unnamed
    user. Neither ``system`` nor a null speaker counts as a participant, so a dialogue with no other
    speakers produces no rows.
    """
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").alias("number"),
        F.col(speaker_col).cast("string").alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turns_df = turns_df.select(
        F.struct("conv_id").alias("dialogue"), turn_struct.alias("turn")
    )
    turns_df = materialize(turns_df.distinct())
    speaker = F.col("turn.speaker")
    participants_df = turns_df.filter(speaker != SYSTEM_ROLE).select(
        "dialogue", speaker.alias("perspective")
    )
    perspective_turns_df = fanout_join(
        participants_df.distinct(),
        _assign_parts(turns_df, turns_per_part),
        ["dialogue"],
        turns_df,
    )

    is_assistant = speaker.eqNullSafe(F.col("perspective"))
    name_tag = F.concat(
        F.lit("name="), _escape_markers(F.regexp_replace(speaker, r"\s", "_"))
    )
    role = F.when(is_assistant, "assistant").when(speaker == SYSTEM_ROLE, SYSTEM_ROLE)
    role = role.otherwise(F.concat_ws(" ", F.lit("user"), name_tag))
    sample_keys = ["dialogue", "perspective", "part"]
    rendered_df = perspective_turns_df.select(
        *sample_keys,
        "turn",
        is_assistant.alias("own"),
        F.concat(F.lit(START), role, F.lit("\n")).alias("header"),
    ).repartition(*sample_keys)
    message_body = F.concat(_escape_markers(F.col("turn.text")), F.lit(END))
    running_window = Window.partitionBy(*sample_keys).orderBy("turn")
    end_offset = (
        F.sum(F.length("header") + F.length("said") + 1).over(running_window) - 1
    )
    message = F.expr(
        "struct(end, end - length(said) AS start, own, header || said || '\\n' AS text)"
    )
    with_offsets_df = rendered_df.withColumn("said", message_body).withColumn(
        "end", end_offset
    )
    grouped_df = with_offsets_df.groupBy(sample_keys).agg(
        F.sort_array(F.collect_list(message)).alias("pieces")
    )
    return grouped_df.selectExpr(
        "dialogue.conv_id",
        "perspective",
        "part",
        "size(pieces) AS n_turns",
        "array_join(pieces.text, '') AS text",
        "transform(filter(pieces, p -> p.own), p -> struct(p.start AS start, p.end AS end)) "
        "AS loss_spans",
    )


def with_token_masks(samples_df: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` of the same length to rendered samples.

    Segments inside and outside ``loss_spans`` are tokenized separately, so no token crosses a span
    boundary.
    """

    def encode_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segments, segment_mask, sample_starts = [], [], []
        for text, loss_spans in zip(texts.to_pylist(), spans.to_pylist()):
            boundaries = [
                0,
                *(
                    offset
                    for span in loss_spans
                    for offset in (span["start"], span["end"])
                ),
                len(text),
            ]
            sample_starts.append(len(segments))
            segments += [text[start:end] for start, end in pairwise(boundaries)]
            segment_mask += [False, True] * len(loss_spans) + [False]
        encoded = encoder.encode_all(segments)
        segment_lengths = [len(segment) for segment in encoded]
        token_ids = np.concatenate(encoded).astype(np.int32)
        mask = np.repeat(segment_mask, segment_lengths)
        token_counts = np.add.reduceat(segment_lengths, sample_starts)
        return to_struct_array(
            input_ids=to_list_array(token_ids, token_counts),
            loss_mask=to_list_array(mask, token_counts),
        )

    @F.arrow_udf("struct<input_ids array<int>, loss_mask array<boolean>>")
    def tokenize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for text_slice in slices(texts, BYTES_PER_CALL):
                yield encode_slice(text_slice, spans[: len(text_slice)])
                spans = spans[len(text_slice) :]

    input_df = samples_df.drop("input_ids", "loss_mask")
    encoded_df = input_df.select(
        F.struct("*").alias("row"), tokenize("text", "loss_spans").alias("tokens")
    )
    return encoded_df.select("row.*", "tokens.*")
