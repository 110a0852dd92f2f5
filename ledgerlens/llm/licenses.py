"""Detect license notices with an exact set-similarity join that uses only built-in functions.

A block of text matches a template if it contains a given fraction of the template's distinct words.
Words are sorted by ascending corpus frequency. Two sets with enough overlap must then share a token
in their prefixes, so only prefix tokens are joined, and length and positional filters prune most
candidate pairs before the overlap is computed (Xiao et al., "Efficient similarity joins for near
duplicate detection", 2008).
"""

import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import WORD_DELIMITERS
from ledgerlens.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from ledgerlens.sources.literals import create_literal_df
from ledgerlens.sources.storage import materialize

CONTAINMENT_THRESHOLD = 0.9

# Split at blank lines and at line breaks that end a sentence, so wrapped notices stay in one block.
BLOCK_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_WORD_PATTERN = f"[^{WORD_DELIMITERS}]+"
_INDEX_SCHEMA = "token int, place int, label string, template array<int>, needed int"


def _words(text: str) -> list[str]:
    words = re.findall(_WORD_PATTERN, text.translate(str.maketrans(_UPPER, _LOWER)))
    if not words:
        raise ValueError(f"a phrase or template needs at least one word: {text!r}")
    return words


def _find_phrase_positions(words: Column, phrase: Sequence[str], label: str) -> Column:
    """Return a ``(word, label)`` struct with the start position of each occurrence of a phrase."""

    def match_at(word: Column, pos: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice(words, pos + 1, len(phrase)) == F.lit(list(phrase))
        )
        return F.when(
            is_match,
            F.struct(pos.cast("long").alias("word"), F.lit(label).alias("label")),
        )

    positions = F.array_compact(F.transform(words, match_at))
    return F.when(F.array_contains(words, phrase[-1]), positions).otherwise(F.array())


def _tokenize_blocks(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]],
    vocabulary: set[str],
    block_break: str,
) -> DataFrame:
    """Tokenize texts and locate phrases in one pass, keeping only template words in each block."""
    lower_text = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    blocks = F.transform(
        F.split(lower_text, block_break),
        lambda block: F.regexp_extract_all(block, F.lit(_WORD_PATTERN), 0),
    )
    words_df = docs.select("doc_id", blocks.alias("blocks")).withColumn(
        "words", F.flatten("blocks")
    )
    positions = (
        _find_phrase_positions(F.col("words"), _words(phrase), label)
        for phrase, label in phrases
    )
    empty_array = F.array().cast("array<struct<word long, label string>>")

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(
            F.filter(block, lambda word: word.isin(*sorted(vocabulary)))
        )

    return words_df.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.sort_array(F.concat(empty_array, *positions)).alias("places"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _rank_tokens_by_frequency(
    blocks: DataFrame, vocabulary: set[str]
) -> dict[str, int]:
    """Rank template words by the number of blocks that contain them, rarest first."""
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    sorted_words = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    return {word: rank for rank, word in enumerate(sorted_words)}


def _match_templates(
    blocks: DataFrame,
    templates: Sequence[tuple[str, set[str]]],
    ranks: Mapping[str, int],
    containment: float,
) -> DataFrame:
    """Return ``(row_no, block, label, overlap, containment)`` for each block-template match."""
    prefix_index = []
    for label, words in templates:
        tokens = sorted(ranks[word] for word in words)
        required_overlap = ceil(Fraction(str(containment)) * len(tokens))
        prefix = tokens[: len(tokens) - required_overlap + 1]
        prefix_index += [
            (token, pos, label, tokens, required_overlap)
            for pos, token in enumerate(prefix)
        ]
    min_overlap = min(required_overlap for *_, required_overlap in prefix_index)
    prefix_tokens = {token for token, *_ in prefix_index}
    prefix_words = [word for word, rank in ranks.items() if rank in prefix_tokens]

    rank_map = F.map_from_arrays(F.lit(list(ranks)), F.lit(list(ranks.values())))
    probes = (
        blocks.filter(
            (F.size("words") >= min_overlap)
            & F.exists("words", lambda w: w.isin(prefix_words))
        )
        .withColumn(
            "tokens", F.sort_array(F.transform("words", lambda word: rank_map[word]))
        )
        .selectExpr(
            "*",
            f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (at, token)",
        )
    )
    return (
        probes.join(
            F.broadcast(
                create_literal_df(blocks.sparkSession, prefix_index, _INDEX_SCHEMA)
            ),
            "token",
        )
        .filter("size(tokens) >= needed")
        .filter("least(size(tokens) - at, size(template) - place) >= needed")
        .withColumn("common", F.array_intersect("tokens", "template"))
        .filter("size(common) >= needed AND common[0] = token")
        .selectExpr(
            "row_no",
            "block",
            "label",
            "size(common) AS overlap",
            "size(common) / size(template) AS containment",
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    containment: float = CONTAINMENT_THRESHOLD,
    phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES,
    block_break: str = BLOCK_BREAK_PATTERN,
) -> DataFrame:
    """Return ``(doc_id, n_words, places, matches)`` for each ``(doc_id, text)`` row.

    ``places`` holds a ``(word, label)`` per phrase occurrence, where ``word`` is the zero-based
    index of its first word. ``matches`` holds every ``(block, label, containment, best)`` that meets
    the threshold. If several variants of a license match the same block, those with the largest
    overlap are flagged ``best``. Null or empty text yields zero words and empty arrays, and
    duplicate rows get identical results.
    """
    if not templates or not 0 < containment <= 1:
        raise ValueError(
            "a scan needs a template, and a containment above 0 and up to 1"
        )
    word_sets = [(label, set(_words(text))) for label, text in templates]
    vocabulary = set().union(*(words for _, words in word_sets))
    tokenized_df = materialize(_tokenize_blocks(docs, phrases, vocabulary, block_break))
    blocks = tokenized_df.select(
        "row_no", F.posexplode("blocks").alias("block", "words")
    )
    variant_window = "PARTITION BY row_no, block, substring_index(label, '-', 1)"
    matches_df = (
        _match_templates(
            blocks,
            word_sets,
            _rank_tokens_by_frequency(blocks, vocabulary),
            containment,
        )
        .repartition("row_no")
        .withColumn("best", F.expr(f"overlap = max(overlap) OVER ({variant_window})"))
        .groupBy("row_no")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(block, label, containment, best))) AS matches"
            )
        )
    )
    return tokenized_df.join(matches_df, "row_no", "left").selectExpr(
        "doc_id", "n_words", "places", "coalesce(matches, array()) AS matches"
    )
