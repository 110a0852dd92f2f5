"""Extract the main text of web pages by classifying text blocks with a recurrent network.

Each block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM
labels each block using the rest of the page as context (Leonhardt, Anand and Khosla,
"Boilerplate removal using a neural sequence labeling model", 2020).

Training is weakly supervised: labels come from semantic markup rather than manual annotation. The
markup cues are masked in some training pages so that the model generalises to pages without them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import WordBatch, map_texts
from ledgerlens.llm.fitting import bounded_sample
from ledgerlens.llm.html_blocks import (
    CONTENT,
    FURNITURE,
    PATH_BITS,
    Block,
    BlockParser,
    get_markup_labels,
)
from ledgerlens.llm.page_layouts import SyntheticPageGenerator
from ledgerlens.llm.sequence_labeller import SequenceLabeller

SAMPLE_PAGES = 300
SAMPLE_PAGE_CHARS = 250_000

_WORD_BUCKETS = 128
_NUM_NUMERIC_FEATURES = 5
_NUM_FEATURES = PATH_BITS + _WORD_BUCKETS + _NUM_NUMERIC_FEATURES

_NUM_SYNTHETIC_PAGES = 2_400
_SYNTHETIC_SOURCE_WORDS = 100_000
_BLOCKS_PER_EXAMPLE = 80
_TRAINING_STEPS = 1_200
# Cue bits to mask, applied round-robin across the training pages.
_CUE_DROPOUT_MASKS = (0, CONTENT, 0, CONTENT | FURNITURE)


def extract_block_features(pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
    """Return a feature matrix per page, with one row per block.

    The features are path bits, hashed word frequencies, word count, link density and nesting.
    """
    blocks = [block for page in pages for block in page]
    features = np.zeros((len(blocks), _NUM_FEATURES), np.float32)
    paths = b"".join(block.path.to_bytes(PATH_BITS // 8) for block in blocks)
    features[:, :PATH_BITS] = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(
        -1, PATH_BITS
    )

    words = WordBatch(pa.array([block.text for block in blocks], pa.string()))
    flat_indices = words.owner * _WORD_BUCKETS + (
        words.gram_hashes(1) % _WORD_BUCKETS
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).astype(np.float32)
    word_counts = np.diff(words.firsts).astype(np.float32)
    frequencies = (
        bucket_counts.reshape(-1, _WORD_BUCKETS) / np.maximum(word_counts, 1)[:, None]
    )
    features[:, PATH_BITS:-_NUM_NUMERIC_FEATURES] = np.sqrt(frequencies) / 2

    features[:, -_NUM_NUMERIC_FEATURES] = np.minimum(np.log1p(word_counts), 5) / 2
    layout_features = [
        (
            block.link_share,
            block.depth / 10,
            (block.depth - block.shared) / 3,
            num_closed / 3,
        )
        for page in pages
        for block, previous_depth in zip(page, [0, *(block.depth for block in page)])
        for num_closed in [previous_depth - block.shared]
    ]
    features[:, 1 - _NUM_NUMERIC_FEATURES :] = np.minimum(
        np.reshape(layout_features, (-1, _NUM_NUMERIC_FEATURES - 1)), 1.5
    )
    return np.split(features, np.cumsum([len(page) for page in pages]))[:-1]


@dataclass(frozen=True)
class TextExtractor:
    """Extracts the main text from HTML using a trained block labeller."""

    labeller: SequenceLabeller

    def main_texts(self, htmls: pa.Array) -> pa.Array:
        """Return each page's content blocks joined by newlines, or an empty string if none."""
        pages = list(map(BlockParser().read, htmls.to_pylist()))
        logits = self.labeller.logits(extract_block_features(pages))
        content_blocks = (
            compress(page, page_logits > 0) for page, page_logits in zip(pages, logits)
        )
        return pa.array(
            ["\n".join(block.text for block in page) for page in content_blocks],
            pa.string(),
        )

    def extract(self, html: Column | str = "html") -> Column:
        """Apply ``main_texts`` to a column of full, possibly malformed pages; null counts as empty."""
        return map_texts(self.main_texts, html, "string")


def fit_extractor(htmls: Sequence[str]) -> TextExtractor:
    """Train an extractor on markup-labelled pages and synthetic pages generated from their text."""
    parser = BlockParser()
    labelled_pages = [
        page for page in map(parser.read, htmls) if get_markup_labels(page)
    ]
    words = (
        word for page in labelled_pages for block in page for word in block.text.split()
    )
    generator = SyntheticPageGenerator(list(islice(words, _SYNTHETIC_SOURCE_WORDS)))
    synthetic_pages = (
        parser.read(generator.page()) for _ in range(_NUM_SYNTHETIC_PAGES)
    )

    examples, labels = [], []
    for page_index, page in enumerate([*labelled_pages, *synthetic_pages]):
        dropout_mask = _CUE_DROPOUT_MASKS[page_index % len(_CUE_DROPOUT_MASKS)]
        masked_blocks = [
            block._replace(path=block.path & ~dropout_mask) for block in page
        ]
        (features,) = extract_block_features([masked_blocks])
        split_points = range(_BLOCKS_PER_EXAMPLE, len(page), _BLOCKS_PER_EXAMPLE)
        examples += np.split(features, split_points)
        labels += np.split(np.array(get_markup_labels(page), np.float32), split_points)
    labeller = SequenceLabeller.untrained(_NUM_FEATURES)
    labeller.fit(examples, labels, _TRAINING_STEPS)
    return TextExtractor(labeller)


def train_extractor(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    sample_page_chars: int = SAMPLE_PAGE_CHARS,
) -> TextExtractor:
    """Run ``fit_extractor`` on a bounded sample of the ``html`` column.

    The sample has at most ``sample_pages`` pages, of up to ``sample_page_chars`` characters each.
    If it is empty or has no markup-labelled pages, the model is trained on synthetic pages only.
    """
    sample_df = bounded_sample(pages.select("html"), sample_pages)
    short_pages_df = sample_df.filter(F.length("html") <= sample_page_chars)
    return fit_extractor(
        [html for _, html in sorted(short_pages_df.select("lot", "html").collect())]
    )
