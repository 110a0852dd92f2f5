"""Process texts with NumPy in size-bounded slices and tokenize them into words or n-grams."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A slice ends with the text that reaches this limit, keeping working arrays near CPU cache size.
_SLICE_BYTES = 1 << 18
_BYTES_PER_ROW = 256

_HASH_MULTIPLIER_64 = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_32 = 0x9E3779B1

# Words are runs of ASCII letters, digits and non-ASCII characters.
WORD_DELIMITERS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


def slices(texts: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly ``slice_bytes`` bytes, without splitting any text."""
    row_bytes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    _, starts = np.unique(
        (np.cumsum(row_bytes) - row_bytes) // slice_bytes, return_index=True
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, slices(texts, slice_bytes))

    # Mark as nondeterministic so the optimiser does not duplicate this costly UDF in filters on its result.
    return apply_to_slices.asNondeterministic()(F.coalesce(text_col, F.lit("")))


def to_list_array(values: pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    offsets = np.cumulative_sum(np.asarray(lengths, np.int32), include_initial=True)
    return pa.ListArray.from_arrays(offsets, values)


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and the offsets that delimit each string."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordBatch:
    """A batch of texts tokenized into ASCII-lowercased words, indexed across the whole batch.

    Attributes:
        strings: the flat array of words.
        firsts: the index of each text's first word, followed by the total word count.
        owner: the index of the text that each word belongs to.
    """

    def __init__(self, texts: pa.Array) -> None:
        encoded = texts.cast(pa.binary()).to_pylist()
        data = np.frombuffer(b" ".join([b"", *encoded, b""]).lower(), np.uint8)
        word_mask = _IS_WORD_BYTE.take(data)
        starts, ends = np.flatnonzero(word_mask[1:] != word_mask[:-1]).reshape(-1, 2).T
        self.firsts = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.firsts))

        word_bytes = data[word_mask]
        offsets = np.cumulative_sum(ends - starts, include_initial=True)
        self.strings = to_string_array(word_bytes, offsets)
        index_in_word = np.arange(len(word_bytes)) - np.repeat(
            offsets[:-1], ends - starts
        )
        weighted_bytes = (
            mix64(np.arange(1, 257, dtype=np.uint64)).take(index_in_word & 255)
            * word_bytes
        )
        self._hashes = mix64(np.add.reduceat(weighted_bytes, offsets[:-1]))

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        hashes = np.zeros(max(0, len(self.owner) - length + 1), np.uint64)
        for offset in range(length):
            hashes = (
                hashes * np.uint64(_HASH_MULTIPLIER_64)
                + self._hashes[offset : offset + len(hashes)]
            )
        return mix64(hashes)


class CharNGrams:
    """Character n-grams within the lowercased words of a batch of texts, including word boundaries.

    Attributes:
        starts: the start offset of each text.
        sizes: the number of positions in each text, always at least one.
    """

    def __init__(
        self, texts: pa.Array, is_word_char: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        lowercased = [f" {text.lower()}" for text in texts.to_pylist()]
        self.sizes = np.array([len(text) for text in lowercased])
        self.starts = np.cumsum(self.sizes) - self.sizes
        code_points = np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
        alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
        self._symbols = (alphabet * is_word_char(alphabet.view("U1"))).take(code_points)

    def buckets(self, lengths: Sequence[int], hash_bits: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket at every position, or 0 if it has no n-gram."""
        position_count = len(self._symbols)
        symbols = np.pad(self._symbols, (0, max(lengths)))
        word_mask = symbols != 0
        hashes = np.ones(position_count, np.uint32)
        has_ngram = word_mask[:position_count]
        for length in range(1, max(lengths) + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ symbols[length - 1 :][:position_count]
            ) * np.uint32(_HASH_MULTIPLIER_32)
            if length == 2:
                has_ngram = has_ngram | word_mask[1:][:position_count]
            elif length > 2:
                has_ngram = has_ngram & word_mask[length - 2 :][:position_count]
            if length in lengths:
                yield np.maximum(hashes >> (32 - hash_bits), 1) * has_ngram
