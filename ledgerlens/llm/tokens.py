"""Token ids from the tokenizer of a ``tokenizer.json`` file."""

import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from ledgerlens.llm.batches import to_list_array, to_string_array

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# The more text is encoded together, the more of its words are repeats.
BYTES_PER_CALL = 1 << 23

# How a byte-level pre-tokenizer splits a text before any bytes are merged.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# That split always cuts before a space that no white space follows. These first bytes of a
# character rule white space out.
_IS_NON_WHITESPACE_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_CHUNK_BOUNDARY_RE = re.compile(
    b" [%b]|\\Z" % re.escape(bytes(np.flatnonzero(_IS_NON_WHITESPACE_BYTE).tolist()))
)

# The bytes that a byte-level vocabulary writes as themselves; the others follow from U+0100 on.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes, if this is plain byte-level BPE whose ids follow its merges."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        definition["normalizer"]
        or splitter.get("type") != "ByteLevel"
        or splitter["add_prefix_space"]
        or not splitter.get("use_regex", True)
        or "merges" not in model
        or any(model.get(option) for option in options)
    ):
        return None
    merged = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged != list(range(256, 256 + len(merged))):
        return None
    hidden = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256))
    return {
        token.translate(hidden).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merged)
    }


@dataclass(frozen=True, repr=False)
class TokenEncoder:
    """A tokenizer that travels with its tasks, so executors need no copy of its file.

    Plain byte-level BPE runs on tiktoken's engine, which gives the same ids for a sixth of the
    processor time. Any other tokenizer, and any text that the engine cannot take, runs on
    ``tokenizers``.

    Attributes:
        special_as_text: read the name of a special token within a text as ordinary text.
    """

    definition: str
    ranks: dict[bytes, int] | None
    added: tuple[str, ...]
    special_as_text: bool

    @classmethod
    def load(
        cls, path: str | None = None, special_as_text: bool = False
    ) -> "TokenEncoder":
        """Read a tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        text = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        definition = json.loads(text)
        added = tuple(token["content"] for token in definition["added_tokens"])
        return cls(text, _extract_merge_ranks(definition), added, special_as_text)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, with no special tokens added, as unsigned 32-bit numbers."""
        if not self._is_plain(text):
            return self._encode_generally(text)
        try:
            return self._engine.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The engine's pattern matcher gives up on about a million characters of one kind.
            return self._encode_generally(text)

    def encode_all(self, texts: Iterable[str]) -> list[np.ndarray]:
        """``encode`` for many texts, of which each distinct word is encoded only once."""
        heads, tails = [], []
        for text in texts:
            encoded = text.encode()
            cut = (
                _CHUNK_BOUNDARY_RE.search(encoded).start()
                if self._is_plain(text)
                else len(encoded)
            )
            heads.append(self.encode(encoded[:cut].decode()))
            tails.append(encoded[cut:])
        data = np.frombuffer(b"".join(tails), np.uint8)
        if not len(data):
            return heads
        spaces = np.flatnonzero(data[:-1] == 0x20)
        cuts = np.append(
            spaces[_IS_NON_WHITESPACE_BYTE.take(data[spaces + 1])], len(data)
        )
        words = to_string_array(data, cuts).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        ends = np.array(ids.offsets)[
            np.searchsorted(cuts, np.cumsum(list(map(len, tails))))
        ]
        return list(map(np.append, heads, np.split(np.array(ids.values), ends)))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in one call, and part the ids again by the bytes that they stand for."""
        (joined,) = pc.binary_join(to_list_array(words, [len(words)]), "").to_pylist()
        ids = self.encode(joined)
        word_ends = np.cumsum(pc.binary_length(words))
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        return to_list_array(pa.array(ids), np.diff(ends, prepend=0))

    def _is_plain(self, text: str) -> bool:
        return self.ranks is not None and not any(token in text for token in self.added)

    def _encode_generally(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.array(
            [len(token) for token in sorted(self.ranks, key=self.ranks.get)]
        )

    @cached_property
    def _engine(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
