"""Batch tokenisation with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripstrata.llm.arrays import Ragged, to_ragged_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 1_000_000

_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
# Whitespace and control bytes, plus the lead bytes of multi-byte UTF-8 whitespace.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
# Latin, Greek and Cyrillic words with an optional leading space, which the pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"

# Byte-level models map printable bytes to themselves and all other bytes to code points starting at U+0100.
_UNPRINTABLE = [
    value for value in range(256) if value == 0x20 or not chr(value).isprintable()
]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(value) if value in _UNPRINTABLE else value
    for value in range(256)
]


def load_tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer never merges across pre-tokenizer boundaries. Texts are split into words at
    positions guaranteed to be such boundaries, and only uncached words are passed to the tokenizer.
    Other tokenizer types receive the unsplit texts.
    """

    def __init__(self, definition: str, cached_words: int = WORD_CACHE_SIZE):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        splitter = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        has_added_words = any(token.strip().isalpha() for token in self._added)
        self._by_word = (
            is_byte_level and tokenizer.normalizer is None and not has_added_words
        )
        self._cached_words = cached_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. The input must not contain nulls."""
        words, text_offsets = self._split(texts)
        word_codes = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        num_cached = len(self._words)
        ids = pa.concat_arrays(
            [self._ids, self._tokenize(word_codes.dictionary[num_cached:])]
        )
        encoded = to_ragged_bytes(ids.take(word_codes.indices[num_cached:]))
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        cache_size = (
            len(ids) if len(ids) <= self._cached_words else self._cached_words * 3 // 4
        )
        if self._by_word:
            self._words, self._ids = (
                word_codes.dictionary[:cache_size],
                ids[:cache_size],
            )
        return Ragged(
            encoded.values.view(self.id_type),
            encoded.offsets[text_offsets] // self.id_type.itemsize,
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all words and each text's offset into it."""
        content = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(content.values) + 1, bool)
        if self._by_word:
            values = content.values
            is_letter = _IS_LETTER.take(content.values)
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (values[1:] < 0x80)
            # A space directly before a word is part of that word; a newline there is split off on its own.
            blanks = np.flatnonzero(
                (values[:-1] == ord(" ")) | (values[:-1] == ord("\n"))
            )
            last = blanks[
                ~_MAY_START_WHITESPACE.take(values[blanks + 1])
                & ~np.isin(blanks + 1, content.offsets)
            ]
            is_boundary[last] = is_boundary[last[values[last] == ord("\n")] + 1] = True
            # Added tokens are matched before pre-tokenisation, so don't split texts that contain one.
            for token in self._added:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[content.offsets[row] : content.offsets[row + 1]] = False
        is_boundary[content.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(content.values, boundaries).as_binary(), np.searchsorted(
            boundaries, content.offsets
        )

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Plain words go directly to the model, which is 5x faster."""
        model, ids, sizes = self._tokenizer.model, [], []
        plain_mask = pc.match_substring_regex(
            words.cast(pa.string()), _PLAIN_WORD_PATTERN
        ).to_pylist()
        for word, is_plain in zip(words.to_pylist(), plain_mask, strict=True):
            if is_plain and self._by_word:
                word_ids = [
                    token.id
                    for token in model.tokenize(
                        word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
            else:
                word_ids = self._tokenizer.encode(
                    word.decode(), add_special_tokens=False
                ).ids
            ids += word_ids
            sizes.append(len(word_ids))
        return Ragged.of_sizes(np.array(ids, self.id_type), sizes).as_binary()


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return the process-wide encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
