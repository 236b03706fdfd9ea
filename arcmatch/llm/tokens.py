"""Tokenize text with a ``tokenizers`` file, caching token ids per word.

Most tokenizers never merge across word boundaries. Text can therefore be split into words, and the
library, which is slow on full text, only needs to encode uncached words. This split is coarser than
the tokenizer's own: the tokenizer still normalises and pre-tokenizes each word and matches special
tokens within it, so the ids are identical to those from encoding the full text.

Token ids are serialised as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from arcmatch.llm.ragged import (
    to_bytes_list,
    to_binary_array,
    flatten_bytes,
    rebatch_by_text_size,
)

ID_TYPE = np.dtype("<u4")

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_PUNCTUATION_BYTES = b",.;:!?"
_LATIN1_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)

# Every sequence of three of these is tested to check that word splitting is safe for a tokenizer.
_PROBE_STRINGS = (
    "a",
    "Word",
    "é",
    "語",
    "12",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    ",",
    ".",
    "'s",
    "-",
)

_BATCH_BYTES = 2 << 20

# Each worker caches short words and their ids up to this size, roughly a million words.
_MAX_CACHE_BYTES = 40 << 20
_MAX_CACHED_WORD_BYTES = 32


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encode text word by word, without truncation, padding or added special tokens.

    If the tokenizer depends on context across word boundaries, each text is treated as one word.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._memory = _WordCache()
        self._ends_blank, self._ends_letter = _build_utf8_suffix_tables()
        self._plain_word, self._spelling = _build_plain_word_rules(self._tokenizer)
        self.cuts_texts = True
        if not self._passes_probe():
            self.cuts_texts = False
            self._memory = _WordCache()

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words of all texts in order, and each text's offset into them.

        How a text is split does not depend on its position in the batch.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.cuts_texts:
            is_boundary[self._cuts(data, is_start=is_boundary)] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def encode_word(self, word: bytes) -> bytes:
        """Return a word's token ids. Plain-letter words go directly to the model as a fast path."""
        text = word.decode(errors="replace")
        if self.cuts_texts and self._plain_word.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        words, offsets = self.split(texts)
        word_ids = self._memory.ids_of(words.dictionary, self.encode_word)
        return gather_token_ids(word_ids, words.indices, offsets)

    def _cuts(self, data: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the byte offsets where a whitespace run starts or punctuation follows a letter."""
        byte_classes = np.zeros(256, np.uint8)
        (
            byte_classes[list(_WHITESPACE_BYTES)],
            byte_classes[list(_PUNCTUATION_BYTES)],
        ) = (1, 2)
        positions = np.flatnonzero(
            data[1:] <= max(_WHITESPACE_BYTES + _PUNCTUATION_BYTES)
        )
        byte_class = byte_classes.take(data[1:].take(positions))
        high_byte = np.where(is_start.take(positions), 0, data.take(positions - 1))
        preceding_bytes = high_byte.astype(np.uint16) << 8 | data.take(positions)
        starts_whitespace = (byte_class == 1) & ~self._ends_blank.take(preceding_bytes)
        return (
            positions[
                starts_whitespace
                | (byte_class == 2) & self._ends_letter.take(preceding_bytes)
            ]
            + 1
        )

    def _passes_probe(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        samples = [
            "".join(parts) for parts in itertools.product(_PROBE_STRINGS, repeat=3)
        ]
        samples += [
            token.content.join(["a  ", "  b", ". ", " c"]) for token in added_tokens
        ]
        text = " ".join(samples)
        expected_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return self.encode(pa.array([text]))[0].tolist() == expected_ids


class _WordCache:
    """Cache of token ids per word, stored in flat arrays that use a third of a dict's memory."""

    def __init__(self):
        self._words = self._ids = pa.array([b""], pa.binary())
        # Row indices sorted by word hash. The last entry is a sentinel that keeps lookups in bounds.
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._rows = np.zeros(1, np.int32)

    def ids_of(self, words: pa.Array, encode: Callable[[bytes], bytes]) -> pa.Array:
        """Return the token ids for an array of distinct words, calling ``encode`` on cache misses."""
        word_list = to_bytes_list(words)
        hashes = np.fromiter(map(hash, word_list), np.int64, len(word_list))
        slots = np.searchsorted(self._hashes, hashes)
        is_miss = pc.not_equal(self._words.take(self._rows[slots]), words)
        new_ids = pa.array(
            [encode(word_list[i]) for i in np.flatnonzero(is_miss)], pa.binary()
        )
        ids = pc.replace_with_mask(self._ids.take(self._rows[slots]), is_miss, new_ids)
        if self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES:
            is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
            to_cache = np.flatnonzero(pc.and_(is_miss, is_short))
            to_cache = to_cache[np.argsort(hashes[to_cache])]
            new_rows = len(self._words) + np.arange(len(to_cache))
            self._hashes = np.insert(self._hashes, slots[to_cache], hashes[to_cache])
            self._rows = np.insert(self._rows, slots[to_cache], new_rows)
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, ids.take(to_cache)])
        return ids


class BroadcastEncoder:
    """Broadcast a tokenizer file once and lazily build one `WordEncoder` per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        self._state = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def get(self) -> WordEncoder:
        # Workers reuse broadcast values across tasks, so the word cache persists too.
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        return state["encoder"]


def gather_token_ids(
    word_ids: pa.Array, word_indices: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the token ids of each word occurrence and convert word offsets to token offsets."""
    data, byte_offsets = flatten_bytes(word_ids.take(word_indices))
    return data.view(ID_TYPE), byte_offsets[offsets] // ID_TYPE.itemsize


def tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: BroadcastEncoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield batches of doc ids, token ids and offsets, appending ``end_id`` to each document."""
    for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
        ids, offsets = encoder.get().encode(batch["text"])
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        yield batch["doc_id"], terminated_ids, offsets + np.arange(len(offsets))
        pa.default_memory_pool().release_unused()


def _build_plain_word_rules(tokenizer: Tokenizer) -> tuple[re.Pattern, dict[int, str]]:
    """Build a regex for words that pre-tokenize to one piece, and their character translation table.

    The table maps each character to the form the model sees after normalisation and pre-tokenization.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    char_map = {letter: "".join(pre_tokenize(letter)) for letter in _LATIN1_LETTERS}
    prefixes = [
        char
        for char in _WHITESPACE_BYTES.decode()
        if len(pre_tokenize(f"{char}a")) == 1
    ]
    char_map |= {
        char: pre_tokenize(f"{char}a")[0].removesuffix(char_map["a"])
        for char in prefixes
    }
    return re.compile(f"(?:{'|'.join(prefixes)})?[{_LATIN1_LETTERS}]+"), str.maketrans(
        char_map
    )


def _build_utf8_suffix_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for two-byte UTF-8 suffixes: possibly whitespace, definitely a letter."""
    maybe_whitespace, is_letter = np.zeros((2, 256, 256), bool)
    for character in map(chr, range(0x3001)):
        encoded = character.encode()
        suffix = (encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1])
        if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}":
            maybe_whitespace[suffix] = True
        elif len(encoded) <= 2 and character.isalpha() and character.lower().isalpha():
            is_letter[suffix] = True
    return maybe_whitespace.ravel(), is_letter.ravel()
