"""Encode text to token ids with a ``tokenizers`` file, caching the ids of repeated words."""

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from martwright.llm.arrays import (
    to_binary_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
)
from martwright.llm.tasks import get_or_build_cached

# DataFrames always store token ids as a binary column of packed values of this dtype.
TOKEN_ID = np.dtype("<u4")

# Cache limits per Python worker: number of segments and bytes per segment (about 100 MB in total).
_MEMORY_ENTRIES = 600_000
_MEMORY_ENTRY_BYTES = 40
# Tokenizing words as one string costs half as much as tokenizing them separately. Uncached words
# are concatenated in batches of this size, each followed by a rare separator that marks its end.
_SEGMENTS_PER_CALL = 256
_SEPARATOR = " ~"

# Possible leading UTF-8 bytes of characters that any tokenizer treats as whitespace.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])

# Splitting changes this text's ids if tokens span segment boundaries or mark the start of a text.
_PROBE_TEXT = "It's one of the best, in 3.5 days.\n\nNew York,  too...\n  if (a):\n\tb , é  x, 1,000 "


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast to the executors, so only the driver needs the file."""

    definition: Broadcast

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        return cls(spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")))

    def encoder(self) -> "Encoder":
        """Return this process's cached encoder, which is reused across tasks."""
        return get_or_build_cached(Encoder, self.definition.value)


class Encoder:
    """A caching tokenizer wrapper that produces the same ids several times faster.

    Most tokenizers pre-tokenize text into words before any vocabulary lookup. Texts are therefore
    split at guaranteed word boundaries, and each distinct segment is encoded once. Tokenizers that
    read across those boundaries receive whole texts. No special tokens are added, and special token
    strings in the input are treated as ordinary text.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.memory: dict[bytes, bytes] = {}
        self.divider = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        probe = pa.array([_PROBE_TEXT])
        self.may_cut = np.array_equal(
            self._ids(probe, True)[0], self._ids(probe, False)[0]
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids, with ``end_id`` after each text, and the id count per text."""
        ids, offsets = self._ids(texts, self.may_cut)
        return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1

    def _ids(self, texts: pa.Array, split_words: bool) -> tuple[np.ndarray, np.ndarray]:
        data, sizes = from_binary_array(texts)
        offsets = lengths_to_offsets(sizes)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_word_start = np.zeros(len(data) + 1, bool)
        if split_words:
            is_word_start[_find_whitespace_boundaries(data)] = True
            is_boundary |= is_word_start
            is_boundary[_find_punctuation_boundaries(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        is_word = np.zeros(len(segments.dictionary), bool)
        is_word[segments.indices.to_numpy()] = is_word_start[boundaries[:-1]] & (
            np.diff(boundaries) > 1
        )
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False), is_word
        )
        id_bytes, id_sizes = from_binary_array(encoded.take(segments.indices))
        id_offsets = (
            lengths_to_offsets(id_sizes)[np.searchsorted(boundaries, offsets)]
            // TOKEN_ID.itemsize
        )
        return id_bytes.view(TOKEN_ID), id_offsets

    def _look_up(self, segments: np.ndarray, is_word: np.ndarray) -> pa.Array:
        parts = [pa.array(list(map(self.memory.get, segments)), pa.binary())]
        is_miss = parts[0].is_null().to_numpy(zero_copy_only=False)
        indices = np.arange(len(is_word))
        words = np.flatnonzero(is_miss & is_word)
        non_words = np.flatnonzero(is_miss & ~is_word)
        for misses in (words, non_words):
            for start in range(0, len(misses), _SEGMENTS_PER_CALL):
                batch = segments[misses[start : start + _SEGMENTS_PER_CALL]]
                parts.append(self._learn(batch, together=misses is words))
        indices[np.append(words, non_words)] = len(segments) + np.arange(
            len(words) + len(non_words)
        )
        return pa.concat_arrays(parts).take(indices)

    def _learn(self, segments: np.ndarray, together: bool) -> pa.Array:
        texts = list(map(bytes.decode, segments))
        encoded = to_binary_array(
            *(together and self._tokenize_as_one(texts) or self._tokenize(texts))
        )
        if len(self.memory) < _MEMORY_ENTRIES:
            entries = zip(segments, encoded.to_numpy(zero_copy_only=False))
            self.memory.update(
                entry for entry in entries if len(entry[0]) <= _MEMORY_ENTRY_BYTES
            )
        return encoded

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids, lengths = from_list_array(
            pa.array([enc.ids for enc in encodings], pa.list_(pa.uint32()))
        )
        return ids.astype(TOKEN_ID), lengths

    def _tokenize_as_one(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Like :meth:`_tokenize`, via one joined string. Return None if the separator is ambiguous."""
        ids, _ = self._tokenize([_SEPARATOR.join([*words, ""])])
        separator_indices = np.flatnonzero(np.isin(ids, self.divider))
        if len(self.divider) != 1 or len(separator_indices) != len(words):
            return None
        return (
            np.delete(ids, separator_indices),
            np.diff(separator_indices, prepend=-1) - 1,
        )


def _find_whitespace_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of the last space or line feed before each word."""
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    return spaces[~_MAY_BEGIN_SPACE[data[spaces + 1]]]


def _find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each comma or period that follows an ASCII letter or digit."""
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    return punctuation[_IS_ALPHANUMERIC[data[punctuation - 1]]]
