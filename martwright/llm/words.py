"""Vectorized tokenization of text batches into hashed words, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from martwright.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    parent_indices,
    mix64,
    slice_by_size,
)


def _byte_kinds(punctuation: int) -> bytes:
    char_classes = dict.fromkeys(string.punctuation, punctuation) | dict.fromkeys(
        string.whitespace, 0
    )
    return bytes(char_classes.get(chr(byte), 1) for byte in range(256))


# A word is a run of bytes of the same class, and class 0 marks delimiters. Only ASCII whitespace
# and punctuation are recognized. The three lookup tables differ in how they handle punctuation.
PUNCTUATION_DROPPED = _byte_kinds(punctuation=0)
PUNCTUATION_ATTACHED = _byte_kinds(punctuation=1)
PUNCTUATION_APART = _byte_kinds(punctuation=2)

# Tokenize in chunks of this size to keep the temporary arrays in the CPU cache.
_STEP_BYTES = 2**18
_FIRST_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in text order.

    ``hashes`` holds 64-bit word hashes that are stable across tasks. ``endings`` holds the last two
    bytes of each word, and ``lengths`` the word count of each text.
    """

    hashes: np.ndarray
    endings: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_class_table: bytes = PUNCTUATION_ATTACHED
    ) -> "Words":
        """Lowercase ASCII letters and tokenize. A null text has no words."""
        data, sizes = from_binary_array(texts)
        offsets = lengths_to_offsets(sizes)
        parts = [
            _split_words(
                data[offsets[chunk.start] : offsets[chunk.stop]],
                sizes[chunk],
                byte_class_table,
            )
            for chunk in list(slice_by_size(sizes, _STEP_BYTES)) or [slice(0, 0)]
        ]
        return cls(*map(np.concatenate, zip(*parts)))

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.lengths)


def _split_words(
    data: np.ndarray, sizes: np.ndarray, byte_class_table: bytes
) -> tuple[np.ndarray, ...]:
    text = data.tobytes().lower()
    offsets = lengths_to_offsets(sizes)
    byte_classes = np.frombuffer(text.translate(byte_class_table), np.uint8)
    is_boundary = np.ones(len(text) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    stops = boundaries[word_indices + 1]
    text_bytes = np.frombuffer(text, np.uint8)
    suffixes = (
        text_bytes[np.maximum(stops - 2, starts)].astype(np.uint16) << 8
        | text_bytes[stops - 1]
    )
    return (
        _hash_word_spans(text, starts, stops),
        suffixes,
        np.diff(np.searchsorted(starts, offsets)),
    )


def _hash_word_spans(text: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash words of up to 16 bytes as two integers, and the rare longer ones individually."""
    uint64_windows = np.ndarray(len(text) + 8, "<u8", text + bytes(16), strides=1)
    lengths = stops - starts
    low = uint64_windows[starts] & _FIRST_BYTES.take(lengths, mode="clip")
    high = uint64_windows[starts + 8] & _FIRST_BYTES.take(lengths - 8, mode="clip")
    hashes = mix64(mix64(mix64(low) + lengths.view(np.uint64)) + high)
    long_indices = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    digests = (xxhash.xxh3_64_intdigest(text[start:stop]) for start, stop in spans)
    hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
    return hashes
