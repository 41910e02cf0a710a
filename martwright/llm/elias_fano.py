"""Elias-Fano encoding of a sorted integer sequence in about ``2 + log2(mean gap)`` bits per value.

The layout follows Vigna, "Quasi-Succinct Indices" (2013).
"""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: the number of values and the number of low bits per value.
_HEADER = struct.Struct("<IB")
# Store the position of every 256th set bit in the high bits as a uint32 (1/8 bit per value).
_SAMPLE_EVERY = 256
_SAMPLE = np.dtype("<u4")
# There are fewer than three high bits per value, so this limit keeps the samples from overflowing.
MAX_COUNT = 2**30


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence stored as ``width`` packed low bits per value and unary-coded high gaps."""

    count: int
    width: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode unsigned 64-bit integers sorted in ascending order. Duplicates are allowed."""
        values, count = np.asarray(values, np.uint64), len(values)
        if count > MAX_COUNT or np.any(values[1:] < values[:-1]):
            raise ValueError(f"Expected at most {MAX_COUNT} numbers in ascending order")
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low = np.empty((count, width), np.uint8)
        for bit in range(width):
            low[:, bit] = values >> bit & 1
        set_bits = (values >> width).astype(np.int64) + np.arange(count)
        high = np.zeros(set_bits.max(initial=-1) + 1, np.uint8)
        high[set_bits] = 1
        samples = set_bits[::_SAMPLE_EVERY].astype(_SAMPLE)
        return cls(count, width, samples, np.packbits(low), np.packbits(high))

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, width = _HEADER.unpack_from(data)
        samples = np.frombuffer(data, _SAMPLE, -(-count // _SAMPLE_EVERY), _HEADER.size)
        bits = np.frombuffer(data, np.uint8)[_HEADER.size + samples.nbytes :]
        return cls(count, width, samples, *np.split(bits, [-(-count * width // 8)]))

    def to_bytes(self) -> bytes:
        parts = (part.tobytes() for part in (self.samples, self.low, self.high))
        return _HEADER.pack(self.count, self.width) + b"".join(parts)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the index range ``[start, stop)``, scanning only between the nearest samples."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"No numbers from {start} to {stop} among {self.count}")
        start_sample, offset = divmod(start, _SAMPLE_EVERY)
        end_sample = -(-stop // _SAMPLE_EVERY)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = np.flatnonzero(_unpack_bits(self.high, start_bit, end_bit))[
            offset : offset + stop - start
        ]
        high = (set_bits + start_bit - np.arange(start, stop)).astype(np.uint64)
        low = _unpack_bits(self.low, start * self.width, stop * self.width)
        powers = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return high << self.width | low.reshape(stop - start, self.width) @ powers


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)])[start % 8 :][
        : stop - start
    ]
