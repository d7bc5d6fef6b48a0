"""Elias-Fano encoding of sorted integers, with vectorised lookups on the compressed data."""

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import lengths_to_offsets, unaligned_uint64_view

_EVERY_BYTE = np.uint64(0x0101010101010101)
_TOP_OF_BYTES = np.uint64(0x8080808080808080)
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# Lookup table: index 8 * byte + n holds the position of the byte's n-th set bit.
_NTH_BIT = np.argsort(1 - _BYTE_BITS, axis=1, stable=True).ravel()


class EliasFano(NamedTuple):
    """Stores n values below u in about 2 + log2(u / n) bits each. The arrays may be memory-mapped.

    The low ``width`` bits of each value are packed in ``low``. ``high`` has one unary-coded bucket
    per possible high part: a zero bit followed by a one bit for each value in that bucket.
    ``ones`` counts the set bits before each 64-bit word of ``high``.
    """

    width: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        values, max_value = values.astype("<i8"), int(values.max(initial=0))
        width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        low = np.packbits(
            np.unpackbits(value_bytes, 1, width, "little"), bitorder="little"
        )
        bits = np.zeros((len(values) + (max_value >> width) + 2) // 64 * 64 + 64, bool)
        bits[(values >> width) + np.arange(1, len(values) + 1)] = True
        high = np.packbits(bits, bitorder="little").view("<u8")
        ones = lengths_to_offsets(np.bitwise_count(high)).astype(np.int32)
        return cls(np.array([width], np.uint8), np.pad(low, (0, 8)), high, ones)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = _select(self.high, self.ones, indices, flip=False) - indices - 1
        return high << int(self.width[0]) | self._low_bits(indices)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value, or -1 if absent, using binary search in its bucket."""
        width = int(self.width[0])
        zeros = 64 * np.arange(len(self.ones)) - self.ones
        bucket = np.minimum(values >> width, zeros[-1] - 2)
        begin, end = (
            _select(self.high, zeros, b, flip=True) - b for b in (bucket, bucket + 1)
        )
        target_low = values - (bucket << width)
        indices = np.full(len(values), -1)
        active = np.flatnonzero(begin < end)
        begin, end = begin[active], end[active]
        while len(active):
            middle = (begin + end) >> 1
            diff = self._low_bits(middle) - target_low[active]
            indices[active] = np.where(diff == 0, middle, -1)
            begin = np.where(diff <= 0, middle + 1, begin)
            end = np.where(diff >= 0, middle, end)
            remaining = np.flatnonzero(begin < end)
            active = active[remaining]
            begin = begin[remaining]
            end = end[remaining]
        return indices

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.width[0])
        bit_offsets = indices * width
        return (
            unaligned_uint64_view(self.low)[bit_offsets >> 3].view(np.int64)
            >> (bit_offsets & 7)
            & (1 << width) - 1
        )


def _select(
    words: np.ndarray, prefix_counts: np.ndarray, ranks: np.ndarray, flip: bool
) -> np.ndarray:
    """Return the positions of the set bits with the given ranks, or of zero bits if ``flip``."""
    index = np.searchsorted(prefix_counts, ranks, side="right") - 1
    word = ~words[index] if flip else words[index]
    rank = (ranks - prefix_counts[index]).astype(np.uint64)
    byte_prefix_counts = np.bitwise_count(word.view(np.uint8)).view("<u8") * _EVERY_BYTE
    skipped_bytes_mask = (
        (rank * _EVERY_BYTE | _TOP_OF_BYTES) - byte_prefix_counts
    ) & _TOP_OF_BYTES
    shift = np.bitwise_count(skipped_bytes_mask).astype(np.uint64) << 3
    rank -= byte_prefix_counts << 8 >> shift & 0xFF
    lookup_index = (word >> shift & 0xFF) << 3 | rank
    return 64 * index + shift.view(np.int64) + _NTH_BIT[lookup_index.view(np.int64)]
