"""Vectorised word splitting and hashing, directly on the Arrow buffers of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    unaligned_uint64_view,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# UTF-8 lead bytes of non-ASCII whitespace, such as U+00A0 and U+3000.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Words:
    """Byte spans of the words in a batch of non-null texts, split on ASCII whitespace.

    Words are indexed consecutively across the batch. ``offsets`` delimits the words of each text.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = text_bytes(texts)
        in_word = ~_is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.zeros(2 * len(self) + 1, np.int64)
        boundaries[1::2], boundaries[2::2] = self.starts, self.ends
        return _split_at_offsets(self.data, boundaries).take(
            np.arange(1, len(boundaries), 2)
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Different seeds give independent hashes."""
        blocks = unaligned_uint64_view(
            np.concatenate([self.data, np.zeros(8, np.uint8)])
        )
        lengths = self.ends - self.starts
        keys = mix64(np.arange(lengths.max(initial=0) // 8 + 1) + (seed << 32))

        def hash_blocks(
            starts: np.ndarray, bytes_left: np.ndarray, key: np.ndarray
        ) -> np.ndarray:
            return mix64(
                blocks[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)] ^ key
            )

        hashes = hash_blocks(self.starts, lengths, keys[0]) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word = np.repeat(long_words, tail_counts)
        block = concat_ranges(np.ones_like(long_words), tail_counts)
        tail_hashes = hash_blocks(
            self.starts[word] + 8 * block, lengths[word] - 8 * block, keys[block]
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first-word index and text index of each ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before spaces and after letters, returning the words and per-text offsets.

    The split is lossless, and the byte-level BPE pre-tokenisation pattern never matches across a
    boundary. Each distinct word can therefore be tokenised once, independently of its context.
    """
    data, text_offsets = text_bytes(texts)
    is_visible = data > 0x20
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = _is_space(data[:-1]) & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_offsets[text_offsets > 0] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, text_offsets
    )


def is_plain_word(words: pa.Array) -> np.ndarray:
    """Flag letter-only words with an optional leading space, which pre-tokenisation never splits."""
    matches = pc.match_substring_regex(words.view(pa.large_string()), r"^ ?\pL+$")
    return matches.to_numpy(zero_copy_only=False)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
