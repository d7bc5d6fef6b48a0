"""One shard of a trigram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each level stores word ids grouped by context, and monotone pointers delimit the successors of each
context. Ids are offset by a base, the last value of the previous context, so the whole level is
increasing. A word is looked up by a successor search for that base plus its id.

A word's probability is its discounted probability in the context, plus the context's back-off
weight times the lower-order probability. Probabilities and weights are quantised to one byte.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    to_list_array,
)
from starmart.llm.elias_fano import EliasFano

# Code c decodes to 10 ** -(c / 64) ** 2, which is most precise near 1. The last code decodes to 0.
PROBABILITIES = np.append(10.0 ** -((np.arange(255) / 64) ** 2), 0.0)
ONE, ZERO = 0, 255


def reserved_count(count: np.ndarray) -> np.ndarray:
    """Return the pseudo-count that a context reserves for backing off to the lower order.

    Witten-Bell smoothing uses the number of distinct successors. Estimating that with Heaps' law
    requires only the context count, so a frequent context can be split across many shards.
    """
    return 4 * np.maximum(count, 1) ** 0.8


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the nearest one-byte code."""
    codes = np.rint(64 * np.sqrt(np.abs(np.log10(probabilities))))
    return np.minimum(codes, ZERO - 1).astype(np.uint8)


class Trie(NamedTuple):
    """A three-level trie of positive word ids, with quantised values for bigrams and trigrams."""

    firsts: EliasFano
    first_pointers: EliasFano
    seconds: EliasFano
    second_pointers: EliasFano
    thirds: EliasFano
    bigram_shares: np.ndarray
    backoffs: np.ndarray
    trigram_shares: np.ndarray

    @classmethod
    def build(
        cls,
        trigrams: list[np.ndarray],
        counts: np.ndarray,
        unigram_counts: np.ndarray,
        bigram_counts: np.ndarray,
    ) -> "Trie":
        """Build a trie from sorted, distinct trigrams and the corpus counts of their contexts.

        ``bigram_counts`` may be zero for a bigram whose trigrams are all in this shard.
        """
        first, second, third = trigrams
        bigram_offsets = run_offsets(first, second)
        starts = bigram_offsets[:-1]
        unigram_offsets = run_offsets(first[starts])
        bigram_totals = np.maximum(
            np.add.reduceat(counts, starts), bigram_counts[starts]
        )
        unigram_totals = unigram_counts[starts]
        reserved = reserved_count(bigram_totals)
        return cls(
            EliasFano.of(first[starts[unigram_offsets[:-1]]]),
            EliasFano.of(unigram_offsets),
            _encode_level(second[starts], unigram_offsets),
            EliasFano.of(bigram_offsets),
            _encode_level(third, bigram_offsets),
            quantise(bigram_totals / (unigram_totals + reserved_count(unigram_totals))),
            quantise(reserved / (bigram_totals + reserved)),
            quantise(
                counts / np.repeat(bigram_totals + reserved, np.diff(bigram_offsets))
            ),
        )

    def look_up(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> list[np.ndarray]:
        """Return the codes for each trigram's leading bigram, its back-off weight and the trigram.

        Adjacent trigrams with the same context share one search, so sorted input is fastest.
        """
        offsets = run_offsets(first)
        unigram_idx = np.repeat(self.firsts.find(first[offsets[:-1]]), np.diff(offsets))
        bigram_idx = _find_children(
            self.first_pointers, self.seconds, unigram_idx, second
        )
        trigram_idx = _find_children(
            self.second_pointers, self.thirds, bigram_idx, third
        )
        return [
            np.where(bigram_idx < 0, ZERO, self.bigram_shares[bigram_idx]),
            np.where(bigram_idx < 0, ONE, self.backoffs[bigram_idx]),
            np.where(trigram_idx < 0, ZERO, self.trigram_shares[trigram_idx]),
        ]

    def to_buffer(self) -> pa.Buffer:
        """Serialize the trie as an uncompressed Arrow IPC file with one list column per array."""
        arrays = [
            a
            for field in self
            for a in (field if isinstance(field, EliasFano) else [field])
        ]
        table = pa.table(
            {str(i): to_list_array(a, [0, len(a)]) for i, a in enumerate(arrays)}
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        return sink.getvalue()

    @classmethod
    def from_buffer(cls, buffer: pa.Buffer) -> "Trie":
        """Load a trie as a zero-copy view of a buffer, such as a memory-mapped file."""
        columns = pa.ipc.open_file(buffer).get_batch(0).columns
        *encoded, bigrams, backoffs, trigrams = (
            column.values.to_numpy() for column in columns
        )
        step = len(EliasFano._fields)
        sequences = [
            EliasFano(*encoded[i : i + step]) for i in range(0, len(encoded), step)
        ]
        return cls(*sequences, bigrams, backoffs, trigrams)


def _encode_level(word_ids: np.ndarray, pointers: np.ndarray) -> EliasFano:
    """Encode one trie level, prepending a zero so that each context's pointer indexes its base."""
    bases = lengths_to_offsets(word_ids[pointers[1:] - 1])
    return EliasFano.of(
        np.append(0, word_ids + bases[offsets_to_segment_ids(pointers)])
    )


def _find_children(
    pointers: EliasFano, level: EliasFano, nodes: np.ndarray, word_ids: np.ndarray
) -> np.ndarray:
    """Return the child index for each (node, word) pair, or -1 if the node or child is missing."""
    offsets = run_offsets(nodes, word_ids)
    nodes = nodes[offsets[:-1]]
    word_ids = word_ids[offsets[:-1]]
    valid_idx = np.flatnonzero(nodes >= 0)
    context_offsets = run_offsets(nodes[valid_idx])
    node = nodes[valid_idx[context_offsets[:-1]]]
    context = offsets_to_segment_ids(context_offsets)
    begin = pointers.at(node)
    end = pointers.at(node + 1)
    child = level.find(level.at(begin)[context] + word_ids[valid_idx]) - 1
    children = np.full(len(nodes), -1)
    children[valid_idx] = np.where(
        (begin[context] <= child) & (child < end[context]), child, -1
    )
    return np.repeat(children, np.diff(offsets))
