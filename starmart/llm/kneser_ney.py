"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import mix64

# The lowest order backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16


class _NgramTable(NamedTuple):
    """Discounted n-gram probabilities and context backoff weights for a single order."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram model for one language, with one table per order starting at unigrams."""

    levels: list[_NgramTable]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "CharacterModel":
        """Fit a model on highest-order n-grams, given as rows of code points, and their counts.

        Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
        Each order's discount is estimated from the number of n-grams with counts of one and two.
        """
        rows, tables = np.arange(len(ngrams)), []
        for ngram_hashes, context_hashes in reversed(suffix_hashes(ngrams)):
            keys, first_indices, ngram_ids = np.unique(ngram_hashes[rows], True, True)
            rows = rows[first_indices]
            counts = np.bincount(ngram_ids, counts)
            n1 = np.count_nonzero(counts == 1)
            n2 = np.count_nonzero(counts == 2)
            discount = np.clip((n1 + 1) / (n1 + 2 * n2 + 2), 0.25, 0.95)
            contexts, context_ids = np.unique(context_hashes[rows], return_inverse=True)
            context_totals = np.bincount(context_ids, counts)
            discounted_probs = (counts - discount) / context_totals[context_ids]
            backoffs = discount * np.bincount(context_ids) / context_totals
            tables.insert(0, _NgramTable(keys, discounted_probs, contexts, backoffs))
            counts = np.ones(len(rows))
        return cls(tables)

    def probabilities(self, hashes: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return the probability of each n-gram's last character, given its ``suffix_hashes``."""
        probs = 1 / ALPHABET_SIZE
        for table, (ngram_hashes, context_hashes) in zip(self.levels, hashes):
            backoff = _lookup(table.contexts, table.backoffs, context_hashes, 1.0)
            probs = (
                _lookup(table.grams, table.shares, ngram_hashes, 0.0) + backoff * probs
            )
        return probs


def suffix_hashes(ngrams: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hashes of the length-n suffixes and their contexts, for each order n from 1."""
    last_chars, *preceding_chars = ngrams.T[::-1].astype(np.uint64)
    contexts = [np.zeros(len(ngrams), np.uint64)]
    for chars in preceding_chars:
        contexts.append(mix64(contexts[-1] + chars))
    return [(mix64(context + last_chars), context) for context in contexts]


def _lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)
