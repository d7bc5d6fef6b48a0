"""Plan Hamming searches using the generalised pigeonhole principle (Qin et al., 2018).

Split 64 bits into m partitions and assign them thresholds that sum to d - m + 1. Two fingerprints
within distance d are then within the threshold on at least one partition. A threshold of -1
disables its partition, so each fingerprint can skip the partitions where its value is a hot key,
at the cost of a larger search radius in others.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np

Bits = Sequence[int]

# Maximum bits per piece (sub-partition), which bounds the size of each piece's histogram.
PIECE_BITS = 16
# Sending one probe costs about as much as verifying this many candidates.
PROBE_COST = 32


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack fingerprints into a matrix with one row per fingerprint and bit i in column i."""
    as_bytes = np.ascontiguousarray(fingerprints, "<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def bit_mask(bits: Bits) -> int:
    """Return an integer mask with only the given bits set."""
    return sum(1 << int(bit) for bit in bits)


def optimal_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints."""

    def estimate_cost(n_partitions: int) -> float:
        width = 64 // n_partitions
        cost_per_probe = PROBE_COST + n_fingerprints / 2**width
        splits = np.array_split(range(distance + 1), n_partitions)
        return (
            sum(_hamming_ball_size(width, len(split) - 1) for split in splits)
            * cost_per_probe
        )

    return min(range(1, min(distance + 1, 64) + 1), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, total: int, n_partitions: int
) -> list[list[int]]:
    """Partition the bits greedily, adding the bit most correlated with a partition's members.

    ``cooccurrence[i, j]`` counts how many of the ``total`` fingerprints have both bits set. Keeping
    correlated bits together confines skew to a few partitions, which thresholds can then avoid.
    """
    joint = cooccurrence / max(total, 1)
    mean = joint.diagonal()
    std = np.sqrt(mean * (1 - mean)) + 1e-9
    correlation = np.abs(joint - np.outer(mean, mean)) / np.outer(std, std)
    unassigned, partitions = list(range(64)), []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        members: list[int] = []
        while len(members) < width:
            affinity = correlation[np.ix_(unassigned, members or unassigned)].sum(
                axis=1
            )
            members.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(members)
    return partitions


def pieces_of(partition: Bits) -> list[np.ndarray]:
    """Split a partition into pieces of at most ``PIECE_BITS`` bits, one per histogram."""
    return np.array_split(partition, ceil(len(partition) / PIECE_BITS))


def project(bits: np.ndarray, piece: Bits) -> np.ndarray:
    """Project each row of a bit matrix onto a piece's bits and return the integer values."""
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's lowest-cost thresholds by dynamic programming over the partitions.

    ``costs[p, t + 1, i]`` is the cost of threshold t on partition p for fingerprint i, for t from
    -1 to the search distance. Returns ``thresholds[p, i]``.
    """
    _, n_levels, n_fingerprints = costs.shape
    min_cost = np.full((n_levels, n_fingerprints), np.inf)
    min_cost[0], choices = 0, []
    for cost in costs:
        options = [
            cost[: budget + 1] + min_cost[budget::-1] for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_fingerprints, n_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.insert(0, choice[remaining, np.arange(n_fingerprints)])
        remaining -= allocations[0]
    return np.array(allocations) - 1


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and their selectivity statistics. Each piece has a table whose ``[d, v]``
    entry is the fraction of fingerprints that differ from v in exactly d bits of that piece.
    """

    distance: int
    total: int
    partitions: list[list[int]]
    shells: list[list[np.ndarray]]

    @classmethod
    def of(
        cls, distance: int, total: int, partitions: list[list[int]], counts: np.ndarray
    ) -> "SearchPlan":
        """Build a plan from ``counts[n, v]``, the count of fingerprints with value v on piece n."""
        histograms = iter(counts / max(total, 1))
        shells = [
            [
                _hamming_shell_table(next(histograms), len(piece), distance)
                for piece in pieces_of(partition)
            ]
            for partition in partitions
        ]
        return cls(distance, total, partitions, shells)

    def probes(self, fingerprints: np.ndarray) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield probes as (partition mask, indices of the probing rows, mask of bits to flip)."""
        bits = bit_matrix(fingerprints)
        costs = np.array(
            [self._costs(bits, *args) for args in zip(self.partitions, self.shells)]
        )
        for partition, thresholds in zip(self.partitions, allocate_thresholds(costs)):
            for radius in range(thresholds.max(initial=-1) + 1):
                rows = np.flatnonzero(thresholds >= radius)
                for flipped in combinations(partition, radius):
                    yield bit_mask(partition), rows, bit_mask(flipped)

    def _costs(
        self, bits: np.ndarray, partition: Bits, shells: list[np.ndarray]
    ) -> np.ndarray:
        """Estimate the candidate plus probe cost of each threshold, assuming independent pieces."""
        radii = range(self.distance + 1)
        pmf = np.zeros((len(radii), len(bits)))
        pmf[0] = 1
        for piece, table in zip(pieces_of(partition), shells):
            piece_pmf = table[:, project(bits, piece)]
            pmf = np.array(
                [(pmf[: d + 1] * piece_pmf[d::-1]).sum(axis=0) for d in radii]
            )
        probe_costs = np.array(
            [[PROBE_COST * _hamming_ball_size(len(partition), d)] for d in radii], float
        )
        return np.vstack(
            [np.zeros(len(bits)), self.total * pmf.cumsum(axis=0) + probe_costs]
        )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, flips) for flips in range(radius + 1))


def _hamming_shell_table(
    frequencies: np.ndarray, width: int, distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((distance + 1, len(values)), np.float32)
    table[0] = frequencies[: len(values)]
    for bit in range(width):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table
