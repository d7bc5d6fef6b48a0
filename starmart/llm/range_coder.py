"""An adaptive context-mixing range coder for token ids.

Ids are encoded in blocks. Each block starts from a fresh model and has a checksum, so it can be
decoded and verified independently. Coding within a block is inherently sequential, so the coder is
vectorised across blocks, with one numpy lane per block.

Four predictors are mixed linearly, with weights learned online for each block:

- order 2 and order 1: the id that last followed the previous two ids, or the previous one;
- order 0: the frequencies of the block's ids so far, recomputed whenever the history doubles;
- a uniform distribution, for ids not yet seen in the block.
"""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from starmart.errors import JobError

BLOCK_IDS = 4096
# A block's weights sum to less than 2**14, so every id gets a non-empty slice of a 32-bit range.
MAX_ALPHABET_SIZE = 1 << 18

_ID_BITS, _SHARE_BITS, _SLOT_BITS = 18, 12, 9
_FIRST_COUNT = 32
# Frequencies are counted for this many lanes at a time, so the arrays stay in the CPU cache.
_LANES_PER_TILE = 32
_ORDER_2, _ORDER_1, _ORDER_0, _UNIFORM = range(4)
_COUNT_INCREMENTS = np.array([1 << 16 * component for component in range(4)], np.uint64)
_FULL_RANGE = np.iinfo(np.uint64).max


class CorruptBlockError(JobError):
    """Raised when an encoded block is truncated or fails checksum validation."""


class Block(NamedTuple):
    """Up to ``BLOCK_IDS`` encoded ids, with the CRC-32 of the raw ids as little-endian uint32."""

    length: int
    checksum: int
    payload: bytes


def encode(ids: np.ndarray, alphabet_size: int) -> list[Block]:
    """Encode ids below ``alphabet_size`` into blocks. Uses about 20 bytes of memory per id."""
    if (
        not 0 < alphabet_size <= MAX_ALPHABET_SIZE
        or ids.max(initial=0) >= alphabet_size
    ):
        raise ValueError(
            f"ids must be below an alphabet size of at most {MAX_ALPHABET_SIZE}"
        )
    if not len(ids):
        return []
    lengths = np.diff([*range(0, len(ids), BLOCK_IDS), len(ids)])
    grid = np.zeros((len(lengths), lengths[0]), "<u4")
    grid.ravel()[: len(ids)] = ids
    model = _MixtureModel(len(grid))
    encoder = _Encoder(*grid.shape)
    for begin, end in _epochs(grid.shape[1]):
        sizes = _component_sizes(begin, alphabet_size)
        epoch_runs = _find_runs(grid[:, :begin], grid[:, begin:end], alphabet_size)
        for symbols, runs in zip(
            _tiled_transpose(grid[:, begin:end]), _tiled_transpose(epoch_runs)
        ):
            order2_ids, order1_ids, total_weight = model.predict()
            fallback_depth = (order1_ids != symbols) * ((runs == 0) + np.uint8(1))
            component = ((order2_ids != symbols) * (fallback_depth + 1)).astype(np.intp)
            start, count = _interval(component, symbols, runs)
            encoder.narrow(encoder.range // total_weight, *model.enter(component))
            encoder.narrow(encoder.range // sizes.take(component), start, count)
            encoder.shift()
            model.update(symbols, count, begin)
    return [
        Block(int(length), zlib.crc32(row[:length]), payload)
        for row, length, payload in zip(grid, lengths, encoder.payloads())
    ]


def decode(blocks: Sequence[Block], alphabet_size: int) -> np.ndarray:
    """Decode any blocks to ids, in the order given. Raises CorruptBlockError if one is corrupt."""
    if not blocks:
        return np.zeros(0, "<u4")
    n_steps = max(block.length for block in blocks)
    grid = np.zeros((len(blocks), n_steps), "<u4")
    model = _MixtureModel(len(blocks))
    decoder = _Decoder([block.payload for block in blocks])
    for begin, end in _epochs(n_steps):
        sizes = _component_sizes(begin, alphabet_size)
        decode_table = _ids_by_unit(grid[:, : max(begin, 1)])
        row_offsets = np.arange(len(blocks)) * decode_table.shape[1]
        decoded = np.empty((end - begin, len(blocks)), np.uint32)
        for symbols in decoded:
            order2_ids, order1_ids, total_weight = model.predict()
            unit = decoder.range // total_weight
            component = model.part_at((decoder.offset // unit).astype(np.uint32))
            decoder.narrow(unit, *model.enter(component))
            unit = decoder.range // sizes.take(component)
            value = (decoder.offset // unit).astype(np.uint32)
            slots = row_offsets + value * (component == _ORDER_0)
            entries = decode_table.take(slots, mode="clip").view("<u4")
            symbols[:] = model.pick(order2_ids, order1_ids, entries[::2], value)
            start, count = _interval(component, symbols, entries[1::2])
            decoder.narrow(unit, start, count)
            decoder.shift()
            model.update(symbols, count, begin)
        grid[:, begin:end] = _tiled_transpose(decoded)
    for block_idx, (row, block) in enumerate(zip(grid, blocks)):
        if zlib.crc32(row[: block.length]) != block.checksum:
            raise CorruptBlockError(f"block {block_idx} does not match its checksum")
    return np.concatenate([row[: block.length] for row, block in zip(grid, blocks)])


class _MixtureModel:
    """An adaptive mixture model with independent state per lane.

    The range is divided into four components: the order-2 id, the order-1 id, the ids counted by
    order 0, and the full alphabet. A predicted id's weight is the sum of the mass each predictor
    assigns to it. There are eight weight sets, selected by whether the two predictions agree and by
    the component that coded the previous id.
    """

    def __init__(self, n_lanes: int):
        self._lanes = np.arange(n_lanes)
        # Each entry packs an id (low bits) and its order-0 probability when stored (high bits).
        self._successors = np.zeros(2 * n_lanes << _SLOT_BITS, np.uint32)
        self._tables = np.arange(2 * n_lanes, dtype=np.uint32).reshape(2, n_lanes)
        self._contexts = np.zeros((2, n_lanes), np.uint32)
        # Each weight set packs four 16-bit weights into one integer.
        self._weights = np.full(8 * n_lanes, _COUNT_INCREMENTS.sum(), "<u8")
        self._recent = self._lanes
        self._edges = np.zeros((5, n_lanes), np.uint32)
        self._choices = np.zeros((4, n_lanes), np.uint32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the next id's component bounds. Return (order-2 id, order-1 id, total weight)."""
        buckets = self._contexts >> 32 - _SLOT_BITS
        self._slots = (buckets * self._tables.size + self._tables).astype(np.intp)
        entries = self._successors.take(self._slots)
        order2_ids, order1_ids = entries & MAX_ALPHABET_SIZE - 1
        self._shares = entries >> _ID_BITS
        agree = order2_ids == order1_ids
        edges = self._edges
        self._set = self._recent + 4 * len(agree) * agree
        self._used = self._weights.take(self._set)
        weights = self._used.view("<u2").reshape(-1, 4).T.astype(np.uint32, order="C")
        order0_mass = self._shares * weights[_ORDER_0] >> _SHARE_BITS
        np.add(
            weights[_ORDER_2] + order0_mass[0], weights[_ORDER_1] * agree, out=edges[1]
        )
        np.add(edges[1], (weights[_ORDER_1] + order0_mass[1]) * ~agree, out=edges[2])
        np.add(edges[2], weights[_ORDER_0], out=edges[3])
        np.add(edges[3], weights[_UNIFORM], out=edges[4])
        return order2_ids, order1_ids, edges[4]

    def part_at(self, cumulative_weight: np.ndarray) -> np.ndarray:
        """Return the component containing a cumulative weight, which must be below the total."""
        crossed = (self._edges[1:4] <= cumulative_weight).view(np.uint8)
        return (crossed[0] + crossed[1] + crossed[2]).astype(np.intp)

    def enter(self, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select and count a component for each lane. Return its interval start and width."""
        self._recent = component * len(component) + self._lanes
        self._weights[self._set] = self._used + _COUNT_INCREMENTS.take(component)
        start = self._edges.take(self._recent)
        return start, self._edges[1:].take(self._recent) - start

    def pick(self, *choices: np.ndarray | int) -> np.ndarray:
        """Given one value per component, return the value for each lane's selected component."""
        for component, choice in enumerate(choices):
            self._choices[component] = choice
        return self._choices.take(self._recent)

    def update(self, symbols: np.ndarray, count: np.ndarray, n_seen: int) -> None:
        """Update the model with the coded ids. Order-0 ids have frequency ``count / n_seen``."""
        order0_prob = self.pick(
            *self._shares, count * ((1 << _SHARE_BITS) // max(n_seen, 1)), 0
        )
        entries = symbols | order0_prob << _ID_BITS
        self._successors[self._slots[0]] = self._successors[self._slots[1]] = entries
        np.multiply(self._contexts[1] + symbols, 0x85EBCA6B, out=self._contexts[0])
        np.multiply(symbols, 0x9E3779B1, out=self._contexts[1])


class _Encoder:
    """A per-lane 64-bit range encoder that emits 32 bits at a time."""

    def __init__(self, n_lanes: int, n_steps: int):
        self.range = np.full(n_lanes, _FULL_RANGE)
        self._low = self._before = np.zeros(n_lanes, np.uint64)
        self._digits = np.empty((n_steps, n_lanes), np.uint32)
        self._emitted, self._carried = np.empty((2, n_steps, n_lanes), bool)
        self._step = 0

    def narrow(self, unit: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        self._low = self._low + unit * start
        self.range = unit * count

    def shift(self) -> None:
        self._carried[self._step] = self._low < self._before
        self._digits[self._step] = self._low >> 32
        self._emitted[self._step] = needs_renorm = self.range < 1 << 32
        shift_bits = needs_renorm.astype(np.uint64) << 5
        self._low = self._before = self._low << shift_bits
        self.range <<= shift_bits
        self._step += 1

    def payloads(self) -> Iterator[bytes]:
        """Yield each lane's encoded bytes, propagating carries into previously emitted digits."""
        lanes = map(_tiled_transpose, (self._digits, self._emitted, self._carried))
        for low, digits, emitted, carried in zip(self._low.tolist(), *lanes):
            emit_steps = np.flatnonzero(emitted)
            carry_positions = np.searchsorted(emit_steps, np.flatnonzero(carried))
            carries = np.bincount(carry_positions, minlength=len(emit_steps) + 1)[1:]
            terms = (digits[emit_steps], carries)
            code = sum(
                int.from_bytes(term.astype(">u4").tobytes(), "big") for term in terms
            )
            yield code.to_bytes(4 * len(emit_steps), "big") + low.to_bytes(8, "big")


class _Decoder:
    """The inverse of ``_Encoder``. ``offset`` is the code value's position within the range."""

    def __init__(self, payloads: Sequence[bytes]):
        sizes = np.array([len(payload) for payload in payloads])
        if (sizes % 4).any() or sizes.min() < 8:
            raise CorruptBlockError("a block has been cut short")
        self._digits = np.frombuffer(b"".join(payloads), ">u4").astype(np.uint32)
        starts = (np.cumsum(sizes) - sizes) // 4
        self.range = np.full(len(sizes), _FULL_RANGE)
        self.offset = (
            self._digits[starts].astype(np.uint64) << 32 | self._digits[starts + 1]
        )
        self._next = starts + 2

    def narrow(self, unit: np.ndarray, start: np.ndarray, count: np.ndarray) -> None:
        self.offset -= unit * start
        self.range = unit * count

    def shift(self) -> None:
        renorm_lanes = (self.range < 1 << 32).nonzero()[0]
        positions = self._next.take(renorm_lanes)
        self.offset[renorm_lanes] = self.offset.take(
            renorm_lanes
        ) << 32 | self._digits.take(positions, mode="clip")
        self.range[renorm_lanes] = self.range.take(renorm_lanes) << 32
        self._next[renorm_lanes] = positions + 1


def _epochs(n_steps: int) -> Iterator[tuple[int, int]]:
    """Yield the (begin, end) ranges of a block over which the order-0 counts are fixed."""
    begin, end = 0, _FIRST_COUNT
    while begin < n_steps:
        yield begin, min(end, n_steps)
        begin, end = end, 2 * end


def _component_sizes(n_seen: int, alphabet_size: int) -> np.ndarray:
    """Return the number of equal-width units in each of the four components."""
    return np.array([1, 1, max(n_seen, 1), alphabet_size], np.uint64)


def _interval(
    component: np.ndarray, symbols: np.ndarray, runs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and width, in units, of each id's interval within its component."""
    is_order0 = component == _ORDER_0
    runs = runs * is_order0
    return (runs >> 16) + symbols * (component == _UNIFORM), (
        runs & 0xFFFF
    ) + ~is_order0


def _count_runs(history: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's first lane index, the distinct ids of each of its lanes, and their runs.

    A run is packed as ``start << 16 | length``: the id's cumulative frequency and its frequency.
    """
    positions = np.tile(
        np.arange(history.shape[1], dtype=np.uint32) << 16, _LANES_PER_TILE
    )
    for lane in range(0, len(history), _LANES_PER_TILE):
        sorted_ids = np.sort(history[lane : lane + _LANES_PER_TILE], axis=1)
        is_run_start = np.ones(sorted_ids.size + 1, bool)
        np.not_equal(
            sorted_ids.ravel()[1:], sorted_ids.ravel()[:-1], out=is_run_start[1:-1]
        )
        is_run_start[:: sorted_ids.shape[1]] = True
        offsets = np.flatnonzero(is_run_start)
        starts = offsets[:-1]
        yield lane, sorted_ids.take(starts), positions.take(starts) | (
            offsets[1:] - starts
        ).astype(np.uint32)


def _ids_by_unit(history: np.ndarray) -> np.ndarray:
    """Return each lane's sorted ids, packed as ``run << 32 | id`` so one lookup fetches both."""
    table = np.empty(history.shape, "<u8")
    for lane, ids, runs in _count_runs(history):
        packed = runs.astype(np.uint64) << 32 | ids
        table[lane : lane + _LANES_PER_TILE].ravel()[:] = np.repeat(
            packed, runs & 0xFFFF
        )
    return table


def _find_runs(
    history: np.ndarray, symbols: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Look up each symbol's run in its lane's history, returning zero for unseen symbols."""
    result = np.zeros(symbols.shape, np.uint32)
    runs_by_id = np.zeros(alphabet_size, np.uint32)
    if not history.size:
        return result
    for first_lane, ids, runs in _count_runs(history):
        ids, offsets = ids.astype(np.intp), [
            *np.flatnonzero(runs < 1 << 16).tolist(),
            len(ids),
        ]
        for lane, (start, end) in enumerate(zip(offsets, offsets[1:]), first_lane):
            runs_by_id[ids[start:end]] = runs[start:end]
            runs_by_id.take(symbols[lane], out=result[lane], mode="clip")
            runs_by_id[ids[start:end]] = 0
    return result


def _tiled_transpose(grid: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in tiles that fit in the CPU cache."""
    transposed = np.empty(grid.shape[::-1], grid.dtype)
    for row in range(0, len(grid), 16):
        transposed[:, row : row + 16] = grid[row : row + 16].T
    return transposed
