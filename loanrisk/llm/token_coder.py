"""Adaptive coding of token ids: three predictions are mixed and drive a range coder.

A segment holds the ids of many documents in blocks of ``BLOCK_IDS``. For each
id the coder mixes the segment's id frequencies (order 0), the id that last
followed the one before (order 1) and the id that last followed the two before
(order 2). The mixing weights follow how often each prediction was right in the
same situation earlier in the block.

Every block starts from the same state and has its own checksum, so blocks are
decoded alone or together. NumPy codes one id of every block at a time.

Layout, little-endian: ``HEADER``; the deflated ids in use and their
frequencies; for each block the number of its 32-bit words and the CRC-32 of its
ids; the words of all blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 256
#: Magic, frequency bits, ids in a block, ids, distinct ids, bytes of the deflated table.
HEADER = struct.Struct("<4sBIQII")
MAGIC = b"TID1"
WORD = np.uint64(32)
LOW_WORD = np.uint64(2**32 - 1)
#: Weights are out of 256; 8 always stay with order 0.
MIX = 256
TABLE_BITS = 7
#: How surely (0 to 3) a table entry is kept, after it was right and after it was wrong.
SURER = np.array([[0, 0, -1, -1], [1, 1, 1, 0]], np.int32)


class _Blocks:
    """Predictions and mixing weights of many blocks side by side.

    Row 0 of each pair belongs to order 1, row 1 to order 2. A table entry holds
    an id and how surely it is kept. A case is the pair of these two numbers; for
    each, one number packs how often it came and how often each order was right.
    """

    def __init__(self, n: int):
        rows = np.arange(n, dtype=np.int64)
        self.base = np.array([rows, rows + n]) << TABLE_BITS
        self.table = np.zeros(2 * n << TABLE_BITS, np.int32)
        self.first_case = rows * 16
        level = np.arange(16)
        self.cases = np.tile(8 + ((level % 4 > 0) * 3 << 20) + ((level > 3) * 2 << 40), n)
        self.last = np.zeros(n, np.int64)
        self.context = np.zeros((2, n), np.int64)

    def keep(self, n: int) -> None:
        """Go on with the first ``n`` blocks only."""
        self.base, self.context = self.base[:, :n], self.context[:, :n]
        self.first_case, self.last = self.first_case[:n], self.last[:n]

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that both orders predict, and their weights."""
        self.slots = self.base + (self.context * 2654435761 >> 15 & (1 << TABLE_BITS) - 1)
        self.entries = self.table[self.slots]
        self.level = self.entries & 3
        self.case = self.first_case + (self.level[0] * 4 + self.level[1])
        self.past = self.cases[self.case]
        unit = (MIX - 8) / (self.past & 0xFFFFF)
        weights = np.array([(self.past >> 40) * unit, (self.past >> 20 & 0xFFFFF) * unit]).astype(np.int64)
        self.guesses = self.entries >> 2
        return self.guesses, weights

    def learn(self, ids: np.ndarray) -> None:
        """Take the ids that came."""
        hit = self.guesses == ids
        self.cases[self.case] = self.past + 1 + (hit[1].astype(np.int64) << 20) + ((hit[0] > hit[1]).astype(np.int64) << 40)
        self.table[self.slots] = np.where(hit | (self.level > 1), self.entries + SURER[hit.view(np.int8), self.level],
                                          ids << 2 | 1)
        np.add(ids, self.last * 70001 + 1, out=self.context[1])
        self.context[0] = self.last = ids


class _Mixture:
    """Intervals of ids under the mixed prediction."""

    def __init__(self, counts: np.ndarray, bits: int):
        self.counts, self.bits, self.shift = counts, bits, np.uint64(bits + 8)
        self.below = np.cumsum(counts) - counts

    def find(self, value: np.ndarray, guesses: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``value``."""
        mass, rest = weights << self.bits, MIX - weights[0] - weights[1]
        start = rest * self.below[guesses]
        start[0] += mass[1] * (guesses[1] < guesses[0])
        start[1] += mass[0] * (guesses[0] < guesses[1])
        end = start + rest * self.counts[guesses] + mass + mass[::-1] * (guesses[0] == guesses[1])
        past = value >= end
        inside = (value >= start) & ~past
        free = ((value - mass[0] * past[0] - mass[1] * past[1]) / rest).astype(np.int64)
        found = np.where(inside[0], guesses[0], guesses[1]).astype(np.int64)
        left = np.flatnonzero(~(inside[0] | inside[1]))
        found[left] = self.by_place[free[left]]
        return found

    def prepare_find(self) -> None:
        """Set up the table that leads from a place among the frequencies to its id."""
        self.by_place = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)


def _interval(below, counts, ids, guesses, weights, bits):
    """First place and width of each id's interval."""
    mass, rest = weights << bits, MIX - weights[0] - weights[1]
    start = rest * below + mass[0] * (guesses[0] < ids) + mass[1] * (guesses[1] < ids)
    return start, rest * counts + mass[0] * (guesses[0] == ids) + mass[1] * (guesses[1] == ids)


def _frequencies(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Counts scaled to a power of two, each at least 1, and that power."""
    bits = max(16, int(len(counts)).bit_length() + 2)
    scaled = np.maximum(1, counts * ((1 << bits) - len(counts)) // counts.sum())
    scaled[np.argmax(scaled)] += (1 << bits) - scaled.sum()
    return scaled, bits


def _distinct(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in ascending order, the place of each id among them, and their counts."""
    if not len(ids) or ids.max() >= 1 << 20:
        return np.unique(ids, return_inverse=True, return_counts=True)
    # Ids of a vocabulary need no sorting.
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    places = np.zeros(len(counts), np.int64)
    places[used] = np.arange(len(used))
    return used, places[ids], counts[used]


def _narrow(low, span, start, width, shift):
    """The next interval, and which blocks now give out or take in a word."""
    unit = span >> shift
    low += unit * start.astype(np.uint64)
    span = unit * width.astype(np.uint64)
    short = np.flatnonzero(span <= LOW_WORD)
    at, size = low[short], span[short]
    crosses = ((at ^ (at + size - np.uint64(1))) >> WORD) != 0
    size[crosses] = (LOW_WORD + np.uint64(1)) - (at[crosses] & LOW_WORD)
    low[short], span[short] = at << WORD, size << WORD
    return low, span, short, at >> WORD


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Code ids (unsigned 32-bit) as one segment."""
    ids = np.ascontiguousarray(ids, "<u4")
    used, ranks, counts = _distinct(ids)
    table = zlib.compress(used.astype("<u4").tobytes() + counts.astype("<u4").tobytes())
    if not len(ids):
        return HEADER.pack(MAGIC, 0, block_ids, 0, 0, len(table)) + table
    scaled, bits = _frequencies(counts.astype(np.int64))
    mixture, n = _Mixture(scaled, bits), -(-len(ids) // block_ids)
    filled = np.zeros(n * block_ids, np.int64)
    filled[: len(ids)] = ranks
    grid = np.ascontiguousarray(filled.reshape(n, block_ids).T)
    blocks, low, span = _Blocks(n), np.zeros(n, np.uint64), np.full(n, 2**64 - 1, np.uint64)
    words, given = np.zeros((block_ids + 2, n), "<u4"), np.zeros((block_ids + 2, n), bool)
    tail, below, widths = len(ids) - (n - 1) * block_ids, mixture.below[grid], scaled[grid]

    def flush(rows: slice, at: np.ndarray) -> None:
        words[-2:, rows], given[-2:, rows] = (at >> WORD, at & LOW_WORD), True

    for step in range(block_ids if n > 1 else tail):
        if step == tail:
            flush(slice(n - 1, n), low[-1:])
            blocks.keep(n - 1)
            low, span = low[:-1], span[:-1]
        now = grid[step, : len(low)]
        start, width = _interval(below[step, : len(low)], widths[step, : len(low)], now, *blocks.predict(), bits)
        low, span, short, out = _narrow(low, span, start, width, mixture.shift)
        words[step, short], given[step, short] = out, True
        blocks.learn(now)
    flush(slice(len(low)), low)
    sums = [zlib.crc32(ids[i:i + block_ids].tobytes()) for i in range(0, len(ids), block_ids)]
    index = np.array([given.sum(0), sums], "<u4").T.tobytes()
    return HEADER.pack(MAGIC, bits, block_ids, len(ids), len(used), len(table)) + table + index + words.T[given.T].tobytes()


def decode(data: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a segment, or of its blocks from ``first_block`` to before ``last_block``.

    Raises ValueError if a block's checksum or the header doesn't fit.
    """
    magic, bits, block_ids, total, distinct, size = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    at = HEADER.size + size
    table = np.frombuffer(zlib.decompress(data[HEADER.size:at]), "<u4").reshape(2, distinct)
    n = -(-total // block_ids)
    last_block = n if last_block is None else min(last_block, n)
    if first_block >= last_block:
        return np.zeros(0, "<u4")
    index = np.frombuffer(data, "<u4", 2 * n, at).reshape(n, 2)
    ends = np.cumsum(index[:, 0].astype(np.int64))
    words = np.append(np.frombuffer(data, "<u4", int(ends[-1]), at + index.nbytes), np.zeros(2, "<u4")).astype(np.uint64)
    chosen = np.arange(first_block, last_block)
    place = (ends - index[:, 0])[chosen]
    scaled, _ = _frequencies(table[1].astype(np.int64))
    mixture, blocks = _Mixture(scaled, bits), _Blocks(len(chosen))
    mixture.prepare_find()
    low, span = np.zeros(len(chosen), np.uint64), np.full(len(chosen), 2**64 - 1, np.uint64)
    code = words[place] << WORD | words[place + 1]
    place = place + 2
    out = np.zeros((block_ids, len(chosen)), np.int64)
    tail = total - (n - 1) * block_ids if last_block == n else block_ids
    top = np.int64((1 << int(mixture.shift)) - 1)
    for step in range(block_ids if len(chosen) > 1 else tail):
        if step == tail:
            blocks.keep(len(chosen) - 1)
            low, span, code, place = low[:-1], span[:-1], code[:-1], place[:-1]
        guesses, weights = blocks.predict()
        value = np.minimum(((code - low) // (span >> mixture.shift)).astype(np.int64), top)
        now = np.minimum(mixture.find(value, guesses, weights), distinct - 1)
        start, width = _interval(mixture.below[now], scaled[now], now, guesses, weights, bits)
        low, span, short, _ = _narrow(low, span, start, width, mixture.shift)
        code[short] = code[short] << WORD | words[np.minimum(place[short], len(words) - 1)]
        place[short] += 1
        blocks.learn(now)
        out[step, : len(now)] = now
    ids = table[0][out.T.reshape(-1)[: (len(chosen) - 1) * block_ids + tail]]
    for i, block in enumerate(chosen):
        if zlib.crc32(ids[i * block_ids:(i + 1) * block_ids].tobytes()) != index[block, 1]:
            raise ValueError(f"block {block} doesn't match its checksum")
    return ids
