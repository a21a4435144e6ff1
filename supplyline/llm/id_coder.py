"""A range coder for token ids with adaptive mixed predictions.

A frame holds many ids in blocks of equal size.  Every block starts from a
fresh model and a fresh coder and has a checksum of its ids, so damage in one
block leaves the others readable.  Three predictions are mixed for each id:

* order 2: the id that last followed the two ids before it in this block;
* order 1: the id that last followed the id before it;
* order 0: how often each id occurs in the frame, from a table in its header.

How much probability orders 2 and 1 get is learnt while coding, separately for
each pair of their confidences (how often in a row each has been right).

Blocks are independent, so all blocks of a frame advance together: each step
codes one id of every block with whole-array operations.  Everything is
exact arithmetic, so any machine decodes what another one wrote.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDF1"
HEAD = struct.Struct("<4sQIIII")  # magic, ids, block size, blocks, table entries, table bytes
#: Ids per block at most and at least; frames of few ids get smaller blocks.
BLOCK, LEAST_BLOCK, LANES = 8192, 1024, 4096
TOTAL_BITS, SLOT_BITS = 26, 18
#: Probabilities of orders 2 and 1 stay below 31/32 and 7/8, which leaves each slot of order 0 a share.
TOP2, TOP1 = (1 << TOTAL_BITS) // 32 * 31, (1 << 16) // 8 * 7
BITS1, BITS2 = 9, 10
RATE = 5
#: Ids below this are counted in an array, which is faster than sorting them.
MOST_COUNTED = 1 << 20
#: Spreads the numbers of up to 2 ** 18 ids over 50 bits.
SPREAD = 0x9E3779B1
LOW32, ONE32, WORD = np.uint64(0xFFFFFFFF), np.uint64(1 << 32), np.uint64(32)


class BadBlock(ValueError):
    """A block's ids do not match its checksum, or a frame is not one."""


def slots_of(counts: np.ndarray) -> np.ndarray:
    """Share ``2 ** SLOT_BITS`` slots among ids by their counts, one at least; returns the bounds."""
    spare = (1 << SLOT_BITS) - len(counts)
    if spare < 0:
        raise ValueError(f"a frame holds at most {1 << SLOT_BITS} distinct ids")
    return np.arange(len(counts) + 1) + np.concatenate([[0], np.cumsum(counts) * spare // max(1, counts.sum())])


def numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in order, the number of each of ``ids`` among them, and their counts."""
    if not len(ids) or ids.max() >= MOST_COUNTED:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    table = np.flatnonzero(counts)
    return table.astype(np.uint32), (np.cumsum(counts > 0) - 1).take(ids), counts[table]


class Model:
    """The adaptive state of all blocks of a frame; ids are numbered by their place in the table."""

    def __init__(self, lanes: int, symbols: int):
        lane = np.arange(lanes, dtype=np.int64)
        self.base1, self.base2, self.base = lane << BITS1, lane << BITS2, lane << 7
        self.last1 = np.zeros(lanes << BITS1, np.int32)  # id * 8 + confidence
        self.last2 = np.zeros(lanes << BITS2, np.int32)
        self.share2 = np.full(lanes << 7, 1 << (TOTAL_BITS - 2), np.int32)
        self.share1 = np.full(lanes << 7, 1 << 14, np.int32)
        self.before = self.before2 = np.full(lanes, symbols * SPREAD, np.int64)  # spread, as hashes need them

    def predict(self) -> None:
        """Set the guesses of orders 2 and 1 and the widths ``f2``, ``f1`` and ``rest`` of the three parts."""
        self.at1 = self.base1 + (self.before >> 20 & (1 << BITS1) - 1)
        self.at2 = self.base2 + ((self.before >> 20 ^ self.before2 >> 27) & (1 << BITS2) - 1)
        self.entry1, self.entry2 = self.last1.take(self.at1, mode="clip"), self.last2.take(self.at2, mode="clip")
        self.guess1, self.guess2 = self.entry1 >> 3, self.entry2 >> 3
        self.sure1, self.sure2 = self.entry1 & 7, self.entry2 & 7
        self.at = self.base + (self.sure2 << 3) + self.sure1 + ((self.guess1 == self.guess2) << 6)
        self.f2 = self.share2.take(self.at, mode="clip").astype(np.int64)
        self.s1 = self.share1.take(self.at, mode="clip").astype(np.int64)
        left = (1 << TOTAL_BITS) - self.f2
        self.f1 = (left * self.s1) >> 16
        self.rest = left - self.f1

    def update(self, symbol: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        """Learn the id that came; ``hit1`` excludes ``hit2``."""
        self.share2[self.at] = self.f2 + ((hit2 * TOP2 - self.f2) >> RATE) + 1
        self.share1[self.at] = np.where(hit2, self.s1, self.s1 + ((hit1 * TOP1 - self.s1) >> RATE) + 1)
        fresh = symbol << 3
        self.last2[self.at2] = np.where(hit2, self.entry2 + (self.sure2 < 7), fresh)
        self.last1[self.at1] = np.where(symbol == self.guess1, self.entry1 + (self.sure1 < 7), fresh)
        self.before2, self.before = self.before, symbol * SPREAD


def encode_frame(ids: np.ndarray) -> bytes:
    """Code ``ids`` (unsigned 32-bit integers, possibly none) as a frame."""
    ids = np.ascontiguousarray(ids, "<u4")
    n = len(ids)
    table, symbols, counts = numbered(ids)
    size = int(min(BLOCK, max(LEAST_BLOCK, -(-n // LANES))))
    lanes = -(-n // size)
    packed = zlib.compress(np.concatenate([np.diff(table, prepend=np.uint32(0)), counts.astype("<u4")]).astype("<u4").tobytes())
    head = HEAD.pack(MAGIC, n, size, lanes, len(table), len(packed)) + packed
    if not n:
        return head
    bounds = slots_of(counts)
    above = bounds[1:]
    grid = np.full(lanes * size, symbols[-1], np.int64)  # the last block is filled up with its last id
    grid[:n] = symbols
    grid = np.ascontiguousarray(grid.reshape(lanes, size).T)
    model = Model(lanes, len(table))
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    room = size * 7 // 8 + 4
    words, used = np.zeros(lanes * room, "<u4"), np.arange(lanes) * room  # where each block writes next
    shift = np.uint64(TOTAL_BITS)
    for symbol in grid:
        model.predict()
        hit2 = symbol == model.guess2
        hit1 = (symbol == model.guess1) & ~hit2
        a = model.rest * bounds.take(symbol, mode="clip") >> SLOT_BITS
        b = model.rest * above.take(symbol, mode="clip") >> SLOT_BITS
        start = np.where(hit2, 0, np.where(hit1, model.f2, model.f2 + model.f1 + a))
        part = np.where(hit2, model.f2, np.where(hit1, model.f1, b - a))
        unit = width >> shift
        low += unit * start.astype(np.uint64)
        width = unit * part.astype(np.uint64)
        if len(out := np.flatnonzero(width < ONE32)):
            at = low[out]
            words[used[out]] = at >> WORD
            used[out] += 1
            # A range across a word's end is cut there, so that the written word is settled.
            width[out] = np.minimum(width[out], LOW32 - (at & LOW32)) << WORD
            low[out] = at << WORD
            width[out] = np.maximum(width[out], ONE32)
        model.update(symbol, hit2, hit1)
    for _ in range(2):
        words[used] = low >> WORD
        used += 1
        low = low << WORD
    used -= np.arange(lanes) * room
    sums = [zlib.crc32(ids[i * size:(i + 1) * size]) for i in range(lanes)]
    return b"".join([head, np.array([used, sums]).astype("<u4").tobytes(), *(words[i * room:i * room + u].tobytes() for i, u in enumerate(used))])


def decode_frame(data: bytes) -> np.ndarray:
    """The ids of a frame; raises :class:`BadBlock` where a block's checksum fails."""
    if len(data) < HEAD.size or data[:4] != MAGIC:
        raise BadBlock("not a frame of token ids")
    _, n, size, lanes, entries, packed = HEAD.unpack_from(data)
    if not n:
        return np.zeros(0, np.uint32)
    at = HEAD.size + packed
    table, counts = np.frombuffer(zlib.decompress(data[HEAD.size:at]), "<u4").reshape(2, entries)
    table = np.cumsum(table, dtype=np.uint32)
    bounds = slots_of(counts.astype(np.int64))
    above = bounds[1:]
    owner = np.repeat(np.arange(entries), np.diff(bounds))
    used, sums = np.frombuffer(data, "<u4", 2 * lanes, at).reshape(2, lanes).astype(np.int64)
    words = np.frombuffer(data, "<u4", int(used.sum()), at + 8 * lanes).astype(np.uint64)
    words = np.concatenate([words, np.zeros(2, np.uint64)])
    read = np.cumsum(used) - used
    code = words[read] << WORD | words[read + 1]
    read = read + 2
    model = Model(lanes, entries)
    low, width = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    grid = np.empty((size, lanes), np.int64)
    shift, most = np.uint64(TOTAL_BITS), (1 << TOTAL_BITS) - 1
    for step in range(size):
        model.predict()
        unit = width >> shift
        value = np.minimum(((code - low) // unit).astype(np.int64), most)
        hit2 = value < model.f2
        base = model.f2 + model.f1
        hit1 = (value < base) & ~hit2
        # Exact in floating point: both sides fit 53 bits and the quotient has few, so rounding never reaches the next integer.
        slot = ((((np.maximum(value - base, 0) + 1) << SLOT_BITS) - 1) / model.rest).astype(np.int64)
        symbol = np.where(hit2, model.guess2, np.where(hit1, model.guess1, owner.take(slot, mode="clip")))
        a = model.rest * bounds.take(symbol, mode="clip") >> SLOT_BITS
        b = model.rest * above.take(symbol, mode="clip") >> SLOT_BITS
        start = np.where(hit2, 0, np.where(hit1, model.f2, base + a))
        part = np.where(hit2, model.f2, np.where(hit1, model.f1, b - a))
        low += unit * start.astype(np.uint64)
        width = unit * part.astype(np.uint64)
        if len(out := np.flatnonzero(width < ONE32)):
            at_low = low[out]
            width[out] = np.maximum(np.minimum(width[out], LOW32 - (at_low & LOW32)) << WORD, ONE32)
            low[out] = at_low << WORD
            code[out] = code[out] << WORD | words[np.minimum(read[out], len(words) - 1)]
            read[out] += 1
        model.update(symbol, hit2, hit1)
        grid[step] = symbol
    ids = table[np.minimum(grid.T.reshape(-1)[:n], entries - 1)]
    for i, expected in enumerate(sums):
        if zlib.crc32(np.ascontiguousarray(ids[i * size:(i + 1) * size], "<u4")) != expected:
            raise BadBlock(f"block {i} does not match its checksum")
    return ids
