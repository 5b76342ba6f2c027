"""Context-mixing range coder for blocks of token ids.

Every id is predicted by the id that last followed the same two ids, by the one
that last followed the same single id, and by the ids' running frequencies. How
much of the coding range each prediction gets is learned from how often it was
right at the same level of confidence. A block is cut into lanes that advance one
id at a time side by side and share one model, so each step is a few numpy calls
over thousands of ids; the decoder repeats the same steps. A block carries all it
needs and a checksum, and starts from an untrained model.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Ids in a lane: longer lanes need fewer start-up words, shorter ones larger steps.
STEPS = 256
# Shares of the range are multiples of 1 / 2**12; a lane's range never falls under 2**32 between ids.
SHARE_BITS = np.uint64(12)
WORD, LOW_WORD, PAIR_SLOTS = np.uint64(32), np.uint64(0xFFFFFFFF), 1 << 18
BY_PAIR, BY_LAST, BY_FREQUENCY = range(3)
HEADER = struct.Struct("<IIII")


class Model:
    """What has been learned from the ids coded so far.

    The two prediction tables hold an id and, in the lowest two bits, how far it is
    trusted. Frequencies are scaled to a power of two, so that ``id_at`` lists the id
    of every slot.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self.slot_bits = np.uint64(min(20, vocabulary.bit_length() + 2))
        self.counts, self.seen = np.ones(vocabulary, np.int64), []
        self.after_last, self.after_pair = np.zeros(vocabulary, np.int32), np.zeros(PAIR_SLOTS, np.int32)
        self.outcomes = np.tile(np.array([1, 1, 6], np.int64), (16, 1))
        self.last, self.before = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.steps = self.due = 0
        self.weigh()

    def weigh(self) -> None:
        """Turn the counts into ranges whenever a quarter more has been seen."""
        if self.steps == self.due:
            if self.seen:
                self.counts += 32 * np.bincount(np.concatenate(self.seen), minlength=len(self.counts))
                self.seen = []
            size, below = len(self.counts), np.concatenate([[0], np.cumsum(self.counts)])
            spare = (1 << int(self.slot_bits)) - size  # every id has one slot, and its part of the others
            below = (below * (spare / below[-1])).astype(np.int64) + np.arange(size + 1)
            below[-1] = spare + size
            width = np.diff(below)
            self.id_at = np.repeat(np.arange(size, dtype=np.int32), width)
            self.below, self.width = below.astype(np.uint64), width.astype(np.uint64)
            shares = self.outcomes * ((1 << int(SHARE_BITS)) - 3) // self.outcomes.sum(1, keepdims=True) + 1
            edges = np.zeros((16, 4), np.uint64)
            edges[:, 1:3], edges[:, 3] = shares[:, :2].cumsum(1), 1 << int(SHARE_BITS)
            self.edges, self.shares = edges[:, :3].ravel(), np.diff(edges).ravel()
            self.due += 1 + self.steps // 4
        self.steps += 1

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per lane the ids expected after its last two ids and after its last id, and its row of shares."""
        self.pair = (self.before * np.int32(40503) ^ self.last) & np.int32(PAIR_SLOTS - 1)
        self.by_pair, self.by_last = self.after_pair.take(self.pair), self.after_last.take(self.last)
        self.row = ((self.by_pair & 3) << 2 | self.by_last & 3) * 3
        return self.by_pair >> 2, self.by_last >> 2, self.row

    def learn(self, ids: np.ndarray, share: np.ndarray, rest: np.ndarray) -> None:
        """Note the coded ``ids``, the share each was coded in, and those coded by frequency."""
        for table, place, was in ((self.after_pair, self.pair, self.by_pair), (self.after_last, self.last, self.by_last)):
            table[place] = np.where(was >> 2 == ids, was + (was & 3 < 3), ids << 2)
        self.outcomes += np.bincount(share, minlength=48).reshape(16, 3)
        self.seen.append(rest)
        self.before, self.last = self.last, ids
        self.weigh()


class Ranges:
    """The coding interval of every lane."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, np.uint64), np.full(lanes, np.iinfo(np.uint64).max)

    def narrow(self, model: Model, share: np.ndarray) -> None:
        """Go on in each lane's ``share`` of its range."""
        unit = self.width >> SHARE_BITS
        self.low += model.edges.take(share) * unit
        self.width = model.shares.take(share) * unit

    def narrow_to_ids(self, model: Model, at: np.ndarray, ids: np.ndarray, unit: np.ndarray) -> None:
        """Go on in the slots of ``ids`` in the lanes ``at``."""
        self.low[at] += model.below.take(ids) * unit
        self.width[at] = model.width.take(ids) * unit

    def settle(self) -> tuple[np.ndarray, np.ndarray]:
        """Move narrow ranges on by one word; returns their lanes and the words.

        A range that spans two leading words is first cut where the second begins.
        """
        at = np.flatnonzero(self.width <= LOW_WORD)
        low = self.low[at]
        self.width[at] = np.minimum(self.width[at], LOW_WORD - (low & LOW_WORD) + np.uint64(1)) << WORD
        self.low[at] = low << WORD
        return at, low >> WORD


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ``ids`` (each under 2**19) into one block that ``decode_block`` reads alone."""
    steps = max(1, min(STEPS, len(ids)))
    lanes = -(-len(ids) // steps)
    vocabulary = int(ids.max()) + 1 if len(ids) else 1
    if vocabulary > 1 << 19:
        raise ValueError("ids of 2**19 and more cannot be coded")
    grid = np.zeros(lanes * steps, np.int32)
    grid[:len(ids)] = ids
    model, ranges = Model(vocabulary, lanes), Ranges(lanes)
    words, used = np.zeros((lanes, steps + 1), "<u4"), np.zeros(lanes, np.int64)
    for now in np.ascontiguousarray(grid.reshape(lanes, steps).T) if lanes else ():
        by_pair, by_last, row = model.predict()
        missed = now != by_pair
        share = row + missed + (missed & (now != by_last))
        rest = np.flatnonzero(share - row == BY_FREQUENCY)
        ranges.narrow(model, share)
        ranges.narrow_to_ids(model, rest, now[rest], ranges.width[rest] >> model.slot_bits)
        at, word = ranges.settle()
        words[at, used[at]] = word
        used[at] += 1
        model.learn(now, share, now[rest])
    words[np.arange(lanes), used] = (ranges.low + LOW_WORD) >> WORD  # the first word boundary in the last range
    used += 1
    filled = words[np.arange(words.shape[1]) < used[:, None]]
    body = HEADER.pack(len(ids), steps, vocabulary, lanes) + used.astype("<u4").tobytes() + filled.tobytes()
    return struct.pack("<I", zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of one block; raises ``ValueError`` if its checksum does not match."""
    body = memoryview(block)[4:]
    if len(block) < 4 + HEADER.size or struct.unpack_from("<I", block)[0] != zlib.crc32(body):
        raise ValueError("a token block is damaged: its checksum does not match")
    n, steps, vocabulary, lanes = HEADER.unpack_from(body)
    used = np.frombuffer(body, "<u4", lanes, HEADER.size).astype(np.int64)
    words = np.zeros((lanes, int(used.max(initial=0)) + 2), np.uint64)  # zeros follow a lane's last word
    words[np.arange(words.shape[1]) < used[:, None]] = np.frombuffer(body, "<u4", -1, HEADER.size + 4 * lanes)
    model, ranges, read = Model(vocabulary, lanes), Ranges(lanes), np.full(lanes, 2)
    code = words[:, 0] << WORD | words[:, 1]
    grid = np.zeros((steps, lanes), "<u4")
    for step in range(steps if lanes else 0):
        by_pair, by_last, row = model.predict()
        place, unit = code - ranges.low, ranges.width >> SHARE_BITS
        missed = place >= model.edges.take(row + BY_LAST) * unit
        share = row + missed + (place >= model.edges.take(row + BY_FREQUENCY) * unit)
        rest = np.flatnonzero(share - row == BY_FREQUENCY)
        ranges.narrow(model, share)
        now, unit = np.where(missed, by_last, by_pair), ranges.width[rest] >> model.slot_bits
        found = now[rest] = model.id_at.take((code[rest] - ranges.low[rest]) // unit)
        ranges.narrow_to_ids(model, rest, found, unit)
        at, _ = ranges.settle()
        code[at] = code[at] << WORD | words[at, read[at]]
        read[at] += 1
        grid[step] = now
        model.learn(now, share, found)
    return grid.T.ravel()[:n]
