"""Lossless coding of token ids: context mixing feeding an arithmetic coder.

A block of ids is cut into equal lanes that are coded in step, so that each operation works on
all lanes at once.  All lanes share one adaptive model, which starts empty in every block:

* order 2 predicts the id that last followed the two ids before it,
* order 1 predicts the id that last followed the id before it,
* order 0 gives every id a share by how often it has occurred in the block.

The three are mixed into one distribution per position.  The weights of orders 2 and 1 are the hit
rates observed so far among contexts that have been right equally often in a row.  A range coder
with 64-bit state turns ids into 16-bit units.  Encoder and decoder take the same integer steps.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<4sIIII")  # mark, ids, vocabulary size, lanes, crc32 of the ids
MARK = b"TIDS"
MAX_LANES = 4096
STEPS_PER_LANE = 256
PAIRS = 1 << 18  # places for order-2 contexts
RUNS = 16  # classes of contexts by how often in a row they were right
WHOLE = 28  # bits of a full distribution
COMMON = 20  # bits of the order-0 distribution
U = np.uint64
TOP, LEAST, UNIT, TOP_SHIFT = U(1 << 48), U(1 << 32), U(16), U(48)


class Model:
    """What the coder has learned in one block, for all lanes."""

    def __init__(self, vocabulary: int, lanes: int):
        self.size, self.step = vocabulary, 0
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(PAIRS, np.int32)
        self.runs = [np.zeros(vocabulary, np.int8), np.zeros(PAIRS, np.int8)]
        self.hits = [np.ones(RUNS, np.int64), np.ones(RUNS, np.int64)]
        self.seen = [np.full(RUNS, 4, np.int64), np.full(RUNS, 4, np.int64)]
        self.counts, self.recent = np.zeros(vocabulary, np.int64), []
        self.last = np.zeros(lanes, np.int64)
        self.context = np.zeros(lanes, np.int64)
        self.relearn()

    def relearn(self) -> None:
        """Order 0 from the counts so far; every id keeps a share of at least one."""
        if self.recent:
            self.counts += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
        spare = (1 << COMMON) - self.size
        shares = 1 + self.counts * spare // max(1, int(self.counts.sum()))
        self.ends = np.zeros(self.size + 1, np.int64)
        np.cumsum(shares, out=self.ends[1:])
        self.owner = None

    def predict(self) -> None:
        """The predicted ids and the widths of their shares, for the next position of all lanes."""
        one, two = self.last, self.context
        self.guess_one, self.guess_two = self.after_one[one], self.after_two[two]
        self.run_one, self.run_two = self.runs[0][one], self.runs[1][two]
        rate_one, rate_two = ((h << WHOLE) // s for h, s in zip(self.hits, self.seen, strict=True))
        whole = 1 << WHOLE
        wide_two = np.clip(rate_two, 1 << 10, whole - (whole >> 6))
        part = np.clip(rate_one >> (WHOLE - 12), 1, 1 << 11)
        # All pairs of classes at once; the lanes then look theirs up.
        both = ((whole - wide_two)[:, None] * part) >> 12
        self.wide_two = wide_two[self.run_two]
        self.wide_one = both[self.run_two, self.run_one] * (self.guess_one != self.guess_two)
        self.rest = whole - self.wide_two - self.wide_one

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the shares of given ids start, and their widths."""
        low = (self.ends[ids] * self.rest) >> COMMON
        start = self.wide_two + self.wide_one + low
        width = ((self.ends[ids + 1] * self.rest) >> COMMON) - low
        one = (ids == self.guess_one) & (self.wide_one > 0)
        start, width = np.where(one, self.wide_two, start), np.where(one, self.wide_one, width)
        two = ids == self.guess_two
        return np.where(two, 0, start), np.where(two, self.wide_two, width)

    def find(self, at: np.ndarray) -> np.ndarray:
        """The ids whose shares hold given places."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(self.size + 1, dtype=np.int32), np.diff(self.ends, append=1 << COMMON))
        below = np.maximum(at - self.wide_two - self.wide_one, 0)
        # Exact in floating point: the quotient has 20 bits and the divisor 28.
        ids = self.owner[((((below + 1) << COMMON) - 1) / self.rest).astype(np.int64)]
        ids = np.where(at < self.wide_two + self.wide_one, self.guess_one, ids)
        return np.where(at < self.wide_two, self.guess_two, ids).astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids that followed; where lanes share a context, the last lane's id stays."""
        for order, (context, guess, run) in enumerate(((self.last, self.guess_one, self.run_one),
                                                       (self.context, self.guess_two, self.run_two))):
            right = guess == ids
            if self.step % 4 == 0 or self.step < 16:  # a quarter of the steps tells the rates well enough
                self.seen[order] += np.bincount(run, minlength=RUNS)
                self.hits[order] += np.bincount(run[right], minlength=RUNS)
            self.runs[order][context] = np.where(right, np.minimum(run + 1, RUNS - 1), 0)
        self.after_one[self.last] = ids
        self.after_two[self.context] = ids
        self.context = (self.last * 40503 + ids * 30103) & (PAIRS - 1)
        self.last = ids
        self.recent.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 64 == 0:
            self.relearn()


def _settled(low: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose top unit can go out, and of these the ones whose range must first be cut short."""
    same = (low ^ (low + wide)) < TOP
    short = ~same & (wide < LEAST)
    return np.nonzero(same | short)[0], short


def encode_block(ids: np.ndarray) -> bytes:
    """A self-contained coded block."""
    ids = np.asarray(ids, np.int64)
    size = int(ids.max()) + 1 if len(ids) else 0
    lanes = max(1, min(MAX_LANES, len(ids) // STEPS_PER_LANE))
    head = HEADER.pack(MARK, len(ids), size, lanes, zlib.crc32(ids.astype("<u4").tobytes()))
    if not len(ids):
        return head
    steps = -(-len(ids) // lanes)
    table = np.zeros(steps * lanes, np.int64)
    table[:len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(size, lanes)
    low, wide = np.zeros(lanes, U), np.full(lanes, ~U(0))
    out, used = np.empty((lanes, 3 * steps + 8), "<u2"), np.zeros(lanes, np.int64)
    for row in table:
        model.predict()
        start, width = model.share(row)
        wide >>= U(WHOLE)
        low += wide * start.astype(U)
        wide *= width.astype(U)
        lane, short = _settled(low, wide)
        while len(lane):
            cut = lane[short[lane]]
            wide[cut] = (~low[cut] + U(1)) & (LEAST - U(1))
            out[lane, used[lane]] = low[lane] >> TOP_SHIFT
            used[lane] += 1
            low[lane] <<= UNIT
            wide[lane] <<= UNIT
            again, part = _settled(low[lane], wide[lane])
            short[lane] = part
            lane = lane[again]
        model.learn(row)
    for unit in range(4):
        out[np.arange(lanes), used + unit] = (low >> U(48 - 16 * unit)) & U(0xFFFF)
    used += 4
    body = out[np.arange(out.shape[1]) < used[:, None]]
    return head + used.astype("<u4").tobytes() + body.tobytes()


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a coded block; raises ValueError if it is damaged."""
    mark, count, size, lanes, crc = HEADER.unpack_from(block)
    if mark != MARK:
        raise ValueError("not a block of token ids")
    if not count:
        return np.zeros(0, "<u4")
    steps = -(-count // lanes)
    used = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    body = np.concatenate([np.frombuffer(block, "<u2", offset=HEADER.size + 4 * lanes).astype(U), np.zeros(4, U)])
    at = np.cumsum(used) - used
    code = np.zeros(lanes, U)
    for _ in range(4):
        code = (code << UNIT) | body[at]
        at += 1
    model = Model(size, lanes)
    low, wide = np.zeros(lanes, U), np.full(lanes, ~U(0))
    table = np.empty((steps, lanes), np.int64)
    for row in table:
        model.predict()
        wide >>= U(WHOLE)
        place = np.minimum((code - low) // wide, U((1 << WHOLE) - 1)).astype(np.int64)
        row[:] = np.minimum(model.find(place), size - 1)
        start, width = model.share(row)
        low += wide * start.astype(U)
        wide *= width.astype(U)
        lane, short = _settled(low, wide)
        while len(lane):
            cut = lane[short[lane]]
            wide[cut] = (~low[cut] + U(1)) & (LEAST - U(1))
            code[lane] = (code[lane] << UNIT) | body[np.minimum(at[lane], len(body) - 1)]
            at[lane] += 1
            low[lane] <<= UNIT
            wide[lane] <<= UNIT
            again, part = _settled(low[lane], wide[lane])
            short[lane] = part
            lane = lane[again]
        model.learn(row.copy())
    ids = table.T.reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != crc:
        raise ValueError("the checksum of a block of token ids does not match")
    return ids
