"""A context-mixing arithmetic coder for token ids.

Ids are coded in blocks that are reset and checksummed on their own.  In a
block, ``LANES`` coders run side by side over equal stretches of the ids and
share one model, so every step is a handful of array operations.  The model
mixes three predictions: the id that last followed the same two ids (order 2),
the id that last followed the same id (order 1), and the ids' frequencies so
far (order 0).  How often the first two were right before, at the same
confidence, sets their weights.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 2048
#: Bits of the probability scale.
SCALE = 24
#: Steps between two updates of the frequencies.
REFRESH = 8
#: Weight of one seen id against the initial weight 1 of every id.
SEEN = 2
#: The frequencies are halved before their sum passes this; the share left to
#: them is never less, so each id has a code.
MOST = 1 << 22
PAIRS_LOG2 = 18
LEVELS = 8

_WORD, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
_HEAD = struct.Struct("<4sIIIII")
_MAGIC = b"IDC1"


class _Model:
    """The shared predictions; encoder and decoder update them alike."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.ones(vocabulary, np.int64)
        self.pending: list[np.ndarray] = []
        self.after_one = np.zeros(vocabulary, np.int64)
        self.after_two = np.zeros(1 << PAIRS_LOG2, np.int64)
        self.sure = [np.zeros(vocabulary, np.int64), np.zeros(1 << PAIRS_LOG2, np.int64)]
        self.right, self.tried = np.full((2, LEVELS), 0.2), np.full((2, LEVELS), 1.0)
        self.last = np.zeros((2, lanes), np.int64)
        self._sum()

    def _sum(self) -> None:
        self.ends = np.concatenate([[0], np.cumsum(self.counts)])
        self.total = int(self.ends[-1])

    def predict(self) -> None:
        """Predictions and interval widths of the lanes' next ids."""
        one, two = self.last
        self.pair = (two * 0x9E3779B1 + one * 0x85EBCA6B >> 7) & ((1 << PAIRS_LOG2) - 1)
        self.first, self.second = self.after_two[self.pair], self.after_one[one]
        self.levels = self.sure[1][self.pair], self.sure[0][one]
        share = self.right / self.tried
        wide = (share * (0.5 * (1 << SCALE))).astype(np.int64) + 1
        self.width = wide[0][self.levels[0]]
        self.both = self.width + np.where(self.first == self.second, 0, wide[1][self.levels[1]] // 2)
        self.rest = (1 << SCALE) - self.both

    def update(self, ids: np.ndarray) -> None:
        one = self.last[0][:len(ids)]
        pair = self.pair[:len(ids)]
        for k, (guess, table, at) in enumerate(((self.first, self.after_two, pair), (self.second, self.after_one, one))):
            hit = guess[:len(ids)] == ids
            level = self.levels[k][:len(ids)]
            self.right[k] += np.bincount(level[hit], minlength=LEVELS)
            self.tried[k] += np.bincount(level, minlength=LEVELS)
            table[at] = ids
            self.sure[1 - k][at] = np.where(hit, np.minimum(level + 1, LEVELS - 1), 0)
        self.last = np.stack([ids, one])
        self.pending.append(ids)
        if len(self.pending) == REFRESH:
            self.counts += SEEN * np.bincount(np.concatenate(self.pending), minlength=len(self.counts))
            self.pending.clear()
            while self.counts.sum() > MOST:
                self.counts = (self.counts + 1) // 2
            self._sum()

    def narrow(self, n: int) -> None:
        """Go on with the first ``n`` lanes only."""
        self.last = self.last[:, :n]


def _layout(n: int) -> tuple[int, int, int]:
    """Lanes, steps, and lanes that still have an id in the last step."""
    lanes = min(LANES, max(n // 64, 1))
    steps = -(-n // lanes)
    return lanes, steps, n - lanes * (steps - 1)


def encode(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block for a non-empty array of ids below ``vocabulary``."""
    n = len(ids)
    lanes, steps, final = _layout(n)
    rows = np.zeros((steps, lanes), np.int64)
    rows.ravel()[:n] = ids
    model = _Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    owners, words, tails = [], [], []
    for step in range(steps):
        x = rows[step]
        if step == steps - 1 and final < lanes:
            tails.append((np.arange(final, lanes), low[final:]))
            x, low, size = x[:final], low[:final], size[:final]
            model.narrow(final)
        model.predict()
        by_two, by_one = x == model.first, x == model.second
        start = model.both + model.ends[x] * model.rest // model.total
        stop = model.both + model.ends[x + 1] * model.rest // model.total
        start = np.where(by_two, 0, np.where(by_one, model.width, start))
        stop = np.where(by_two, model.width, np.where(by_one, model.both, stop))
        model.update(x)
        part = size >> np.uint64(SCALE)
        low = low + part * start.astype(np.uint64)
        size = part * (stop - start).astype(np.uint64)
        full = np.flatnonzero(size <= _LOW)
        if len(full):
            low, size = _settle(low, size, full)
            owners.append(full)
            words.append((low[full] >> _WORD).astype(np.uint32))
            low[full] <<= _WORD
            size[full] <<= _WORD
    tails.append((np.arange(len(low)), low))
    for lane, rest in tails:
        owners += [lane, lane]
        words += [(rest >> _WORD).astype(np.uint32), (rest & _LOW).astype(np.uint32)]
    owner = np.concatenate(owners)
    body = (np.bincount(owner, minlength=lanes).astype("<u4").tobytes()
            + np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u4").tobytes())
    return _HEAD.pack(_MAGIC, n, vocabulary, len(body), zlib.crc32(body), zlib.crc32(ids.astype("<u4").tobytes())) + body


def _settle(low: np.ndarray, size: np.ndarray, full: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End a short interval where its upper 32 bits would change, so that they can be written."""
    a, s = low[full], size[full]
    room = (_LOW - (a & _LOW)) + np.uint64(1)
    size[full] = np.minimum(s, room)
    return low, size


def decode(block: bytes) -> np.ndarray:
    """The ids of one block; a damaged block raises an error."""
    magic, n, vocabulary, length, body_sum, ids_sum = _HEAD.unpack_from(block)
    body = block[_HEAD.size:_HEAD.size + length]
    if magic != _MAGIC or len(body) != length or zlib.crc32(body) != body_sum:
        raise ValueError("damaged block of ids")
    lanes, steps, final = _layout(n)
    counts = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(body, "<u4", offset=4 * lanes).astype(np.uint64), np.zeros(2, np.uint64)])
    at = np.concatenate([[0], np.cumsum(counts)[:-1]])
    code = words[at] << _WORD | words[at + 1]
    at = at + 2
    rows = np.zeros((steps, lanes), np.int64)
    model = _Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for step in range(steps):
        if step == steps - 1 and final < lanes:
            low, size, code, at = low[:final], size[:final], code[:final], at[:final]
            model.narrow(final)
        model.predict()
        part = size >> np.uint64(SCALE)
        slot = ((code - low) // part).astype(np.int64)
        by_two, by_one = slot < model.width, slot < model.both
        point = ((np.maximum(slot - model.both, 0) + 1) * model.total - 1) // model.rest
        x = np.searchsorted(model.ends, point, side="right") - 1
        start = model.both + model.ends[x] * model.rest // model.total
        stop = model.both + model.ends[x + 1] * model.rest // model.total
        x = np.where(by_two, model.first, np.where(by_one, model.second, x))
        start = np.where(by_two, 0, np.where(by_one, model.width, start))
        stop = np.where(by_two, model.width, np.where(by_one, model.both, stop))
        model.update(x)
        rows[step, :len(x)] = x
        low = low + part * start.astype(np.uint64)
        size = part * (stop - start).astype(np.uint64)
        full = np.flatnonzero(size <= _LOW)
        if len(full):
            low, size = _settle(low, size, full)
            code[full] = code[full] << _WORD | words[at[full]]
            at[full] += 1
            low[full] <<= _WORD
            size[full] <<= _WORD
    ids = rows.ravel()[:n]
    if zlib.crc32(ids.astype("<u4").tobytes()) != ids_sum:
        raise ValueError("damaged block of ids")
    return ids
