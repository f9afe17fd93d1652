"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks that start from nothing, so each can be read alone.
Many blocks advance together, one id of each at a time, as rows of numpy
arrays.  Three predictions of the next id share out the coder's range: the id
that last followed the two ids before (order 2), the one that last followed
the id before (order 1), and the distribution of magnitudes seen so far with
equal chances within each (order 0).  How much the first two get depends on how
often predictions with the same run of successes have been right.
"""

from __future__ import annotations

import numpy as np

ID_BITS = 24
_SCALE, _REST = 20, 12
_CLASSES = ID_BITS + 1
_SLOTS = 1 << 12
_TOP = np.uint64(1 << 48)
_U = np.uint64


class _Model:
    """Predictions of ``lanes`` blocks; state starts equal in coder and decoder and changes alike."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.after = [np.zeros(lanes * _SLOTS, np.int64) for _ in range(2)]
        self.right = [np.full(lanes * 16, 1 << (_SCALE - 2), np.int64) for _ in range(2)]
        self.sizes = np.tile(np.arange(_CLASSES + 1) * ((1 << _REST) // _CLASSES), (lanes, 1))
        self.sizes[:, -1] = 1 << _REST
        self.last, self.before = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.targets = np.array([[i + (i > c) * ((1 << _REST) - _CLASSES) for i in range(_CLASSES + 1)]
                                 for c in range(_CLASSES)])

    def predict(self) -> None:
        """Set guesses and shares of orders 2 and 1; order 0 has the rest."""
        base = self.lane * _SLOTS
        self.slot = [base + ((self.last * 40503 + self.before * 30011) >> 3) % _SLOTS, base + self.last * 40503 % _SLOTS]
        known = [after[slot] for after, slot in zip(self.after, self.slot, strict=True)]
        self.run = [k & 15 for k in known]
        self.guess = [k >> 4 for k in known]
        self.cell = [self.lane * 16 + r for r in self.run]
        most = (1 << _SCALE) - (1 << _REST)
        self.second = self.right[0][self.cell[0]] * most >> _SCALE
        self.first = (most - self.second) * self.right[1][self.cell[1]] >> _SCALE
        self.first[self.guess[0] == self.guess[1]] = 0
        self.rest = (1 << _SCALE) - self.second - self.first

    def update(self, ids: np.ndarray, size: np.ndarray) -> None:
        for order in range(2):
            hit = self.guess[order] == ids
            cell = self.cell[order]
            self.right[order][cell] += ((hit << _SCALE) - self.right[order][cell]) >> 5
            self.after[order][self.slot[order]] = ids << 4 | np.where(hit, np.minimum(self.run[order] + 1, 15), 0)
        self.sizes += (self.targets[size] - self.sizes) >> 5
        self.before, self.last = self.last, ids


def _magnitude(ids: np.ndarray) -> np.ndarray:
    return np.frexp(ids.astype(np.float64))[1].astype(np.int64)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Code each row of a matrix of ids below 2**24 on its own."""
    lanes, steps = ids.shape
    if ids.size and (ids.min() < 0 or ids.max() >> ID_BITS):
        raise ValueError(f"ids must lie in 0 .. 2**{ID_BITS} - 1")
    model, low, width = _Model(lanes), np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    out, at = np.zeros((lanes, 3 * steps + 8), np.uint16), np.zeros(lanes, np.int64)
    sizes = _magnitude(ids)
    for step in range(steps):
        now, size = ids[:, step], sizes[:, step]
        model.predict()
        begin, end = (model.sizes[model.lane, size + i] * model.rest >> _REST for i in range(2))
        by_two = (now == model.guess[0]) & (model.second > 0)
        by_one = (now == model.guess[1]) & (model.first > 0) & ~by_two
        start = np.where(by_two, 0, np.where(by_one, model.second, model.second + model.first + begin))
        share = np.where(by_two, model.second, np.where(by_one, model.first, end - begin))
        bits = np.where(by_two | by_one, 0, np.maximum(size - 1, 0)).astype(_U)
        unit = width >> _U(_SCALE)
        low += unit * start.astype(_U)
        width = unit * share.astype(_U) >> bits
        low += width * (now.astype(_U) & ((_U(1) << bits) - _U(1)))
        model.update(now, size)
        _shift(low, width, lambda some: _emit(out, at, some, low))
    for _ in range(4):
        _emit(out, at, model.lane, low)
        low <<= _U(16)
    return [out[lane, :n].tobytes() for lane, n in enumerate(at.tolist())]


_TOP_SHIFT = _U(48)


def _emit(out: np.ndarray, at: np.ndarray, some: np.ndarray, low: np.ndarray) -> None:
    out[some, at[some]] = (low[some] >> _TOP_SHIFT).astype(np.uint16)
    at[some] += 1


def _shift(low: np.ndarray, width: np.ndarray, digit) -> None:
    """Move out 16-bit digits while a range is small; one that straddles two digits is cut to lie in the first."""
    while len(some := np.flatnonzero(width < _TOP)):
        some_low, some_width = low[some], width[some]
        room = _TOP - (some_low & (_TOP - _U(1)))
        digit(some)
        low[some] = some_low << _U(16)
        width[some] = np.minimum(some_width, room) << _U(16)


def decode_blocks(blocks: list[bytes], steps: int) -> np.ndarray:
    """The ids of blocks from ``encode_blocks``, ``steps`` for each."""
    lanes = len(blocks)
    longest = max(map(len, blocks), default=0) // 2 + 4
    data, at = np.zeros((lanes, longest), np.uint16), np.full(lanes, 4)
    for lane, block in enumerate(blocks):
        data[lane, :len(block) // 2] = np.frombuffer(block, np.uint16)
    model, low, width = _Model(lanes), np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    code = np.zeros(lanes, _U)
    for i in range(4):
        code = code << _U(16) | data[:, i]
    ids = np.empty((lanes, steps), np.int64)

    def digit(some: np.ndarray) -> None:
        code[some] = code[some] << _U(16) | data[some, np.minimum(at[some], longest - 1)]
        at[some] += 1

    for step in range(steps):
        model.predict()
        unit = width >> _U(_SCALE)
        share = np.minimum((code - low) // unit, _U((1 << _SCALE) - 1)).astype(np.int64)
        by_two = share < model.second
        by_one = ~by_two & (share < model.second + model.first)
        edges = model.sizes * model.rest[:, None] >> _REST
        rest = share - model.second - model.first
        size = np.maximum((edges[:, 1:] <= rest[:, None]).sum(1), 0)
        size = np.minimum(size, _CLASSES - 1)
        begin, end = edges[model.lane, size], edges[model.lane, size + 1]
        start = np.where(by_two, 0, np.where(by_one, model.second, model.second + model.first + begin))
        part = np.where(by_two, model.second, np.where(by_one, model.first, end - begin))
        bits = np.where(by_two | by_one, 0, np.maximum(size - 1, 0)).astype(_U)
        low += unit * start.astype(_U)
        width = unit * part.astype(_U) >> bits
        tail = np.minimum((code - low) // width, (_U(1) << bits) - _U(1))
        low += width * tail
        coded = np.where(size > 0, (_U(1) << bits) | tail, _U(0)).astype(np.int64)
        now = np.where(by_two, model.guess[0], np.where(by_one, model.guess[1], coded))
        ids[:, step] = now
        model.update(now, _magnitude(now))
        _shift(low, width, digit)
    return ids
