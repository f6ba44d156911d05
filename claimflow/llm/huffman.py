"""Canonical length-limited Huffman codes over arrays of ids.

Codes are at most ``MAX_BITS`` long, so decoding is one table lookup per id.
A coded run carries a bit offset for every ``STRIDE``-th id; all stretches
between two such marks are decoded side by side.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 20  # room for 2**20 different ids; a lookup reads 4 bytes and needs MAX_BITS + 7 <= 32
STRIDE = 128


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol, none above ``most``, with the least total for these counts (package-merge).

    ``counts`` are positive. One symbol alone gets one bit.
    """
    n = len(counts)
    if n > 1 << most:
        raise ValueError(f"{n} symbols do not fit codes of {most} bits")
    if n < 2:
        return np.ones(n, np.uint8)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(most - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((leaves, packages))
        by = np.argsort(both, kind="stable")
        level = both[by]
        is_leaf.append(by < n)
    bits, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(is_leaf):
        here = int(leaf[:take].sum())
        bits[:here] += 1
        take = 2 * (take - here)
    lengths = np.empty(n, np.uint8)
    lengths[order] = bits
    return lengths


class Code:
    """Coding and decoding tables, rebuilt from the symbols and their code lengths alone."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order].astype(np.int64), lengths[order].astype(np.int64)
        slots = np.left_shift(1, MAX_BITS - lengths)
        first = np.cumsum(slots) - slots
        size = int(symbols.max(initial=0)) + 1
        self.codes, self.bits = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.codes[symbols] = (first >> (MAX_BITS - lengths)).astype(np.uint64)
        self.bits[symbols] = lengths
        self.symbol = np.zeros(1 << MAX_BITS, np.uint32)
        self.length = np.ones(1 << MAX_BITS, np.int64)
        used = int(slots.sum())
        self.symbol[:used] = np.repeat(symbols, slots)
        self.length[:used] = np.repeat(lengths, slots)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits and the bit offset of every ``STRIDE``-th id."""
        bits = self.bits[ids]
        end = np.cumsum(bits)
        at = end - bits
        total = int(end[-1]) if len(ids) else 0
        word = at >> 5
        value = self.codes[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        size = (total >> 5) + 2
        # Codes never overlap, so adding their parts within a 32-bit word joins them; doubles hold such sums exactly.
        packed = np.bincount(word, value >> np.uint64(32), size) + np.bincount(word + 1, value & np.uint64(0xFFFFFFFF), size)
        return packed.astype(">u4").tobytes()[: (total + 7) // 8], at[::STRIDE]

    def decode(self, coded: bytes, marks: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a coded run."""
        raw = np.frombuffer(coded + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.empty((STRIDE, len(marks)), np.uint32)
        at, last = marks.astype(np.int64), len(window) - 1
        for step in range(STRIDE):
            value = window[np.minimum(at >> 3, last)] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & np.uint32((1 << MAX_BITS) - 1)
            out[step] = self.symbol[value]
            at += self.length[value]
        return out.T.reshape(-1)[:n]
