"""Monotone sequences of whole numbers in Elias-Fano form, searched without unpacking them.

The low bytes of the numbers lie side by side.  What is left of each number
rises slowly and is written in unary: a 1 for every number, and a 0 for every
step.  The buffers can come from a table or from a mapped file.
"""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """The lower and the upper buffer of sorted 64-bit numbers."""
    n = len(values)
    span = int(values[-1]).bit_length() - n.bit_length() if n else 0
    width = min(7, max(0, -(-span // 8)))
    values = np.ascontiguousarray(values, "<u8")
    upper = (values >> np.uint64(8 * width)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(upper[-1]) + 2 if n else 1, bool)
    bits[upper] = True
    low = values.view(np.uint8).reshape(n, 8)[:, :width].tobytes()
    # A length in front and spare bytes behind let every number be read as eight bytes.
    return width.to_bytes(8, "little") + low + bytes(8), np.packbits(bits).tobytes()


class Monotone:
    """A packed sequence."""

    def __init__(self, lower: bytes, upper: bytes):
        width = int.from_bytes(bytes(memoryview(lower)[:8]), "little")
        bits = np.unpackbits(np.frombuffer(upper, np.uint8))
        steps = np.flatnonzero(bits == 0)
        # ends[h] is the place after the last number with upper part h.
        self.ends = steps - np.arange(len(steps))
        self.size = len(bits) - len(steps)
        self.shift, self.mask = np.uint64(8 * width), np.uint64((1 << 8 * width) - 1)
        self.low = np.ndarray((self.size,), "<u8", lower, 8, (width,))

    def values(self) -> np.ndarray:
        """All numbers."""
        upper = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0)).astype(np.uint64)
        return upper << self.shift | self.low & self.mask

    def successors(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first number not below each wanted one, and whether the two are equal."""
        upper = np.minimum(wanted >> self.shift, np.uint64(len(self.ends))).astype(np.int64)
        ends = np.concatenate([[0], self.ends, [self.size]])
        at, stop = ends[upper], ends[upper + 1]
        target, last = wanted & self.mask, stop.copy()
        while (open_ := np.flatnonzero(at < stop)).size:
            middle = (at[open_] + stop[open_]) // 2
            below = (self.low[middle] & self.mask) < target[open_]
            at[open_[below]] = middle[below] + 1
            stop[open_[~below]] = middle[~below]
        equal = at < last
        equal[equal] = (self.low[at[equal]] & self.mask) == target[equal]
        return at, equal
