"""Byte n-grams of whole texts, tallies of 64-bit keys, and fast lookups in them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from crashlens.llm.shingles import mix

_U = np.uint64
_CHUNK_BYTES = 1 << 20
#: Stands before and after every text; no UTF-8 text holds it.
MARK = 0xFF


def chunks(texts: Sequence[bytes], limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Runs of neighbouring texts with about ``limit`` bytes together; a longer text is a run of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > limit:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield slice(first, len(texts))


def byte_grams(texts: Sequence[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of every text and the mark behind it, each with the ``depth`` bytes before it.

    The oldest byte is the highest of the number. Also returns where each
    text's numbers begin; each has one at least.
    """
    gap = bytes([MARK]) * depth
    data = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    grams = np.zeros(len(data) - depth, _U)
    for i in range(depth + 1):
        grams = (grams << _U(8)) | data[i: len(data) - depth + i]
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths + depth) - depth
    coded = data[depth:] != MARK
    coded[ends] = True
    return grams[coded], np.cumsum(lengths + 1) - lengths - 1


def tally(keys: np.ndarray, amounts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with how often each occurs, or the sum of its amounts."""
    if amounts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, amounts = keys[order], amounts[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    if amounts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(amounts, first) if len(first) else amounts


class Lookup:
    """Positions of keys in a fixed list, found in a few array reads each."""

    def __init__(self, keys: np.ndarray):
        bits = max(8, int(len(keys)).bit_length() + 1)
        self.shifts = (_U(64 - bits), _U(max(1, 40 - bits)))
        self.mask = _U((1 << bits) - 1)
        self.keys = np.append(keys.astype(_U), _U(0))
        self.slots = []
        left = np.arange(len(keys), dtype=np.int32)
        for shift in self.shifts:
            slots = np.full(1 << bits, len(keys), np.int32)
            at = (mix(keys[left]) >> shift) & self.mask
            slots[at] = left
            self.slots.append(slots)
            left = left[slots[at] != left]
        order = np.argsort(keys[left])
        self.rest, self.rest_at = keys[left][order], left[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key in the list, or -1."""
        hashed = mix(keys)
        found = self.slots[0][(hashed >> self.shifts[0]) & self.mask]
        found[(self.keys[found] != keys) | (found == len(self.keys) - 1)] = -1
        missing = np.flatnonzero(found < 0)
        again = self.slots[1][(hashed[missing] >> self.shifts[1]) & self.mask]
        again[(self.keys[again] != keys[missing]) | (again == len(self.keys) - 1)] = -1
        found[missing] = again
        if len(self.rest):
            missing = missing[again < 0]
            at = np.minimum(np.searchsorted(self.rest, keys[missing]), len(self.rest) - 1)
            same = self.rest[at] == keys[missing]
            found[missing[same]] = self.rest_at[at[same]]
        return found
