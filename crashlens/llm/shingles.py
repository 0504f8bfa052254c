"""Hashed word shingles of whole texts, computed for many texts at once with numpy.

Words are maximal runs of anything but ASCII white space, with A-Z lowered.
A text's set holds its distinct runs of ``width`` words as 64-bit hashes; a
text with fewer words has its whole word sequence as the only member, and a
text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_U = np.uint64
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 2**63, 256, dtype=np.uint64) | _U(1)
_STEP = _U(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset and hash of every word in lower-cased bytes."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    first = ~blank
    first[1:] &= blank[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return starts, np.empty(0, _U)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = _BYTE_VALUES[data[starts[0]:]] * powers[place]
    values[blank[starts[0]:]] = 0
    return starts, mix(np.add.reduceat(values, starts - starts[0]))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every word of lower-cased texts: the number of its text, and its hash."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, words = _word_hashes(data)
    return np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right"), words


def _combine(words: Sequence[np.ndarray]) -> np.ndarray:
    total = np.full(len(words[0]), _U(len(words)))
    for w in words:
        total = mix(total * _STEP + w)
    return total


def _chunk_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts, words = _word_hashes(data)
    bounds = np.concatenate(([0], np.searchsorted(starts, ends)))
    full = _combine([words[i: len(words) - width + 1 + i] for i in range(width)]) if len(words) >= width else None
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(full[a: b - width + 1])
        elif b > a:
            yield _combine([words[i: i + 1] for i in range(a, b)])
        else:
            yield np.empty(0, _U)


def shingle_sets(texts: Sequence[str | None], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order given; null counts as empty."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        if chunk and size + len(raw) > _CHUNK_BYTES:
            yield from _chunk_sets(chunk, width)
            chunk, size = [], 0
        chunk.append(raw)
        size += len(raw)
    if chunk:
        yield from _chunk_sets(chunk, width)
