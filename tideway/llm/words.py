"""Hashes of words and of word n-grams, computed over whole blocks of text.

A word is a run of bytes other than space and the control characters 9 to 13.
Letters A to Z count as lower case.  The functions work on UTF-8 bytes with
numpy, so that a task spends its time in vector code and never loops over
words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once: bounds the working memory of one call.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    return mix(codes + np.uint64(1)), space


_CODES, _SPACE = _byte_tables()
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of one text, given as bytes."""
    starts, ends, hashes = [], [], []
    at, n = 0, len(data)
    while at < n:
        stop = min(n, at + BLOCK_BYTES)
        if stop < n:  # end the block at a space, however far it is
            back = np.flatnonzero(_SPACE[data[at:stop]])
            while not len(back) and stop < n:
                at_next = min(n, stop + BLOCK_BYTES)
                back = np.flatnonzero(_SPACE[data[stop:at_next]]) + (stop - at)
                back, stop = back[:1], at_next
            stop = at + int(back[-1]) + 1 if len(back) else n
        part = data[at:stop]
        space = _SPACE[part]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True]))))
        first, last = edges[::2], edges[1::2]
        if len(first):
            up, down = _powers(len(part))
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_CODES[part] * up[: len(part)], out=sums[1:])
            starts.append(first + at)
            ends.append(last + at)
            hashes.append(mix((sums[last] - sums[first]) * down[first]))
        at = stop
    if not starts:
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(0, dtype=np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def hash_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n words; of the whole sequence if it is shorter."""
    n = min(n, len(words))
    if not n:
        return words
    out = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = mix(out + words[k: len(words) - n + 1 + k])
    return out


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value, without copying; null counts as empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield flat[at[k]: at[k + 1]] if valid[k] else flat[:0]
