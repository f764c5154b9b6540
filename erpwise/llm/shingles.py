"""Sets of word shingles of whole texts, hashed in bulk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
_CHUNK = 1 << 20
_PRIME, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTES[_SPACE] = 0


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` and where each one begins; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(bounds: np.ndarray, most: int = _CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``most`` bytes together; a longer text is a range of its own."""
    start = 0
    while start < len(bounds) - 1:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1)
        yield start, end
        start = end


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of ``words`` words.

    Words are what white space (blank, tab to carriage return) separates, with A-Z in lower case.  A text with fewer words has
    its whole sequence as its one shingle; a text without words has none.
    """
    data, bounds = text_bytes(texts)
    longest = int(np.diff(bounds).max(initial=0))
    powers, inverse = (_powers(p, max(longest, _CHUNK) + 1) for p in (_PRIME, pow(_PRIME, -1, 1 << 64)))
    steps = _powers(_MIX, words)
    for start, end in chunks(bounds):
        own = bounds[start : end + 1] - bounds[start]
        part = data[bounds[start] : bounds[end]]
        # A word's hash is the sum of its bytes' numbers times powers, moved to where the word begins.
        inside = ~_SPACE[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = own[:-1][np.diff(own) > 0]
        begins[heads] = inside[heads]
        at = np.flatnonzero(begins)
        if len(at):
            hashes = _mixed(np.add.reduceat(_BYTES[part] * powers[: len(part)], at) * inverse[at])
            runs = sum(hashes[k : len(hashes) - words + 1 + k] * steps[k] for k in range(words)) if len(at) >= words else hashes[:0]
            runs = _mixed(runs)
        cuts = np.searchsorted(at, own)
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1].view(np.int64))
            elif b > a:
                yield _mixed(np.sum(hashes[a:b] * steps[: b - a], keepdims=True) + np.uint64(b - a)).view(np.int64)
            else:
                yield np.empty(0, dtype=np.int64)
