"""Hashes of all words of whole texts, computed in bulk.

A word is a run of ASCII letters and digits and of characters beyond ASCII; A-Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from erpwise.llm.shingles import chunks, text_bytes

_PIECE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BYTES[~_WORD] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> _HALF)) * _MIX
    x = (x ^ (x >> _HALF)) * _MIX
    return x ^ (x >> _HALF)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(pow(_BASE, -1, 1 << 64), _PIECE)


def _hashes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hash of the word that begins at each place in ``at``, worked out piece by piece."""
    found = np.empty(len(at), dtype=np.uint64)
    ends = np.append(at[1:], len(data))
    i = 0
    while i < len(at):
        first = at[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _PIECE, side="right")))
        part = _BYTES[data[first : ends[j - 1]]]
        # A word's hash is the sum of its bytes' numbers times powers, moved to where the word begins.
        up = _UP if len(part) <= _PIECE else _powers(_BASE, len(part))
        part *= up[: len(part)]
        starts = at[i:j] - first
        found[i:j] = np.add.reduceat(part, starts) * _DOWN[starts]
        i = j
    return mixed(found)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of texts: the number of its first text, the hashes of all words, and where each text's begin and end.

    Null has no words.  Only the words of one chunk are held at a time, so a long text costs what its own words take.
    """
    data, bounds = text_bytes(texts)
    for start, end in chunks(bounds):
        own = bounds[start : end + 1] - bounds[start]
        part = data[bounds[start] : bounds[end]]
        inside = _WORD[part]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = own[:-1][np.diff(own) > 0]
        begins[heads] = inside[heads]
        at = np.flatnonzero(begins)
        yield start, _hashes(part, at), np.searchsorted(at, own)
