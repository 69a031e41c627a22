"""Vectorised hashing of words and word shingles.

A word's hash depends on its bytes alone, so equal words hash alike in every
document and process. Letters A-Z count as a-z. Texts are read in slices that
end at a word's end, so memory stays bounded for very long texts.
"""

from __future__ import annotations

from functools import cache

import numpy as np

#: White space that separates words in the plain split.
SPACES = b" \t\n\x0b\x0c\r"
#: Every ASCII character but letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        step = np.uint64(pow(base, len(out), 1 << 64))
        out = np.concatenate([out, out * step])
    return out


class WordHasher:
    """Hashes the words of a text that stand between ``separators``."""

    def __init__(self, separators: bytes):
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
        self._is_word = np.ones(256, bool)
        self._is_word[list(separators)] = False
        values[~self._is_word] = 0
        self._values = values
        self._up = self._down = np.ones(1, np.uint64)

    def words(self, text: str | None) -> np.ndarray:
        """Hashes of the text's words in order; none for a null or empty text."""
        if not text:
            return np.empty(0, np.uint64)
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        parts, at = [], 0
        while at < len(data):
            end = min(len(data), at + SLICE)
            while end < len(data) and self._is_word[data[end]]:
                end += 1
            parts.append(self._slice(data[at:end]))
            at = end
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def _slice(self, data: np.ndarray) -> np.ndarray:
        if len(self._up) < len(data):
            self._up = _powers(_BASE, len(data))
            self._down = _powers(pow(_BASE, -1, 1 << 64), len(data))
        inside = self._is_word[data]
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        if inside[0]:
            starts = np.concatenate([[0], starts])
        if not len(starts):
            return np.empty(0, np.uint64)
        sums = np.add.reduceat(self._values[data] * self._up[: len(data)], starts)
        return mix(sums * self._down[starts])


@cache
def _place_factors(size: int) -> np.ndarray:
    return _powers(0xD6E8FEB86659FD93, size + 1)[1 : size + 1]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run of all its words."""
    size = min(size, len(words))
    if not size:
        return words
    last = len(words) - size + 1
    total = np.full(last, size, np.uint64)
    for i, factor in enumerate(_place_factors(size)):
        total += words[i : i + last] * factor
    return mix(total)
