"""Word and shingle hashes of whole texts, computed with numpy on the UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240611)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

# White space between words: the space and the bytes 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# ASCII bytes that are neither letters nor digits; bytes of other scripts count as letters.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _fold(separators: np.ndarray) -> np.ndarray:
    """Hash value of each byte with A-Z folded to a-z; separators count as nothing."""
    value = _BYTE_VALUE.copy()
    value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    value[separators] = 0
    return value


_SPACED, _ALNUM = (SPACE, _fold(SPACE)), (NOT_ALNUM, _fold(NOT_ALNUM))
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64 for positions below n."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)]).cumprod(
            dtype=np.uint64) for b in (_BASE, _BASE_INVERSE))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def word_hashes(text: bytes | None, alnum: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, first byte and end byte of every word, in text order.

    Words stand between white space, or with `alnum` are runs of letters and digits.  Equal words with
    A-Z in either case have equal hashes.  A null or empty text has no words.
    """
    separators, values = _ALNUM if alnum else _SPACED
    data = np.frombuffer(text or b"", np.uint8)
    gap = np.concatenate([[True], separators[data], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers_to(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts]), starts, ends


def sequence_hashes(words: np.ndarray, offsets: list[int] | range) -> np.ndarray:
    """Hash of the words at the given offsets from every position where the last offset still fits."""
    n = max(0, len(words) - offsets[-1])
    h = np.full(n, len(offsets), np.uint64)
    for i, at in enumerate(offsets):
        h = (h ^ words[at:at + n]) * _STEP[i % 64]
        h ^= h >> np.uint64(29)
    return mix(h)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `size` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    words, _, _ = word_hashes(text)
    if not len(words):
        return words
    return np.unique(sequence_hashes(words, range(min(size, len(words)))))
