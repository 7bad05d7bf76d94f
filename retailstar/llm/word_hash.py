"""Hashes of the words of a text, computed on its UTF-8 bytes with NumPy.

A word is a maximal run of bytes of a given class. Every non-ASCII character
consists of bytes of 0x80 and above, so a class that treats those alike
decides on whole characters. A-Z hash like a-z.
"""

from __future__ import annotations

import numpy as np

_WRAP = np.uint64
_BASE = _WRAP(0x9E3779B97F4A7C15)  # odd and 5 mod 8: powers repeat only after 2**62 steps
_BASE_INVERSE = _WRAP(pow(int(_BASE), -1, 2**64))


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, kept for the next texts."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]), 4096)
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.multiply.accumulate(steps))
        _powers = grown[0], grown[1]
    return _powers


def byte_class(separators: bytes) -> np.ndarray:
    """A table of 256 flags: which bytes belong to words, given those that don't."""
    table = np.ones(256, np.bool_)
    table[list(separators)] = False
    return table


#: Words between white space: every byte but space and 0x09-0x0D.
NOT_SPACE = byte_class(b" \t\n\x0b\x0c\r")
#: Words of letters and digits: 0-9, A-Z, a-z and every non-ASCII character.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = (x ^ (x >> _WRAP(30))) * _WRAP(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _WRAP(27))) * _WRAP(0x94D049BB133111EB)
    return x ^ (x >> _WRAP(31))


def word_spans(data: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (start, end) of every word."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = words[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes hash alike anywhere."""
    powers, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_bytes(text: str | None) -> np.ndarray:
    """The UTF-8 bytes of a text; none for a null."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def count_words(text: str | None, words: np.ndarray) -> int:
    """The number of words of a text."""
    return len(word_spans(text_bytes(text), words)[0])


def word_hashes(text: str | None, words: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text in order."""
    data = text_bytes(text)
    return hash_spans(data, *word_spans(data, words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values; none if there are fewer."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, _ = _powers_up_to(length)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total += hashes[k : k + n] * powers[k]
    return mix(total)
