"""Hashed word shingles of whole texts, computed for many texts at once with numpy.

Words are runs of bytes other than space and tab to carriage return, with A-Z in lower
case. A text's shingles are its runs of five words; a shorter text is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are hashed together up to this many bytes; a longer text is hashed alone.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible multiply-shift mix)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODE = mix((_LOWER + 1).astype(np.uint64) * _ODD)


class _Powers:
    """Powers of the polynomial base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << n.bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up, cls.down


def text_slices(text: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, row offsets into them)`` for runs of rows of a string array."""
    text = text.cast(pa.large_string()).fill_null("")
    if not len(text):
        return
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(text):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(
    data: np.ndarray, offsets: np.ndarray, is_break: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and each row's offsets into the list of words.

    ``is_break`` says for each of the 256 bytes whether it separates words.
    """
    word = ~is_break[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(ends) + 1, np.searchsorted(begins, offsets)


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def shingle_sets(text: pa.Array) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, ascending; empty for null or blank text."""
    for first, end, data, offsets in text_slices(text):
        begins, ends, rows = word_spans(data, offsets)
        words = word_hashes(data, begins, ends)
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for k in range(SHINGLE_WORDS):
            runs = runs * _ODD + words[k : k + len(runs)]
        runs = mix(runs)
        for row in range(end - first):
            a, b = int(rows[row]), int(rows[row + 1])
            if b - a >= SHINGLE_WORDS:
                found = np.sort(runs[a : b - SHINGLE_WORDS + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for k in range(a, b):
                    whole = whole * _ODD + words[k : k + 1]
                yield mix(whole)
            else:
                yield np.zeros(0, np.uint64)
