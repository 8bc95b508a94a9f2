"""Words of many texts at once: boundaries and 64-bit hashes, computed with numpy on UTF-8 bytes.

A word is a longest run of bytes outside a set of ASCII separators. Bytes of multi-byte
characters are never separators, so boundaries always fall between characters. Texts are
taken a few hundred at a time, so memory stays small however many a task reads; one very
long text is a slice of its own and costs about 50 bytes of memory for each of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = " \t\n\v\f\r"
# Everything in ASCII that is neither a digit nor a letter.
NON_ALPHANUMERIC = "".join(chr(c) for c in range(128) if not chr(c).isalnum())

_BYTE_VALUE = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so distinct values stay distinct."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class Words:
    """Words of a slice of texts: text ``i`` owns words ``first[i]`` to ``first[i + 1] - 1``."""

    row: int  # of the batch, of the slice's first text
    data: np.ndarray  # bytes of the slice
    start: np.ndarray  # of each word in data
    end: np.ndarray  # exclusive
    hash: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def windows(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` word hashes from each position on; ``width - 1`` fewer than ``h``."""
    n = len(h) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _BASE + h[k : k + n]
    return mix(out)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _BASE, np.uint64))


def split(texts: pa.Array, separators: str, slice_bytes: int = 1 << 20) -> Iterator[Words]:
    """Words of every text, in slices of about ``slice_bytes``; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    is_word_byte = np.ones(256, bool)
    is_word_byte[[ord(c) for c in separators]] = False
    powers = _powers(64)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        part = data[offsets[row] : offsets[stop]]
        bounds = offsets[row : stop + 1] - offsets[row]
        inside = is_word_byte[part]
        before = np.concatenate([[False], inside[:-1]]) if len(part) else inside
        before[bounds[:-1][bounds[:-1] < len(part)]] = False  # a word ends with its text
        start = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]]) if len(part) else inside
        last = bounds[1:] - 1
        after[last[last >= 0]] = False
        end = np.flatnonzero(inside & ~after) + 1
        if len(start):
            length = end - start
            if length.max() > len(powers):
                powers = _powers(int(length.max()))
            at = np.flatnonzero(inside)
            word_at = np.concatenate([[0], np.cumsum(length)[:-1]])
            power = powers[np.arange(len(at)) - np.repeat(word_at, length)]
            hashes = mix(np.add.reduceat(_BYTE_VALUE[part[at]] * power, word_at))
        else:
            hashes = np.zeros(0, np.uint64)
        yield Words(row, part, start, end, hashes, np.searchsorted(start, bounds))
        row = stop
