"""Words of whole Arrow text columns as numpy arrays: boundaries, 64-bit hashes and shingles.

Texts are read from the column's own buffer in slices of bounded size, so a batch of long documents
needs no more memory than a batch of short ones. A word is a maximal run of *word bytes*; every
non-ASCII byte is one, which keeps UTF-8 characters whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POSITION = _RNG.integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)

#: ASCII capitals hash like small letters.
_FOLDED = _BYTE.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]


def word_bytes(separators: bytes) -> np.ndarray:
    """A 256-entry mask: True for bytes that belong to words."""
    mask = np.ones(256, dtype=bool)
    mask[list(separators)] = False
    return mask


#: Words between ASCII white space.
BLANK_SEPARATED = word_bytes(b" \t\n\x0b\x0c\r")
#: Words of letters and digits; ASCII punctuation and control characters separate them.
ALPHANUMERIC = word_bytes(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    up = _powers(_BASE, SLICE_BYTES * 2)
    down = _powers(_INVERSE, SLICE_BYTES * 2)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            return _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of the texts ``first .. first + n_texts - 1`` of a column, in order."""

    first: int
    n_texts: int
    text: np.ndarray    # index of the word's text, counted from 0 within the slice
    start: np.ndarray   # byte positions within ``data``
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # where each text begins within ``data``
    sums: np.ndarray    # running byte sums, for hashes of word parts

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word; ASCII capitals count as small letters."""
        return self.part_hashes(self.start, self.end)

    def part_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        _, down = _Powers.reach(len(self.data) + 1)
        return mix((self.sums[end] - self.sums[start]) * down[start])

    def bounds(self) -> np.ndarray:
        """``n_texts + 1`` word positions: text ``i`` holds words ``bounds[i]`` up to ``bounds[i + 1]``."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def slices(column: pa.Array, is_word: np.ndarray = BLANK_SEPARATED, limit: int = SLICE_BYTES) -> Iterator[Words]:
    """The column's words in slices of about ``limit`` bytes (one text at least). Null is an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield _words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first, is_word)
        first = last


def _words(data: np.ndarray, offsets: np.ndarray, first: int, is_word: np.ndarray) -> Words:
    inside = is_word[data]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside
    after = np.empty(len(data) + 1, dtype=bool)
    after[-1] = False
    after[:-1] = inside
    before[offsets] = False     # a word never reaches over the border of two texts
    after[offsets] = False
    start = np.flatnonzero(inside & ~before[:-1])
    end = np.flatnonzero(inside & ~after[1:]) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    up, _ = _Powers.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_FOLDED[data] * up[:len(data)], out=sums[1:])
    return Words(first, len(offsets) - 1, text, start, end, data, offsets, sums)


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every text's distinct ``k``-word shingles, ordered by text and hash.

    A text of fewer words has its whole sequence as one shingle; a text without words has none.
    """
    h = words.hashes()
    n = len(h)
    bounds = words.bounds()
    counts = np.diff(bounds)
    if n >= k:
        total = np.zeros(n - k + 1, dtype=np.uint64)
        for j in range(k):
            total += h[j:n - k + 1 + j] * _POSITION[j]
        whole = words.text[:n - k + 1] == words.text[k - 1:]
        text, value = words.text[:n - k + 1][whole], mix(total[whole])
    else:
        text, value = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        total = np.zeros(len(short), dtype=np.uint64)
        for j in range(k - 1):
            has = counts[short] > j
            total[has] += h[bounds[short[has]] + j] * _POSITION[j]
        text = np.concatenate([text, short])
        value = np.concatenate([value, mix(total + counts[short].astype(np.uint64))])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]
