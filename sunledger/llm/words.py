"""Vectorised text helpers shared by the operators of this package.

Tasks receive Arrow batches; these helpers cut them into slices of bounded text
size and find and hash the words of a whole slice at once, so no Python loop
runs over characters or words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, out=out)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(_INVERSE, _PIECE)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row ranges of about `limit` text bytes; a longer text stands alone.

    Yields (rows, bytes, offsets): the UTF-8 bytes of all texts in a row and the
    n + 1 offsets between them. A null text is empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(texts):
            end = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            end = min(max(end, start + 1), len(texts))
            yield (batch.slice(start, end - start), data[offsets[start]:offsets[end]],
                   offsets[start:end + 1] - offsets[start])
            start = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used as a hash."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs of non-space bytes) of all texts: starts, ends, 64-bit hashes, and the n + 1 word offsets of texts.

    A word's hash depends on its bytes only. Letters are compared as given; pass
    `LOWER[data]` to ignore the case of A-Z.
    """
    solid = ~SPACE[data]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1]
    closes[:-1] &= ~solid[1:]
    opens[first], closes[last] = solid[first], solid[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):  # pieces that stay in the processor's cache; a longer word stands alone
        a = starts[word]
        upto = max(int(np.searchsorted(ends, a + _PIECE, "right")), word + 1)
        piece = data[a:ends[upto - 1]]
        short = len(piece) <= _PIECE
        up = _UP[:len(piece)] if short else _powers(_BASE, len(piece))
        down = _DOWN[:len(piece)] if short else _powers(_INVERSE, len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        s, e = starts[word:upto] - a, ends[word:upto] - a
        hashes[word:upto] = mix((sums[e] - sums[s]) * down[s])
        word = upto
    return starts, ends, hashes, np.searchsorted(starts, offsets)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words; one value per start, across texts too."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = hashes[:n].copy()
    for i in range(1, length):
        h = h * np.uint64(_BASE) + hashes[i:n + i]
    return mix(h)


def inside(word_offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the runs of `length` words that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(word_offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(before - word_offsets[:-1], counts), rows


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given the n + 1 offsets between texts."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    out = np.zeros(len(offsets) - 1, kind)
    filled = np.flatnonzero(offsets[:-1] < offsets[1:])
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return out
