"""Word and shingle hashes of whole texts, computed over Arrow buffers with NumPy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Each
word gets a 64-bit polynomial hash; a shingle's hash combines its words' hashes.
Texts are cut into pieces at white space before hashing, so the memory used stays
near ``PIECE`` bytes times a small factor however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time.
PIECE = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2 * PIECE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), 2 * PIECE)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUE = mix(_LOWER.astype(np.uint64) + np.uint64(0x1234567))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column without copying the text; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE bytes that end at a text's end or at white space."""
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        to = min(at + PIECE, end)
        if to < end:
            k = int(np.searchsorted(offsets, to, side="right")) - 1
            if offsets[k] > at:
                to = int(offsets[k])
            else:
                gaps = np.flatnonzero(_SPACE[data[at:to]])
                if len(gaps):
                    to = at + int(gaps[-1]) + 1
                else:  # a word longer than a piece ends at the next space or text end
                    stop = int(offsets[k + 1])
                    while to < stop and not _SPACE[data[to]]:
                        to += 1
        yield at, to
        at = to


def _hash_piece(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word of one piece; a text starts at each of cuts."""
    solid = ~_SPACE[data]
    fresh = np.ones(len(data) + 1, dtype=bool)
    fresh[1:-1] = ~solid[:-1]
    fresh[cuts] = True
    starts = np.flatnonzero(solid & fresh[:-1])
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    gap = np.ones(len(data) + 1, dtype=bool)
    gap[:-1] = ~solid
    gap[cuts] = True
    ends = np.flatnonzero(solid & gap[1:]) + 1
    if len(data) > len(_UP):  # one word longer than the tables: hash it in blocks
        return starts, np.array([_long_word(data[a:b]) for a, b in zip(starts, ends, strict=True)], dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * _UP[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))


def _long_word(word: np.ndarray) -> int:
    total, n = 0, len(_UP)
    for k, at in enumerate(range(0, len(word), n)):
        part = _VALUE[word[at : at + n]]
        total = (total + int((part * _UP[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, k * n, 1 << 64)) & _MASK
    return int(mix(np.array([(total + len(word)) & _MASK], dtype=np.uint64))[0])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): text k has the word hashes ``hashes[bounds[k]:bounds[k + 1]]``."""
    data, offsets = text_buffers(column)
    starts, hashes = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)]
    for a, b in _pieces(data, offsets):
        lo, hi = np.searchsorted(offsets, [a, b])
        at, h = _hash_piece(data[a:b], offsets[lo:hi] - a)
        starts.append(at + a)
        hashes.append(h)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _portions(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges with about ``limit`` bytes of text, or one longer text."""
    offsets, at = text_buffers(column)[1], 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, to
        at = to


def text_portions(batches: Iterator[pa.RecordBatch], text: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts with about ``limit`` bytes in column ``text``, or one longer text."""
    for batch in batches:
        for at, to in _portions(batch.column(text), limit):
            yield batch.slice(at, to - at)


def text_shingles(column: pa.Array, width: int, limit: int = 4 << 20) -> Iterator[np.ndarray]:
    """shingle_hashes() of every text, with about ``limit`` bytes of text in work at a time."""
    for at, to in _portions(column, limit):
        yield from shingle_hashes(*word_hashes(column.slice(at, to - at)), width)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    n = len(words) - width + 1
    rolled = np.zeros(max(n, 0), dtype=np.uint64)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * _UP[k + 1]
    rolled = mix(rolled + np.uint64(width))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if b - a >= width:
            h = np.sort(rolled[a : b - width + 1])
            yield h[np.concatenate(([True], h[1:] != h[:-1]))]
        elif b > a:
            short = (words[a:b] * _UP[1 : b - a + 1]).sum(dtype=np.uint64) + np.uint64(b - a)
            yield mix(np.array([short], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)
