"""Cutting Arrow string columns into slices of bounded size at safe places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time.
SLICE_BYTES = 4 << 20

_SPACES = b" \t\n\r\x0b\x0c"


def split_long(text: str, limit: int) -> Iterator[str]:
    """Parts of ``text`` of about ``limit`` characters, cut after ASCII white space."""
    at = 0
    while len(text) - at > limit:
        to = max(text.rfind(chr(c), at, at + limit) for c in _SPACES) + 1
        if to <= at:
            later = [k for k in (text.find(chr(c), at + limit) for c in _SPACES) if k >= 0]
            if not later:
                break
            to = min(later) + 1
        yield text[at:to]
        at = to
    yield text[at:]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """(row numbers, texts) with about ``limit`` bytes in each slice.

    Null texts are empty. A text longer than ``limit`` comes in several parts, cut
    at white space, each with the same row number.
    """
    column = column.fill_null("")
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(column):
        if sizes[at] > limit:
            for part in split_long(column[at].as_py(), limit):
                yield np.array([at]), pa.array([part], type=column.type)
            at += 1
            continue
        to = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, side="right"))
        to = max(at + 1, min(to, len(column)))
        yield np.arange(at, to), column.slice(at, to - at)
        at = to


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words, codes, bounds): text k has the words ``codes[bounds[k]:bounds[k + 1]]`` of ``words``.

    Words are runs of characters other than ASCII white space.
    """
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    bounds = np.asarray(parts.offsets, dtype=np.int64)
    return coded.dictionary, coded.indices.to_numpy(), bounds - bounds[0]


def sums_by_text(values: np.ndarray, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the sum over its words of ``values`` (one row for each distinct word)."""
    total = np.zeros((len(codes) + 1, *values.shape[1:]), dtype=values.dtype)
    np.cumsum(values[codes], axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
