"""Words of many texts at once, cut with array operations."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: What stands between words unless a caller says otherwise: ASCII white space.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
#: Bytes of texts looked at together; a longer text is looked at alone.
PART_BYTES = 1 << 22
_LOWERED = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """The words of some texts, one after the other."""

    words: pa.LargeStringArray
    #: Text i has the words from bounds[i] up to bounds[i + 1].
    bounds: np.ndarray
    #: Neighbouring words have the same number if they are in one text with no break between them.
    pieces: np.ndarray


def _offsets(texts: pa.LargeStringArray) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]


def parts(texts: pa.Array, most: int = PART_BYTES) -> Iterator[tuple[int, pa.LargeStringArray]]:
    """A column of texts in consecutive slices of about ``most`` bytes, each with its first row; NULL becomes empty."""
    column = texts.cast(pa.large_string()).fill_null("")
    at = 0
    while at < len(column):
        ends = _offsets(column)
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, column[at:to]
        at = to


def split_words(texts: pa.LargeStringArray, gaps: bytes = WHITE_SPACE, breaks: bytes = b"", lower: bool = False) -> Words:
    """Every run of bytes that are neither in ``gaps`` nor in ``breaks`` (ASCII both), A-Z lower-cased if asked for."""
    if not len(texts):
        return Words(pa.array([], pa.large_string()), np.zeros(1, np.int64), np.zeros(0, np.int64))
    ends = _offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)], kinds[list(breaks)] = 1, 2
    kind = kinds[data]
    inside = np.append(kind == 0, False)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A word ends where its text does.
    opens[ends[:-1]] = inside[ends[:-1]]
    lasts = ends[1:][ends[1:] > 0] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    places = np.concatenate(([0], np.cumsum(np.flatnonzero(closes) + 1 - starts)))
    letters = data[inside[:-1]]
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(places), pa.py_buffer(_LOWERED[letters] if lower else letters)
    )
    bounds = np.searchsorted(starts, ends)
    pieces = np.searchsorted(np.flatnonzero(kind == 2), starts) + np.repeat(np.arange(len(texts)), np.diff(bounds))
    return Words(words, bounds, pieces)
