"""Hashed character n-grams of whole texts, computed with array operations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of a text looked at together, which bounds memory for long texts.
PART_BYTES = 1 << 20
#: White space counts as one kind of gap.
_GAPS = bytes(32 if b in b"\t\n\x0b\x0c\r" else b for b in range(256))


def parts(text: bytes) -> Iterator[bytes]:
    """A text of any length in consecutive parts of about PART_BYTES, cut where a word ends."""
    at = 0
    while len(text) - at > PART_BYTES:
        cut = text.find(b" ", at + PART_BYTES)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:]


def ngrams(text: bytes, sizes: range, bits: int, within_words: bool) -> np.ndarray:
    """Hashes (below 2**``bits``) of the UTF-8 text's byte n-grams, repeats included.

    The text is set between two spaces, so that n-grams see where words start
    and end.  With ``within_words`` no n-gram reaches across a space.
    """
    data = np.frombuffer(b" " + text.translate(_GAPS) + b" ", np.uint8)
    gaps = np.concatenate(([0], np.cumsum(data == 32, dtype=np.int64)))
    found = []
    hashes = np.zeros(len(data), np.uint32)
    for size in range(1, sizes.stop):
        n = len(data) - size + 1
        if n <= 0:
            break
        hashes = hashes[:n] * np.uint32(0x01000193) + data[size - 1:].astype(np.uint32) + np.uint32(1)
        if size in sizes:
            kept = hashes
            if within_words and size > 2:
                kept = hashes[gaps[size - 1:size - 1 + n] == gaps[1:1 + n]]
            found.append((kept ^ kept >> np.uint32(15)) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)
