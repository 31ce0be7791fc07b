"""The words of a corpus in blocks, so that Spark handles them without a row per word.

Texts are taken in blocks of a few megabytes.  A block lists its different
words once and refers to them by number, so what Spark gathers of a word is one
row per block, however often it occurs.  No table of all words has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

#: Bytes of texts in a block; a longer text is a block of its own.
BLOCK_BYTES = 1 << 24


def block_numbers() -> Iterator[int]:
    """Numbers that no other task of the stage gives out."""
    first = TaskContext.get().partitionId() << 32
    return iter(range(first, first + (1 << 32)))


def numbered(words: pa.LargeStringArray) -> tuple[np.ndarray, pa.LargeStringArray]:
    """The words' numbers, and the different words they stand for."""
    found = words.dictionary_encode()
    return found.indices.to_numpy().astype("<u4"), found.dictionary
