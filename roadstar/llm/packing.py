"""Packing documents into training sequences of a fixed length.

A document's ids are cut into full sequences first.  What is left of each
document is cut into pieces of at most a quarter sequence, and a few hundred
pieces at a time are dealt over windows by Karmarkar-Karp differencing, which
makes the windows nearly equal.  The number of windows is the smallest that
could hold the pieces and rises while any window exceeds the sequence length.
Each task packs the documents of its own input split, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.balance import balanced_parts
from roadstar.llm.tokens import encoder

#: Pieces dealt over windows at once.
PIECES_AT_ONCE = 512
#: Bytes of ids in one batch of results.
BATCH_BYTES = 1 << 23

COLUMNS = {
    "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(), "doc_tokens": pa.int64(),
    "sequence_id": pa.int64(), "offset": pa.int64(),
}


def windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Deal pieces no longer than ``capacity`` over the fewest nearly equal windows found."""
    ways = -(-sum(lengths) // capacity)
    while True:
        parts = balanced_parts(lengths, ways)
        if all(sum(lengths[i] for i in part) <= capacity for part in parts):
            return parts
        ways += 1


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pack every document, one row per piece.

    Columns: doc_id; start (the document's ids before the piece); length; ids
    (BINARY, little-endian unsigned 32-bit integers); doc_tokens (the document's
    ids with ``end_id``, which closes each document); sequence_id; offset (the
    piece's place in its sequence, without gaps).  Only ``doc_id`` and ``text``
    are read.  A NULL or empty text is its end id alone; repeated rows are
    packed as often as they come, also without a doc_id.  ``tokenizer`` is a
    tokenizer's JSON definition.
    """
    kind = docs.schema["doc_id"].dataType
    quarter = max(1, capacity // 4)
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        sequence = TaskContext.get().partitionId() << 33
        left: list[tuple] = []  # pieces that don't fill a sequence
        rows: list[tuple] = []

        def deal() -> None:
            nonlocal sequence
            for part in windows([piece[2] for piece in left], capacity):
                offset = 0
                for i in part:
                    rows.append((*left[i], sequence, offset))
                    offset += left[i][2]
                sequence += 1
            left.clear()

        def batch_of() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * (len(COLUMNS) + 1)
            rows.clear()
            arrays = [pa.array(c, t) for c, t in zip(columns, (id_type, *COLUMNS.values()))]
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", *COLUMNS])

        size = 0
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            texts = ["" if t is None else t for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(texts)):
                ids += end
                total = len(ids) // 4
                full = total - total % capacity
                for at in range(0, full, capacity):
                    rows.append((doc_id, at, capacity, ids[4 * at:4 * (at + capacity)], total, sequence, 0))
                    sequence += 1
                for at in range(full, total, quarter):
                    to = min(total, at + quarter)
                    left.append((doc_id, at, to - at, ids[4 * at:4 * to], total))
                size += len(ids)
                if len(left) >= PIECES_AT_ONCE:
                    deal()
                if size >= BATCH_BYTES:
                    yield batch_of()
                    size = 0
        if left:
            deal()
        if rows:
            yield batch_of()

    schema = f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(packed, schema)
