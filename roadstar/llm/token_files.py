"""Token ids in bit-packed binary files with random access.

Every id takes the fewest bits that hold the vocabulary.  A file is a run of
records, each closed by a line feed, so that Spark's own text writer can commit
it on any store, retried tasks included::

    block   BLOCK_IDS ids packed from the lowest bit up (the last may hold fewer)
    ...
    footer  byte offset of each block, first id of each document, doc_ids
            (all little-endian unsigned or signed 64-bit), then TRAILER

The footer's place follows from the trailer at the file's end.  Blocks unpack
with numpy, alone or all together.  Files in name order hold the documents in
ascending doc_id order, rows without a doc_id first.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.llm.tokens import encoder

BLOCK_IDS = 1 << 16
#: Bytes of texts whose ids share a file on average; a task that reads a file holds it whole.
FILE_TEXT_BYTES = 1 << 25
#: Characters encoded together.
BLOCK_CHARACTERS = 1 << 24
MAGIC = b"IDSBITS1"
#: magic, bits an id, ids, blocks, documents, documents without a doc_id
TRAILER = "<8sIQQQQ"
#: Ids handed over in one batch when files are read.
BATCH_IDS = 1 << 21


def bits_for(vocabulary: int) -> int:
    """The fewest bits that hold the ids 0 to ``vocabulary`` - 1."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide fields, lowest bit first."""
    # Eight ids fill a whole number of bytes, so each of the eight always meets the same ones.
    eights = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    eights.reshape(-1)[:len(ids)] = ids
    packed = np.zeros((len(eights), bits), np.uint8)
    for k in range(8):
        for byte in range(k * bits // 8, (k * bits + bits + 7) // 8):
            shift = 8 * byte - k * bits
            moved = eights[:, k] >> np.uint64(shift) if shift >= 0 else eights[:, k] << np.uint64(-shift)
            packed[:, byte] |= moved.astype(np.uint8)
    return packed.tobytes()[:(len(ids) * bits + 7) // 8]


def unpack(data: bytes | memoryview, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on, as unsigned 32-bit integers."""
    at = (first + np.arange(count, dtype=np.int64)) * bits
    low = int(at[0]) >> 3 if count else 0
    part = np.frombuffer(data, np.uint8)[low:(int(at[-1]) + bits + 7) >> 3 if count else 0]
    padded = np.concatenate((part, np.zeros(8, np.uint8)))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[(at >> 3) - low].copy().view("<u8")[:, 0]
    return ((words >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


class TokenFile:
    """Random access to one file's content, which may be mapped memory."""

    def __init__(self, content: bytes | memoryview):
        self._data = memoryview(content)
        end = len(self._data) - 1 - struct.calcsize(TRAILER)
        magic, self.bits, self.n_ids, blocks, docs, self.n_unnamed = struct.unpack(TRAILER, self._data[end:-1])
        if magic != MAGIC:
            raise ValueError("not a token file")
        numbers = np.frombuffer(self._data[end - 8 * (blocks + 2 * docs):end], "<i8")
        self._blocks, self.starts, self.doc_ids = np.split(numbers, [blocks, blocks + docs])
        self.ends = np.append(self.starts[1:], self.n_ids)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; only the blocks they lie in are touched."""
        found = [np.empty(0, "<u4")]
        while start < stop:
            block, first = divmod(start, BLOCK_IDS)
            count = min(stop - start, BLOCK_IDS - first)
            found.append(unpack(self._data[self._blocks[block]:], self.bits, first, count))
            start += count
        return np.concatenate(found)

    def document(self, i: int) -> np.ndarray:
        """The ids of the file's ``i``-th document."""
        return self.ids(int(self.starts[i]), int(self.ends[i]))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every document, close it with ``end_id`` and write the ids to the new folder ``path``.

    Only ``doc_id`` (a whole number) and ``text`` are read.  A NULL or empty
    text is its end id alone.  Rows that share a doc_id follow one another in
    the order of their texts.  ``tokenizer`` is a tokenizer's JSON definition.
    The size of all texts sets the number of files, so a file stays far below
    the 2 GB that Spark reads as one value.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(tokenizer)
        bits, end = bits_for(max(tool.vocabulary, end_id + 1)), end_id.to_bytes(4, "little")
        starts, doc_ids, blocks = [], [], []
        unnamed = n_ids = written = 0
        waiting: list[bytes] = []
        size = 0

        def record(data: bytes) -> pa.RecordBatch:
            nonlocal written
            written += len(data) + 1
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["value"])

        for batch in batches:
            texts = ["" if t is None else t for t in batch["text"].to_pylist()]
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), tool.encode(texts, BLOCK_CHARACTERS)):
                ids += end
                starts.append(n_ids)
                doc_ids.append(doc_id or 0)
                unnamed += doc_id is None
                n_ids += len(ids) // 4
                waiting.append(ids)
                size += len(ids)
                if size >= 4 * BLOCK_IDS:
                    whole = np.frombuffer(b"".join(waiting), "<u4")
                    full = len(whole) - len(whole) % BLOCK_IDS
                    for at in range(0, full, BLOCK_IDS):
                        blocks.append(written)
                        yield record(pack(whole[at:at + BLOCK_IDS], bits))
                    waiting = [whole[full:].tobytes()]
                    size = len(waiting[0])
        if size:
            blocks.append(written)
            yield record(pack(np.frombuffer(b"".join(waiting), "<u4"), bits))
        if starts:
            numbers = np.array(blocks + starts + doc_ids, "<i8").tobytes()
            yield record(numbers + struct.pack(TRAILER, MAGIC, bits, n_ids, len(blocks), len(starts), unnamed))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(size // FILE_TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id", "text")
    # The writer hands a string's bytes on as they are.
    ordered.mapInArrow(encoded, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\n").text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: file (its number), position (in the file), doc_id, start (ids before it in the file), ids.

    ``ids`` is BINARY: little-endian unsigned 32-bit integers.
    """

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                file, number = TokenFile(content.as_buffer()), int(re.search(r"part-(\d+)", name)[1])
                at = 0
                while at < len(file.starts):
                    base = int(file.starts[at])
                    to = max(at + 1, int(np.searchsorted(file.ends, base + BATCH_IDS, "right")))
                    ids = file.ids(base, int(file.ends[to - 1])).tobytes()
                    spans = zip((4 * (file.starts[at:to] - base)).tolist(), (4 * (file.ends[at:to] - base)).tolist())
                    places = np.arange(at, to)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(to - at, number)), pa.array(places),
                        pa.array(file.doc_ids[at:to], mask=places < file.n_unnamed), pa.array(file.starts[at:to]),
                        pa.array([ids[s:e] for s, e in spans], pa.binary()),
                    ], ["file", "position", "doc_id", "start", "ids"])
                    at = to

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
    return files.mapInArrow(opened, "file long, position long, doc_id long, start long, ids binary")
