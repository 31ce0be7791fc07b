"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A document's fingerprint is a bitwise majority over the hashes of its word
shingles.  Two fingerprints within ``radius`` bits agree on all but ``radius``
of any ``n`` slices of their bits, so every choice of the agreeing slices is a
bucket key and no close pair is missed.  Each distinct fingerprint enters the
search once, however many copies it has.  Buckets that hold many different
fingerprints are dealt anew by finer slices, whose buckets are small by
construction, so no task compares an unbounded group.

Inside buckets the comparison is bit-sliced: plane ``b`` holds bit ``b`` of
every fingerprint side by side, one shifted XOR compares each fingerprint with
a neighbour, and carry-save counters add up the differing bits of all of them
at once.  A block is left as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.llm.local_groups import merge_groups
from roadstar.operators.graph import connected_components

BITS = 64
HASH_SEED = 42
#: Shingles hashed before their bits are counted, which bounds memory for long texts.
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints a bucket of coarse slices may hold before it is dealt by finer ones.
BUCKET_ROWS = 1024
COARSE_SLICES, FINE_SLICES = 4, 13


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.

    Shingles count as often as they occur; a text with fewer words is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[at:at + SHINGLES_AT_ONCE].tolist(), ends[at:at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint BIGINT) per row of ``docs``; a NULL text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(hashed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def bucket_keys(fingerprint: Column, slices: int, radius: int) -> Column:
    """Array of (slots, part): the fingerprint with all but ``radius`` slices kept, for every choice."""
    cuts = [BITS * i // slices for i in range(slices + 1)]
    keys = []
    for kept in combinations(range(slices), slices - radius):
        mask = sum((1 << cuts[i + 1]) - (1 << cuts[i]) for i in kept)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        slots = sum(1 << i for i in kept) + (slices << 32)
        keys.append(F.struct(F.lit(slots).cast("long").alias("slots"), fingerprint.bitwiseAND(F.lit(signed)).alias("part")))
    return F.array(*keys)


def _as_int(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def close_groups(values: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first one of its group, linked within ``radius`` bits inside its bucket.

    ``bucket`` numbers the buckets; a bucket's rows are adjacent and larger
    buckets come first.
    """
    label = np.arange(len(values))
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [_as_int(bits[:, b]) for b in range(BITS)]
    counters = radius.bit_length() + 1
    for shift in range(1, len(values)):
        same = bucket[:-shift] == bucket[shift:]
        lanes = int(np.flatnonzero(same)[-1]) + 1 if same.any() else 0
        if not lanes:
            break
        open_lanes = _as_int(same[:lanes])
        within = (1 << lanes) - 1
        if lanes + shift < len(values):  # buckets too small for this shift are done
            planes = [p & ((1 << (lanes + shift)) - 1) for p in planes]
            values, bucket = values[:lanes + shift], bucket[:lanes + shift]
        count = [0] * counters
        for b, plane in enumerate(planes):
            carry = (plane ^ (plane >> shift)) & within
            for i in range(counters):
                count[i], carry = count[i] ^ carry, count[i] & carry
            if carry or b % 8 == 7:
                open_lanes &= ~(carry | _above(count, radius))
                if not open_lanes:
                    break
        if open_lanes:
            hit = np.frombuffer(open_lanes.to_bytes((lanes + 7) // 8, "little"), np.uint8)
            left = np.flatnonzero(np.unpackbits(hit, bitorder="little"))
            label = merge_groups(label, left, left + shift)
    return label


def _above(count: list[int], radius: int) -> int:
    """Lanes whose counter is greater than ``radius``."""
    above, equal = 0, -1
    for i in reversed(range(len(count))):
        if radius >> i & 1:
            equal &= count[i]
        else:
            above |= equal & count[i]
            equal &= ~count[i]
    return above


def close_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all of ``distinct.fingerprint`` within ``radius`` bits of one another.

    Chains of links stand for groups: a bucket gives one link per fingerprint
    at most, not one per pair.
    """

    def keyed(df: DataFrame, slices: int) -> DataFrame:
        return df.select("fingerprint", F.inline(bucket_keys(F.col("fingerprint"), slices, radius)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["members"]
            sizes = np.diff(lists.offsets.to_numpy())
            order = np.argsort(-sizes, kind="stable")
            members = lists.take(pa.array(order)).flatten().to_numpy().view(np.uint64)
            bucket = np.repeat(np.arange(len(order)), sizes[order])
            label = close_groups(members, bucket, radius)
            tied = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(members[tied].view(np.int64)), pa.array(members[label[tied]].view(np.int64))], ["a", "b"]
            )

    coarse = keyed(distinct, COARSE_SLICES)
    sizes = coarse.groupBy("slots", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = coarse.join(sizes, ["slots", "part"])
    crowded = met.where(F.col("n") > BUCKET_ROWS).select("fingerprint").distinct()
    rows = met.where(F.col("n") <= BUCKET_ROWS).select("fingerprint", "slots", "part").union(keyed(crowded, FINE_SLICES))
    buckets = rows.groupBy("slots", "part").agg(F.collect_list("fingerprint").alias("members"))
    return buckets.where(F.size("members") > 1).select("members").mapInArrow(compared, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, work_dir: str, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint BIGINT, component_id) per row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``radius`` (at most 3) bits apart.  Only ``doc_id`` and ``text`` are read.  Empty, NULL
    and white-space texts share fingerprint 0 and are linked like any other;
    repeated rows are returned as often as they come; a row without a doc_id
    takes part and gets its group's smallest known id.  ``work_dir`` is an
    unused folder on shared storage.
    """
    if radius >= COARSE_SLICES:
        raise ValueError(f"radius must be below {COARSE_SLICES}, the number of slices of which one has to agree")
    spark = docs.sparkSession
    fingerprints(docs, shingle_words).write.parquet(f"{work_dir}/fingerprints")
    rows = spark.read.parquet(f"{work_dir}/fingerprints")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{work_dir}/distinct")
    distinct = spark.read.parquet(f"{work_dir}/distinct")
    linked = connected_components(close_links(distinct, radius), work_dir)
    classes = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, work_dir: str, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The rows of ``docs`` with one document left of every near-duplicate group: its smallest doc_id.

    All columns are kept.  Rows equal in doc_id and text are one document, of
    which the first as JSON stays.  A row without a doc_id can't be told from
    others and stays.
    """
    text_hash = F.xxhash64(docs["text"])
    # Different texts may share a doc_id, so both tell a document; ids are compared first.
    document = F.when(docs["doc_id"].isNotNull(), F.struct(docs["doc_id"].alias("_id"), text_hash.alias("_hash")))
    found = near_duplicates(docs.select(document.alias("doc_id"), "text"), work_dir, shingle_words, radius)
    # Both tables are written, so that Spark knows how small they are and needn't shuffle texts to meet them.
    found.where("doc_id != component_id").select("doc_id.*").distinct().write.parquet(f"{work_dir}/dropped")
    found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id.*").write.parquet(f"{work_dir}/repeated")
    dropped, repeated = (docs.sparkSession.read.parquet(f"{work_dir}/{name}") for name in ("dropped", "repeated"))

    def met(df: DataFrame, documents: DataFrame, how: str) -> DataFrame:
        return df.join(documents, (df["doc_id"] == documents["_id"]) & (F.xxhash64(df["text"]) == documents["_hash"]), how)

    left = met(docs, dropped, "left_anti")
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    merged = met(left, repeated, "left_semi").select(row.alias("row")).groupBy("row.doc_id", "row.text").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return met(left, repeated, "left_anti").unionByName(merged.select("row.*"))
