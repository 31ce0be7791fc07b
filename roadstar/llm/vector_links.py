"""Near-duplicate vectors by random-hyperplane hashing with exact verification.

The signs of a vector's products with random hyperplanes form its signature in
each of several tables; vectors at a small angle share a signature in some
table almost surely.  Vectors that share one are compared exactly.  The number
of hyperplanes follows the number of vectors, so buckets stay about equally
large, and the number of tables follows from the chance to miss a pair right
at the threshold.

Equal vectors are compared once, weighted by their number.  A crowded bucket
is cut into blocks and each pair of blocks is a group of its own.  A pair that
meets in several tables counts in the first.  Groups return a count and one
link per vector, never their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.local_groups import merge_groups
from roadstar.operators.graph import connected_components

#: Vectors that a bucket holds on average, and those that one block of it holds at most, about.
BUCKET_ROWS, BLOCK_ROWS = 512, 2048
#: Chance to miss a pair whose cosine is just the threshold; closer pairs are missed far more rarely.
MISSED = 1e-4
SEED = 20
#: Rows of a group compared at once with all the others.
SLAB_ROWS = 256


def plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes a table and tables for so many different vectors."""
    bits = min(30, max(1, math.ceil(math.log2(max(vectors, 2) / BUCKET_ROWS))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared < 1 else 1


def signatures(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One number below 2**bits per vector and table; the same for the same dimensions everywhere."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).normal(size=(vectors.shape[1], tables * bits))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs @ (1 << np.arange(bits))).astype(np.int32)


def linked(vectors: np.ndarray, marks: np.ndarray, copies: np.ndarray, block: np.ndarray, table: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector its links and its group among the rows of one bucket's pair of blocks.

    Links weigh as much as the other vector has copies.  Rows of two blocks are
    compared across, rows of a single block all with one another.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    across = block.min() != block.max()
    links, label = np.zeros(len(unit), np.int64), np.arange(len(unit))
    for at in range(0, len(unit), SLAB_ROWS):
        left, right = np.nonzero(unit[at:at + SLAB_ROWS] @ unit[at:].T >= threshold)
        left, right = left + at, right + at
        new = (left < right) & (~(marks[left, :table] == marks[right, :table]).any(1) if table else True)
        if across:
            new &= block[left] != block[right]
        left, right = left[new], right[new]
        links += np.bincount(left, copies[right], len(unit)).astype(np.int64) + np.bincount(right, copies[left], len(unit)).astype(np.int64)
        label = merge_groups(label, left, right)
    return links, label


def vector_links(vectors: DataFrame, work_dir: str, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine, in double precision, is at least
    ``threshold``.  n_links counts the other rows linked directly, copies
    included; component_id is the smallest vec_id reachable over links; kept
    marks the row that stands for its component.  A row links with nothing if
    its embedding is NULL, empty, all zero or holds a NULL or a number that
    isn't finite, or if it has no vec_id; nor do vectors of different lengths.
    ``work_dir`` is an unused folder on shared storage.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    rows = vectors.select("vec_id", "embedding")
    rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).write.parquet(f"{work_dir}/different")
    different = spark.read.parquet(f"{work_dir}/different")
    bits, tables = plan(different.count(), threshold)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                found = signatures(part["embedding"].flatten().to_numpy().astype(np.float64).reshape(-1, size), bits, tables)
                marks = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * tables, pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, marks], [*part.schema.names, "marks"])

    def compared(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, n = group["first_id"].to_numpy(), len(group)
        values = group["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(n, -1)
        marks = group["marks"].combine_chunks().flatten().to_numpy().reshape(n, -1)
        links, label = linked(values, marks, group["copies"].to_numpy(), group["block"].to_numpy(), group["bucket_table"][0].as_py(), threshold)
        found = links > 0
        return pa.table({"vector": ids[found], "links": links[found], "peer": ids[label[found]]})

    columns = ", ".join(f"{c} {kind}" for c, kind in different.dtypes)
    hashed = different.mapInArrow(marked, f"{columns}, marks array<int>")
    keyed = hashed.select("*", F.size("embedding").alias("dimensions"), F.posexplode("marks").alias("bucket_table", "mark"))
    bucket = ["dimensions", "bucket_table", "mark"]
    sizes = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK_ROWS))
    placed = keyed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    # A group of two blocks compares across them; a block's own pairs are compared where both are the same.
    kind = different.schema["first_id"].dataType.simpleString()
    pairs.groupBy(*bucket, "low", "high").applyInArrow(compared, f"vector {kind}, links long, peer {kind}").write.parquet(f"{work_dir}/links")
    links = spark.read.parquet(f"{work_dir}/links")
    groups = connected_components(links.select("vector", "peer"), work_dir)
    counts = links.groupBy("vector").agg(F.sum("links").alias("links"))
    classes = different.join(counts, F.col("first_id") == F.col("vector"), "left").join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("embedding").alias("_same"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    known = rows.where(usable).join(classes, F.col("embedding") == F.col("_same")).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return known.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
