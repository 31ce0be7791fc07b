"""A landing folder of raw CSV files, read by Spark into a table of lines.

The raw-file pipeline (:mod:`roadstar.sources.landing`) works on a table of
(file_path, line_no, content bytes).  This module builds that table from a
folder of files: Spark's text source splits every file on line breaks, in
parallel and across file blocks, keeping each line's bytes untouched whatever
the file's encoding.  Exact line numbers come from the position of each line
inside its file block plus the number of lines in the blocks before it; only
one row per file block is ever aggregated, so no file is gathered into one
task.

The text source drops a UTF-8 byte-order mark at the start of a file, so such
a file's encoding is still detected from its bytes but its mark is not seen.
The glob ``*.csv`` takes exactly the landing files: ``.csv`` in lower case,
directly inside the folder.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def folder_label(folder: str) -> str:
    """The folder's own name, used as the prefix of every file path."""
    return folder.rstrip("/").rsplit("/", 1)[-1]


def write_folder_lines(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Read every landing file of ``folder`` into a lines table at ``target``.

    Returns the table read back: file_path (``<folder name>/<file name>``),
    line_no (1-based, the header is line 1) and content (the line's bytes).
    """
    label = folder_label(folder)
    raw = spark.read.text(f"{folder.rstrip('/')}/*.csv").select(
        F.concat(F.lit(label + "/"), F.col("_metadata.file_name")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").cast("binary").alias("content"),
    )
    # The positions are fixed by writing them once; later steps read them back.
    raw.write.parquet(f"{target}/positions")
    pos = spark.read.parquet(f"{target}/positions")
    blocks = pos.groupBy("file_path", "block").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("lines")
    )
    before = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "block", "first_pos",
        F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("offset"),
    )
    lines = pos.join(offsets, ["file_path", "block"]).select(
        "file_path",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        "content",
    )
    lines.write.parquet(f"{target}/lines")
    return spark.read.parquet(f"{target}/lines")
