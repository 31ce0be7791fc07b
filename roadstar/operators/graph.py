"""Connected components of a link table, computed without gathering any component.

The links are rewritten, round by round, towards stars: first every node's
larger neighbours are tied to its smallest neighbour, then its smaller ones
are.  Both steps are a minimum per node (combined before the shuffle) and one
join, so a node with very many links is an ordinary skewed join, and chains
shorten by a constant factor each round.  Each round is written to shared
storage and read back, which keeps plans short and lets a job that loses an
executor repeat one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _tie_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least")
    )
    return both.join(least, "node").where("other > node").select(
        F.col("other").alias("hi"), F.col("least").alias("lo")
    ).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").where("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of node ids).

    ``component`` is the smallest node id reachable.  Links with a NULL end and
    self-links are ignored, repeated links count once; a node without links is
    not returned.  ``work_dir`` is an unused folder on shared storage.
    """
    spark = links.sparkSession
    a, b = (F.col(c) for c in links.columns)
    step = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        a.isNotNull() & b.isNotNull() & (a != b)
    ).distinct()
    seen, turn = None, 0
    while True:
        path = f"{work_dir}/links-{turn}"
        step.write.parquet(path)
        written = spark.read.parquet(path)
        state = written.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
        ).first()
        if state == seen:
            break
        seen, turn = state, turn + 1
        step = _tie_smaller(_tie_larger(written))
    roots = written.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return written.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
