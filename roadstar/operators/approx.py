"""Approximate aggregates: bounded memory, one pass, mergeable sketches.

Each estimate is a Spark sketch aggregate, so partial sketches are built on
every input split and merged after the shuffle; memory per group is fixed by
the sketch size, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.functions import highway_number


def approx_distinct_ids_per_year(staged: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct ids per year from an HLL sketch (about 1.6% error at k=12)."""
    sketch = F.hll_sketch_agg("id", lg_config_k)
    return (
        staged.groupBy("ano").agg(sketch.alias("_s"))
        .select("ano", F.hll_sketch_estimate("_s").cast("double").alias("ids_estimados"))
        .orderBy("ano")
    )


def approx_km_quantiles(staged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th-percentile km per highway number.

    ``percentile_approx`` returns values whose rank is within
    1/``accuracy`` of the row count from the requested rank.
    """
    rows = staged.select(highway_number("br").alias("br"), "km").where(
        F.col("br").isNotNull() & F.col("km").isNotNull()
    )
    q = F.percentile_approx("km", [0.5, 0.9], accuracy)
    return rows.groupBy("br").agg(q.alias("_q")).select(
        "br", F.col("_q")[0].alias("km_p50"), F.col("_q")[1].alias("km_p90")
    )


def approx_top_causes(staged: DataFrame, k: int = 10, max_items: int = 10000) -> DataFrame:
    """Estimated k most frequent causes (exact text, NULL excluded) and counts.

    A frequent-items sketch tracking at most ``max_items`` values per split,
    merged across splits; one pass, bounded memory.
    """
    top = staged.where(F.col("causa_acidente").isNotNull()).agg(
        F.expr(f"approx_top_k(causa_acidente, {int(k)}, {int(max_items)})").alias("_t")
    )
    return top.select(F.explode("_t").alias("_e")).select(
        F.col("_e.item").alias("causa_acidente"), F.col("_e.count").cast("double").alias("qtd_estimada")
    )
