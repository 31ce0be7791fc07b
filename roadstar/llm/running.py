"""Running totals within groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_start(df: DataFrame, group: str, bin: Column, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    ``bin`` cuts a group into consecutive ranges of ``order`` (a smaller bin
    holds smaller rows).  Totals per bin are summed first, so a task sorts one
    bin, not a whole group, and only one row per bin takes part in the sum
    over bins.  ``group`` must not be NULL; ``order`` must be total for the
    result to be repeatable.
    """
    binned = df.withColumn("_bin", bin)
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bases = binned.groupBy(group, "_bin").agg(F.sum(value).alias("_sum")).select(
        group, "_bin", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")
    )
    inside = Window.partitionBy(group, "_bin").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return binned.join(bases, [group, "_bin"]).withColumn(
        name, F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    ).drop("_bin", "_base")
