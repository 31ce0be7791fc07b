"""Accidents to expect on each highway in the coming months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.functions import highway_number

#: Ways to forecast a month, in the order that settles ties.
METHODS = ("media", "sazonal", "ano_anterior")


def monthly_counts(accidents: DataFrame) -> DataFrame:
    """(br, m, n): accidents per highway and month since year 0, months without any included.

    Months run from the first to the last of all highways; the last one is left
    out if the data end before it does.  Rows without a highway or date don't count.
    """
    month = F.year("data_completa") * 12 + F.month("data_completa") - 1
    dated = accidents.select(highway_number("br").alias("br"), month.alias("m"), "data_completa").dropna()
    seen = dated.groupBy("br", "m").agg(F.count(F.lit(1)).alias("n"), F.max("data_completa").alias("day"))
    day = F.max("day")
    span = seen.agg(F.min("m").alias("first"), (F.max("m") - F.when(day == F.last_day(day), 0).otherwise(1)).alias("last")).first()
    if span.first is None or span.first > span.last:
        return seen.select("br", "m", "n").limit(0)
    months = F.explode(F.sequence(F.lit(span.first), F.lit(span.last))).alias("m")
    return seen.select("br").distinct().select("br", months).join(seen, ["br", "m"], "left").select("br", "m", F.coalesce("n", F.lit(0)).alias("n"))


def expected_counts(counts: DataFrame, last: int, months: int) -> DataFrame:
    """(br, m, metodo, previsto) for the ``months`` months after month ``last``, from the counts until then.

    ``media`` is the mean of a highway's last twelve months, ``sazonal`` that mean
    times what the month of the year usually has on all highways against the
    average month, and ``ano_anterior`` the count of the same month a year before.
    """
    known = counts.where(F.col("m") <= last)
    usual = known.groupBy((F.col("m") % 12).alias("of_year")).agg(F.avg("n").alias("usual"))
    average = known.agg(F.avg("n")).scalar()
    means = known.where(F.col("m") > last - 12).groupBy("br").agg(F.avg("n").alias("media"))
    coming = means.select("*", F.explode(F.sequence(F.lit(last + 1), F.lit(last + months))).alias("m"))
    # Beyond a year, the latest known year repeats.
    same_month = F.col("m") - 12 * F.ceil((F.col("m") - last) / 12)
    before = known.select("br", F.col("m").alias("seen"), F.col("n").cast("double").alias("ano_anterior"))
    rows = coming.select("*", same_month.alias("seen"), (F.col("m") % 12).alias("of_year")).join(before, ["br", "seen"], "left").join(
        usual, "of_year", "left"
    ).withColumn("sazonal", F.col("media") * F.try_divide("usual", average))
    methods = F.array(*(F.struct(F.lit(name).alias("metodo"), F.col(name).alias("previsto")) for name in METHODS))
    return rows.select("br", "m", F.inline(methods)).where(F.col("previsto").isNotNull())


def monthly_forecast(accidents: DataFrame, work_dir: str, months: int = 12) -> DataFrame:
    """(br, ano, mes, metodo, previsto, erro_medio): accidents to expect per highway in the next ``months`` months.

    ``accidents`` are staged rows, one per accident.  Each highway uses the method
    of :func:`expected_counts` that came closest to its last twelve known months
    when it knew only those before; ``erro_medio`` is its mean absolute error
    there.  With too short a history for that it is NULL and the mean is used.
    ``work_dir`` is an unused folder on shared storage.

    All but the first count works on one row per highway and month.
    """
    spark = accidents.sparkSession
    monthly_counts(accidents).write.parquet(f"{work_dir}/counts")
    counts = spark.read.parquet(f"{work_dir}/counts")
    last = counts.agg(F.max("m")).first()[0] or 0
    error = F.avg(F.abs(F.col("previsto") - F.col("n"))).alias("erro_medio")
    tried = expected_counts(counts, last - 12, 12).join(counts, ["br", "m"]).groupBy("br", "metodo").agg(error)
    order = F.array_position(F.array(*map(F.lit, METHODS)), F.col("metodo"))
    best = tried.groupBy("br").agg(F.min(F.struct("erro_medio", order.alias("order"), "metodo")).alias("best"))
    return expected_counts(counts, last, months).join(best, "br", "left").where(
        F.col("metodo") == F.coalesce("best.metodo", F.lit(METHODS[0]))
    ).select(
        "br", F.floor(F.col("m") / 12).cast("int").alias("ano"), (F.col("m") % 12 + 1).cast("int").alias("mes"),
        "metodo", "previsto", "best.erro_medio",
    )
