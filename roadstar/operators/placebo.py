"""Holiday windows against equally long stretches of the same weekdays in their year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.functions import CARNIVAL_WINDOWS


def placebo_test(staged: DataFrame, windows: dict[int, tuple[str, str]] = CARNIVAL_WINDOWS) -> DataFrame:
    """Per year: accidents in its window, like windows, their mean, those with as many accidents, and the share of such.

    A placebo window starts on the same weekday, is as long, lies in the year
    and shares no day with the holiday.  Only windows between the first and
    the last date of ``staged`` count; a day without accidents counts as zero.
    Rows are counted per date first, so all else is as small as the calendar.
    """
    spark = staged.sparkSession
    days = staged.groupBy("data_completa").agg(F.count(F.lit(1)).alias("n"))
    first_seen, last_seen = (days.agg(f("data_completa")).scalar() for f in (F.min, F.max))
    holidays = spark.createDataFrame(
        [(year, *map(dt.date.fromisoformat, ends)) for year, ends in windows.items()], "ano int, first_day date, last_day date"
    )
    length = F.datediff("last_day", "first_day")
    new_year = F.make_date("ano", F.lit(1), F.lit(1))
    same_weekday = F.date_add(new_year, F.pmod(F.datediff("first_day", new_year), F.lit(7)))
    starts = F.sequence(same_weekday, F.make_date("ano", F.lit(12), F.lit(31)), F.expr("INTERVAL 7 DAYS"))
    taken = holidays.select("*", F.explode(starts).alias("start")).withColumn("end", F.date_add("start", length)).where(
        (F.year("end") == F.col("ano")) & ((F.col("start") == F.col("first_day")) | (F.col("end") < F.col("first_day")) | (F.col("start") > F.col("last_day")))
    ).where((F.col("start") >= first_seen) & (F.col("end") <= last_seen))
    counted = taken.select("ano", "start", (F.col("start") == F.col("first_day")).alias("holiday"), F.explode(
        F.sequence("start", "end")
    ).alias("data_completa")).join(days, "data_completa", "left").groupBy("ano", "start", "holiday").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    )
    others = F.collect_list(F.when(~F.col("holiday"), F.col("n")))
    yearly = counted.groupBy("ano").agg(F.max(F.when(F.col("holiday"), F.col("n"))).alias("acidentes_carnaval"), others.alias("others"))
    size = F.size("others").cast("long")
    as_many = F.size(F.filter("others", lambda n: n >= F.col("acidentes_carnaval"))).cast("long")
    return yearly.where(F.col("acidentes_carnaval").isNotNull()).select(
        "ano", "acidentes_carnaval", size.alias("janelas"),
        F.try_divide(F.aggregate("others", F.lit(0).cast("long"), lambda a, n: a + n), size).alias("media_janelas"),
        as_many.alias("janelas_maiores"), ((as_many + 1) / (size + 1)).alias("valor_p"),
    )
