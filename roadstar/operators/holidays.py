"""A hand-kept holiday calendar as (holiday, day) rows, and date tagging.

Calendar rows name a holiday and a window of days, both ends inclusive, that
may cross a year end.  Names are compared trimmed and lower-cased, so repeats
and stray spellings merge; rows without a last day are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_holiday(name: F.Column) -> F.Column:
    """Holiday name trimmed and lower-cased."""
    return F.lower(F.trim(name))


def holiday_days(windows: DataFrame) -> DataFrame:
    """One row per (holiday, day) inside some window of the calendar."""
    usable = windows.where(
        F.col("last_day").isNotNull() & F.col("first_day").isNotNull()
        & (F.col("first_day") <= F.col("last_day"))
    )
    days = usable.select(
        normalized_holiday(F.col("holiday")).alias("holiday"),
        F.explode(F.sequence("first_day", "last_day")).alias("day"),
    )
    return days.distinct()


def holidays_by_date(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per date of ``dates.data_completa``: sorted holidays covering it, and carnaval.

    The list per date is bounded by the number of holidays in the calendar.
    """
    tagged = dates.join(calendar, dates["data_completa"] == calendar["day"], "left")
    per_date = tagged.groupBy("data_completa").agg(F.array_sort(F.collect_set("holiday")).alias("holidays"))
    return per_date.select(
        "data_completa", "holidays", F.array_contains("holidays", "carnaval").alias("carnaval")
    )
