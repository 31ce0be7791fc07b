"""Date and time-of-day column functions for accident records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.text import _col

# Carnival, Friday to Ash Wednesday, both ends inclusive, as the project keeps
# it by hand.  2022 was moved to April; no other year has a window.
CARNIVAL_WINDOWS = {
    2015: ("2015-02-13", "2015-02-18"),
    2016: ("2016-02-05", "2016-02-10"),
    2017: ("2017-02-24", "2017-03-01"),
    2018: ("2018-02-09", "2018-02-14"),
    2019: ("2019-03-01", "2019-03-06"),
    2020: ("2020-02-21", "2020-02-26"),
    2021: ("2021-02-12", "2021-02-17"),
    2022: ("2022-04-20", "2022-04-24"),
    2023: ("2023-02-17", "2023-02-22"),
    2024: ("2024-02-09", "2024-02-14"),
    2025: ("2025-02-28", "2025-03-05"),
}

# Shapes a raw date can take; each is then parsed strictly by its own pattern
# (``yy`` reads as 2000 + yy), so an impossible day gives NULL.
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_DMY4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_DMY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"

# Every character that counts as white space around a value.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

_TIME = r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"


def window_days(windows: dict[int, tuple[str, str]] = CARNIVAL_WINDOWS) -> list[dt.date]:
    """Every calendar day inside the windows, ends included."""
    days = []
    for first, last in windows.values():
        d, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
        while d <= end:
            days.append(d)
            d += dt.timedelta(days=1)
    return sorted(set(days))


def parse_date(c: Column | str) -> Column:
    """Raw accident date text to a DATE, each value read on its own.

    Outer white space is ignored.  ``yyyy-MM-dd``, ``d/M/yyyy`` and ``d/M/yy``
    (year 2000 + yy) are accepted, chosen by the shape of the text rather than
    by trying formats in turn; a day that does not exist (31/02/2015) and any
    other text give NULL.
    """
    s = F.btrim(_col(c), F.lit(WHITE_SPACE))
    return (
        F.when(s.rlike(_ISO), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(_DMY4), F.try_to_date(s, "d/M/yyyy"))
        .when(s.rlike(_DMY2), F.try_to_date(s, "d/M/yy"))
    )


def in_windows(date: Column | str, windows: dict[int, tuple[str, str]] = CARNIVAL_WINDOWS) -> Column:
    """True when the date is inside one of the windows; false for NULL.

    The days are passed as literals, which the optimizer turns into a hash set.
    """
    return F.coalesce(_col(date).isin(window_days(windows)), F.lit(False))


def carnival_flag(date: Column | str) -> Column:
    """True when the date lies in its year's Carnival window."""
    return in_windows(date, CARNIVAL_WINDOWS)


def day_shift(horario: Column | str, start: str = "06:00", end: str = "18:00") -> Column:
    """``Dia`` when start <= text < end in code-point order, else ``Noite``.

    A plain text comparison, so an unpadded ``6:30:00`` and
    a missing time are both ``Noite``.
    """
    h = _col(horario)
    return F.when((h >= F.lit(start)) & (h < F.lit(end)), F.lit("Dia")).otherwise(F.lit("Noite"))


def canonical_time(horario: Column | str) -> Column:
    """``H:mm`` or ``H:mm:ss`` with a valid hour, minute and second as ``HH:mm:ss``.

    ``6:30`` and ``06:30:00`` give ``06:30:00``; ``25:10:00``, ``xx:xx`` and
    NULL give NULL.  One pattern test checks the shape; the parts then come
    from a plain split on ``:``.
    """
    h = _col(horario)
    parts = F.split(h, ":")
    hour = F.get(parts, 0).try_cast("int")
    minute = F.get(parts, 1).try_cast("int")
    second = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    valid = h.rlike(_TIME) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(valid, F.format_string("%02d:%02d:%02d", hour, minute, second))


def iso_weekday(date: Column | str) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(_col(date)) + 1
