"""Label and ratio functions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.text import _col

CARNIVAL_LABEL = "Carnaval"
REST_LABEL = "Resto do Ano"


def rounded_ratio(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """num / den rounded to ``digits`` decimals, halves to even.

    100 times the quotient is rounded to the nearest integer with ties to even
    and scaled back, so 1/8 gives 0.12 and 203/200 gives 1.01.  A zero or NULL
    denominator gives NULL.
    """
    scale = float(10**digits)
    q = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    return F.rint(q * F.lit(scale)) / F.lit(scale)


def percent(num: Column | str, den: Column | str) -> Column:
    """100 * num / den, rounded as :func:`rounded_ratio`."""
    return rounded_ratio(_col(num).cast("double") * F.lit(100.0), den)


def whole_metres(km: Column | str) -> Column:
    """Kilometres as whole metres, halves away from zero."""
    return F.round(_col(km).cast("decimal(30,12)") * 1000).cast("long")


def period_label(flag: Column | str, label: str = CARNIVAL_LABEL) -> Column:
    """``label`` for a true flag; ``Resto do Ano`` for false or NULL."""
    return F.when(_col(flag), F.lit(label)).otherwise(F.lit(REST_LABEL))


def sum_or_zero(c: Column | str) -> Column:
    """Sum ignoring NULL, 0 when there is no value, as BIGINT."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast("long")
