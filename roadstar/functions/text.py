"""Column functions that read the raw text of accident files.

Every function maps a Column to a Column with built-in Spark expressions, so
they stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values a spreadsheet export writes for "missing"; together with the empty
# string they count as NULL, exactly as written (no trimming, case matters).
MISSING_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "n/a"]

# A plain decimal number: optional sign, digits, at most one dot.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True for the empty string or a missing-value token; NULL stays NULL.

    The tokens are searched in one text, as comparisons with each of them, in
    every column, make generated code too long for the JVM to compile.
    """
    return F.find_in_set(_col(c), F.lit(",".join(["", *MISSING_TOKENS]))) > 0


def null_if_missing(c: Column | str) -> Column:
    """NULL for NULL, the empty string and the missing-value tokens; else the text."""
    c = _col(c)
    return F.when(is_missing_token(c), F.lit(None).cast("string")).otherwise(c)


def parse_integer(c: Column | str, type_name: str = "int") -> Column:
    """Integer text (optional sign, digits) to a number; anything else is NULL.

    Out-of-range values are NULL too, because the cast is a ``try_cast``.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def parse_decimal_comma(c: Column | str) -> Column:
    """Kilometre text to double: every comma becomes a dot, then a plain decimal.

    ``12,5`` and ``12.5`` give 12.5; ``1.234,5``, ``abc``, ``nan``, ``12d`` and
    empty text give NULL.  The regular expression guards the cast, because
    Spark alone would accept ``12d`` and ``nan``.
    """
    dotted = F.regexp_replace(_col(c), ",", ".")
    return F.when(dotted.rlike(PLAIN_DECIMAL), dotted.try_cast("double"))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal with a comma or a dot as separator."""
    return F.regexp_replace(_col(c), ",", ".").rlike(PLAIN_DECIMAL)


def state_matches(c: Column | str, uf: str = "BA") -> Column:
    """True when the state text, upper-cased without trimming, equals ``uf``.

    Written as an ``IN`` over every letter-case spelling of the code, which is
    the same predicate but one the Parquet reader can push down; NULL gives NULL
    (a filter drops it).
    """
    uf = uf.upper()
    spellings = {""}
    for ch in uf:
        spellings = {s + v for s in spellings for v in {ch.upper(), ch.lower()}}
    return _col(c).isin(sorted(spellings))


def state_kept(c: Column | str, uf: str = "BA") -> Column:
    """Like :func:`state_matches` but false, not NULL, for a NULL state."""
    return F.coalesce(state_matches(c, uf), F.lit(False))


def highway_number(c: Column | str) -> Column:
    """Highway code text to its integer number.

    A plain decimal number is rounded to the nearest integer, ties to even, so
    ``116``, ``116.0`` and ``0116`` give 116 and ``020`` gives 20; other text
    (``BR-116``, tokens) and NULL give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), F.rint(c.try_cast("double")).try_cast("int"))


def highway_label(number: Column | str) -> Column:
    """``BR-`` followed by the number without zero padding; NULL stays NULL."""
    return F.concat(F.lit("BR-"), _col(number).cast("string"))


def km_text(km: Column | str) -> Column:
    """The location key text of a kilometre value.

    The shortest decimal text that reads back as the same double, with no
    exponent and no trailing ``.0``: 300.0 gives ``300``, 12.5 gives ``12.5``.
    Spark prints very large and very small values with an exponent; those go
    through a decimal, whose plain text is then trimmed of trailing zeros.
    """
    km = _col(km)
    text = km.cast("string")
    plain = F.regexp_replace(text, r"\.0$", "")
    via_decimal = F.regexp_replace(
        F.regexp_replace(km.try_cast("decimal(38,18)").cast("string"), r"0+$", ""),
        r"\.$",
        "",
    )
    return F.when(km.isNull(), F.lit(None).cast("string")).when(
        text.contains("E"), via_decimal
    ).otherwise(plain)
