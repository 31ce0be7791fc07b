"""Surrogate keys derived from member attributes.

A dimension member's key is a 63-bit hash of its attributes.  Each attribute
is written as ``length:value`` (``~`` for NULL) before hashing, so
``('a', NULL)`` and ``(NULL, 'a')`` give different keys.  Because the key is a
function of the attributes, the fact table computes its foreign keys from the
staged row itself: no lookup join and no shuffle, and a member keeps its key
however often the star is rebuilt.  Collisions are possible in principle and
are caught by the primary-key rule of the constraint check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadstar.functions.text import _col

_POSITIVE = 0x7FFFFFFFFFFFFFFF


def encode_attributes(*cols: Column | str) -> Column:
    """Unambiguous text encoding of a tuple of attributes, NULL included."""
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts.append(
            F.when(s.isNull(), F.lit("~")).otherwise(
                F.concat(F.length(s).cast("string"), F.lit(":"), s)
            )
        )
    return F.concat_ws("|", *parts)


def member_key(*cols: Column | str) -> Column:
    """Non-negative 63-bit key of a tuple of attributes (NULL equals NULL)."""
    return F.xxhash64(encode_attributes(*cols)).bitwiseAND(F.lit(_POSITIVE))


def filled_member_key(*cols: Column | str) -> Column:
    """:func:`member_key` of attributes that are not NULL, in less generated code."""
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts += [F.lit("|"), F.length(s).cast("string"), F.lit(":"), s]
    return F.xxhash64(F.concat(*parts[1:])).bitwiseAND(F.lit(_POSITIVE))
