"""Fact rows of the accident star.

Full keys (the default) give one fact per staged row.  Because dimension keys
are attribute hashes, each foreign key is computed from the staged row itself:
the fact is a narrow projection of staging, with no lookup join.

Partial keys join staging to each dimension on a subset of its attributes
with plain equality: NULLs match nothing, so such rows vanish, and a row is
repeated once per matching member.  That fact table is kept to measure how far
a load keyed this way inflates the counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import member_key
from roadstar.functions.keys import filled_member_key
from roadstar.operators.dimensions import DIMENSIONS
from roadstar.schemas import DIMENSION_TABLES, FT_SINISTROS

MEASURES = {
    "qtd_pessoas": "pessoas",
    "qtd_mortos": "mortos",
    "qtd_feridos": "feridos",
    "qtd_veiculos": "veiculos",
    "qtd_ilesos": "ilesos",
}
FACT_COLUMNS = FT_SINISTROS.fieldNames()


def _measures() -> list[Column]:
    return [F.col("id").alias("id_original")] + [F.col(s).alias(m) for m, s in MEASURES.items()]


def fact_row_key(offset: int | Column = 0) -> Column:
    """A key unique per fact row, above ``offset``.

    ``monotonically_increasing_id`` is unique across partitions without any
    coordination; it is fixed when the fact is written and never compared by
    value.
    """
    off = offset if isinstance(offset, Column) else F.lit(offset)
    return (F.monotonically_increasing_id() + off + F.lit(1)).cast("long")


def member_keys(staged: DataFrame) -> list[Column]:
    """The four foreign keys of a staged row, as attribute hashes."""
    keys = []
    for table in DIMENSION_TABLES:
        spec = DIMENSIONS[table]
        keys.append(member_key(*spec.attributes()).alias(spec.key))
    return keys


def build_fact(staged: DataFrame, key_offset: int | Column = 0) -> DataFrame:
    """One fact per staged row, linked to the members equal to its attributes."""
    rows = staged.select(*member_keys(staged), *_measures())
    return rows.select(fact_row_key(key_offset).alias("sk_sinistro"), *FACT_COLUMNS[1:])


def partial_attributes(staged: DataFrame) -> list[Column]:
    """The attributes of a staged row that partial keys compare, named after table and attribute."""
    found = []
    for table, spec in DIMENSIONS.items():
        derived = dict(zip(spec.attribute_names, spec.attributes()))
        found += [derived[n].alias(f"_{table}_{n}") for n in spec.partial]
    return found


def partial_members(dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per dimension the number of members (``_n_<table>``) that share each partial key."""
    return {
        table: dims[table].groupBy(*(F.col(n).alias(f"_{table}_{n}") for n in spec.partial)).agg(F.count(F.lit(1)).alias(f"_n_{table}"))
        for table, spec in DIMENSIONS.items()
    }


def _partial_key(table: str, prefix: str = "") -> Column:
    """The attributes that partial keys compare, columns named ``prefix`` and attribute, as one hash."""
    return filled_member_key(*(prefix + n for n in DIMENSIONS[table].partial)).alias(f"_{table}")


def _filled(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows without NULL in the named columns."""
    return rows.where(reduce(and_, (F.col(n).isNotNull() for n in names)))


def build_partial_fact(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts joined on partial keys with plain equality.

    Each staged row pairs with every member that equals it on the partial
    columns (time: date and canonical time; location: highway number, km text
    and municipality; conditions: four of six attributes; cause: all three).
    Rows travel with a hash of these columns instead of their texts.  Times and
    locations are as many as rows, so neither side of their joins is broadcast.
    The attributes become columns before they are hashed, as a hash names each
    of them several times and would derive it anew each time.
    The conditions join, which multiplies rows, runs last.
    """
    derived = staged.select(*partial_attributes(staged), *_measures())
    compared = [f"_{t}_{n}" for t, spec in DIMENSIONS.items() for n in spec.partial]
    rows = _filled(derived, compared).select(*(_partial_key(t, f"_{t}_") for t in DIMENSIONS), "id_original", *MEASURES)
    for table in ["dm_tempo", "dm_local", "dm_causa", "dm_condicoes"]:
        spec = DIMENSIONS[table]
        members = _filled(dims[table], spec.partial).select(spec.key, _partial_key(table))
        rows = rows.join(members.hint("merge") if table in ("dm_tempo", "dm_local") else members, f"_{table}").drop(f"_{table}")
    return rows.select(fact_row_key().alias("sk_sinistro"), *FACT_COLUMNS[1:])
