"""Dimension members of the accident star and their surrogate keys.

Each dimension is a ``distinct`` over attributes derived from staging, which
Spark plans as a partial aggregation on every input split followed by one
shuffle of the (few) distinct members.  Keys are hashes of the attributes
(see :mod:`roadstar.functions.keys`).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import canonical_time, highway_number, km_text, member_key
from roadstar.schemas import STAR_SCHEMAS


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension derives its attributes from a staged row."""

    table: str
    key: str
    attributes: Callable[[], list[Column]]
    # Join columns the partial-key load compares, a subset of the attributes.
    partial: tuple[str, ...]

    @property
    def attribute_names(self) -> list[str]:
        return [f.name for f in STAR_SCHEMAS[self.table].fields if f.name != self.key
                and f.name not in _NEVER_LOADED.get(self.table, ())]


_NEVER_LOADED = {"dm_local": ("regional", "delegacia", "uop", "latitude", "longitude")}


def _time() -> list[Column]:
    return [
        F.col("data_completa"), F.col("ano"), F.col("mes"), F.col("dia_semana"),
        canonical_time(F.col("horario")).alias("horario"), F.col("turno"),
        F.col("flag_carnaval"),
    ]


def _location() -> list[Column]:
    return [
        F.col("uf"), highway_number(F.col("br")).alias("br"),
        km_text(F.col("km")).alias("km"), F.col("municipio"),
    ]


def _conditions() -> list[Column]:
    return [
        F.col("fase_dia"), F.col("condicao_metereologica").alias("condicao_tempo"),
        F.col("tipo_pista"), F.col("tracado_via"), F.col("uso_solo"), F.col("sentido_via"),
    ]


def _cause() -> list[Column]:
    return [
        F.col("causa_acidente").alias("causa_base"), F.col("tipo_acidente"),
        F.col("classificacao_acidente").alias("classificacao"),
    ]


DIMENSIONS: dict[str, DimensionSpec] = {
    "dm_tempo": DimensionSpec("dm_tempo", "sk_tempo", _time, ("data_completa", "horario")),
    "dm_local": DimensionSpec("dm_local", "sk_local", _location, ("br", "km", "municipio")),
    "dm_condicoes": DimensionSpec(
        "dm_condicoes", "sk_condicoes", _conditions,
        ("fase_dia", "condicao_tempo", "tipo_pista", "tracado_via"),
    ),
    "dm_causa": DimensionSpec(
        "dm_causa", "sk_causa", _cause, ("causa_base", "tipo_acidente", "classificacao")
    ),
}


def member_attributes(staged: DataFrame, table: str) -> DataFrame:
    """One row per staged row with the dimension's attributes, not distinct."""
    return staged.select(*DIMENSIONS[table].attributes())


def conform(members: DataFrame, table: str) -> DataFrame:
    """Add never-loaded columns as typed NULLs and order columns as the schema."""
    schema = STAR_SCHEMAS[table]
    present = set(members.columns)
    return members.select(*[
        F.col(f.name).cast(f.dataType) if f.name in present
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def with_member_key(members: DataFrame, table: str) -> DataFrame:
    """Add the dimension's surrogate key as a hash of its attributes."""
    spec = DIMENSIONS[table]
    return members.withColumn(spec.key, member_key(*spec.attribute_names))


def build_dimension(staged: DataFrame, table: str) -> DataFrame:
    """Distinct members of one dimension over staged rows, NULL equal to NULL."""
    members = member_attributes(staged, table).distinct()
    return conform(with_member_key(members, table), table)


def dim_time(staged: DataFrame) -> DataFrame:
    """Time members: date, year, month, weekday, canonical time, shift, flag."""
    return build_dimension(staged, "dm_tempo")


def dim_location(staged: DataFrame) -> DataFrame:
    """Location members: state text, highway number, km text, municipality."""
    return build_dimension(staged, "dm_local")


def dim_conditions(staged: DataFrame) -> DataFrame:
    """Road-condition members: light, weather, carriageway, geometry, land use, direction."""
    return build_dimension(staged, "dm_condicoes")


def dim_cause(staged: DataFrame) -> DataFrame:
    """Cause members: cause, accident type and severity class."""
    return build_dimension(staged, "dm_causa")


def null_safe_condition(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Equality of every named column, NULL equal to NULL."""
    cond = None
    for n in names:
        c = left[n].eqNullSafe(right[n])
        cond = c if cond is None else cond & c
    return cond


def missing_members(existing: DataFrame, incoming: DataFrame, names: list[str]) -> DataFrame:
    """Distinct incoming members that no existing row has, NULL equal to NULL.

    A ``left_anti`` join on null-safe equality, which Spark still plans as an
    equi-join (hash or sort-merge), so it scales with both sides.
    """
    inc = incoming.select(*names).distinct()
    ex = existing.select(*names)
    return inc.join(ex, null_safe_condition(inc, ex, names), "left_anti")


def insert_missing_members(existing: DataFrame, incoming: DataFrame, table: str) -> DataFrame:
    """Existing members unchanged plus incoming members they lack, with new keys.

    Existing keys never change.  New members get the attribute-hash key; the
    constraint check rejects the result should one equal a key already used.
    """
    spec = DIMENSIONS[table]
    names = spec.attribute_names
    new = with_member_key(missing_members(existing, incoming, names), table)
    return conform(existing, table).unionByName(conform(new, table))
