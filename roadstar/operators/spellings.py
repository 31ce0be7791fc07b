"""One spelling for values that differ only in letter case or outer white space."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions.dates import WHITE_SPACE
from roadstar.operators.dimensions import DIMENSIONS, conform, with_member_key
from roadstar.operators.star import Star

#: Text columns of each dimension whose spellings are unified.
COLUMNS = {
    "dm_tempo": ("dia_semana",),
    "dm_local": ("uf", "municipio"),
    "dm_condicoes": tuple(DIMENSIONS["dm_condicoes"].attribute_names),
    "dm_causa": tuple(DIMENSIONS["dm_causa"].attribute_names),
}


def spelling_key(c: Column | str) -> Column:
    """What all spellings of a value have in common."""
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def chosen_spellings(star: Star) -> DataFrame:
    """(coluna, grafia, grafia_unificada, qtd_acidentes) for every spelling in the star.

    The spelling with the most facts is chosen, the first in code-point order
    among equals.  Facts are counted per member before they meet the members.
    Members are joined by merge joins here and in :func:`unify_spellings`: keys hardly
    compress, so a broadcast copy takes many times its estimated size on the driver.
    """
    found = []
    for table, columns in COLUMNS.items():
        key = DIMENSIONS[table].key
        facts = star.ft_sinistros.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("coluna"), F.col(c).alias("grafia")) for c in columns)))
        members = star.dimensions[table].join(facts.hint("merge"), key, "left").select("n", values.alias("v"))
        found.append(members.where("v.grafia IS NOT NULL").groupBy("v.coluna", "v.grafia").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")))
    counted = reduce(DataFrame.unionByName, found).withColumn("common", spelling_key("grafia"))
    best = counted.groupBy("coluna", "common").agg(F.min(F.struct(-F.col("n"), "grafia"))["grafia"].alias("grafia_unificada"))
    return counted.join(best, ["coluna", "common"]).select("coluna", "grafia", "grafia_unificada", F.col("n").alias("qtd_acidentes"))


def unify_spellings(star: Star, spellings: DataFrame) -> Star:
    """The star with each value in its chosen spelling, members that became equal merged, and facts pointed to them.

    A member's key follows from its attributes, so merged members agree on it
    and later loads find it.  Facts keep their keys and measures.
    """
    changed = spellings.where("grafia != grafia_unificada")
    facts, dimensions = star.ft_sinistros, {}
    for table, columns in COLUMNS.items():
        key, members = DIMENSIONS[table].key, star.dimensions[table].withColumnRenamed(DIMENSIONS[table].key, "_old")
        for c in columns:
            new = changed.where(F.col("coluna") == c).select(F.col("grafia").alias(c), F.col("grafia_unificada").alias("_new"))
            members = members.join(new, c, "left").withColumn(c, F.coalesce("_new", c)).drop("_new")
        members = with_member_key(members, table)
        # Police units and coordinates come from one of the merged members.
        names = [c for c in members.columns if c not in ("_old", key)]
        dimensions[table] = conform(members.groupBy(key).agg(F.min_by(F.struct(*names), "_old").alias("_m")).select(key, "_m.*"), table)
        moved = members.where(F.col("_old") != F.col(key)).select("_old", F.col(key).alias("_new"))
        facts = facts.join(moved.hint("merge"), F.col(key) == F.col("_old"), "left").withColumn(key, F.coalesce("_new", key)).drop("_old", "_new")
    return Star(**dimensions, ft_sinistros=facts.select(*star.ft_sinistros.columns))
