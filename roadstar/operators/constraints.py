"""Constraint check of a built star before it is published.

Parquet tables enforce no keys, so the rules of the warehouse schema are
checked as aggregations: primary keys unique and not NULL, fact keys present
in their dimension, NOT NULL columns filled and text within its length limit.
Every rule is counted, zeros included, and the result is one small frame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.operators.star import Star
from roadstar.schemas import DIMENSION_TABLES, MAX_LENGTHS, NOT_NULL_COLUMNS, STAR_KEYS


def _rule_rows(table: str, counts: dict[str, F.Column], source: DataFrame) -> DataFrame:
    """One aggregation over ``source`` giving one (table, rule, violations) row per rule."""
    agg = source.agg(*[c.alias(f"_r{i}") for i, c in enumerate(counts.values())])
    pairs = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.coalesce(F.col(f"_r{i}"), F.lit(0)).cast("long").alias("violations"))
        for i, rule in enumerate(counts)
    ]))
    return agg.select(F.lit(table).alias("table_name"), pairs.alias("_p")).select(
        "table_name", "_p.rule", "_p.violations"
    )


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or also on another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    bad = F.sum(F.when(F.col(key).isNull() | (F.col("_c") > 1), F.col("_c")).otherwise(0))
    return _rule_rows(table, {f"pk:{key}": bad}, per_key)


def foreign_key_violations(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows whose non-null key is missing from the dimension.

    The fact is first reduced to one row per key value, so the anti-join
    moves members, not facts.  It is a merge join: random keys hardly compress,
    so a dimension takes many times its estimated size in memory and must not be broadcast.
    """
    per_key = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
    orphans = per_key.join(dim.select(key).hint("merge"), key, "left_anti")
    return _rule_rows("ft_sinistros", {f"fk:{key}": F.sum("_c")}, orphans)


def column_violations(df: DataFrame, table: str) -> DataFrame | None:
    """NOT NULL and maximum-length rules of one table, in one pass."""
    counts = {}
    for c in NOT_NULL_COLUMNS.get(table, []):
        counts[f"not_null:{c}"] = F.count_if(F.col(c).isNull())
    for c, limit in MAX_LENGTHS.get(table, {}).items():
        counts[f"max_length:{c}"] = F.count_if(F.char_length(F.col(c)) > F.lit(limit))
    return _rule_rows(table, counts, df) if counts else None


def check_constraints(star: Star) -> DataFrame:
    """(table_name, rule, violations) for every rule of the star's schema."""
    parts = []
    for table, df in star.tables.items():
        parts.append(primary_key_violations(df, table, STAR_KEYS[table]))
        cols = column_violations(df, table)
        if cols is not None:
            parts.append(cols)
    for table in DIMENSION_TABLES:
        parts.append(foreign_key_violations(star.ft_sinistros, star.dimensions[table], STAR_KEYS[table]))
    return reduce(DataFrame.unionByName, parts)
