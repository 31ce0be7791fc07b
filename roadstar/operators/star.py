"""The accident star: four dimensions and one fact table, kept together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadstar.operators.dimensions import build_dimension
from roadstar.operators.facts import build_fact, build_partial_fact
from roadstar.schemas import DIMENSION_TABLES


@dataclass(frozen=True)
class Star:
    """The five star tables as DataFrames (lazy plans or tables read back)."""

    dm_tempo: DataFrame
    dm_local: DataFrame
    dm_condicoes: DataFrame
    dm_causa: DataFrame
    ft_sinistros: DataFrame

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in DIMENSION_TABLES}

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {**self.dimensions, "ft_sinistros": self.ft_sinistros}

    def register_views(self, spark: SparkSession, prefix: str = "") -> None:
        """Register each table as a temporary view named after it."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(prefix + name)


def build_star(staged: DataFrame) -> Star:
    """Dimensions and full-key fact over staged rows; one fact per staged row."""
    dims = {t: build_dimension(staged, t) for t in DIMENSION_TABLES}
    return Star(**dims, ft_sinistros=build_fact(staged))


def build_partial_star(staged: DataFrame) -> Star:
    """The same dimensions with the fact built from partial join keys."""
    dims = {t: build_dimension(staged, t) for t in DIMENSION_TABLES}
    return Star(**dims, ft_sinistros=build_partial_fact(staged, dims))
