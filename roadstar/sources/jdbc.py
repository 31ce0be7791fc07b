"""Writing the star to, and reading it back from, a relational database over JDBC.

Writes append each table in parallel batches from the executors; reads split
a table on a numeric key into ranges, one query per partition, so neither
direction passes the data through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.star import Star
from roadstar.schemas import STAR_KEYS, STAR_SCHEMAS


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "append", batch_size: int = 10000) -> None:
    """Write one table over JDBC, batching inserts on every partition."""
    props = {"batchsize": str(batch_size), **properties}
    df.write.jdbc(url, table, mode=mode, properties=props)


def write_star(star: Star, url: str, properties: dict[str, str], prefix: str = "",
               mode: str = "append") -> None:
    """Write the five star tables, dimensions first, then the fact."""
    for name, df in star.tables.items():
        write_table(df, url, prefix + name, properties, mode)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               key: str | None = None, partitions: int = 8) -> DataFrame:
    """Read one table, split into ``partitions`` ranges of ``key`` when given.

    The key's bounds come from one small aggregate query; the rows themselves
    are read by the executors, one range each.
    """
    if key is None:
        return spark.read.jdbc(url, table, properties=properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds.lo is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds.lo), upperBound=int(bounds.hi) + 1,
                           numPartitions=partitions, properties=properties)


def read_star(spark: SparkSession, url: str, properties: dict[str, str], prefix: str = "",
              partitions: int = 8) -> Star:
    """The five star tables read back, with the warehouse's column types."""
    tables = {}
    for name, schema in STAR_SCHEMAS.items():
        df = read_table(spark, url, prefix + name, properties, STAR_KEYS[name], partitions)
        tables[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return Star(**tables)
