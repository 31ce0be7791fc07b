"""The staging table: cleaned accident rows, partitioned by year.

Staging is a managed catalog table, so emptying it is Spark's own
``TRUNCATE TABLE``, which keeps the schema.  Appends bind columns by name and
always write the fixed staging schema, whatever columns the input carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.operators.upserts import merge_latest
from roadstar.schemas import STAGING_SCHEMA

#: Staging that takes corrections also keeps where and when each row landed.
VERSIONED_SCHEMA = T.StructType(STAGING_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def work_database(spark: SparkSession, location: str, name: str = "roadstar_work") -> str:
    """Create (if needed) a database whose managed tables live at ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def create_staging(spark: SparkSession, table: str, schema: T.StructType = STAGING_SCHEMA) -> str:
    """Create an empty staging table partitioned by ``ano`` if it is missing."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet PARTITIONED BY (ano)")
    return table


def staging_at(spark: SparkSession, table: str, location: str, schema: T.StructType = STAGING_SCHEMA) -> str:
    """A staging table whose rows are kept under ``location``, where later sessions find them again."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet PARTITIONED BY (ano) LOCATION '{location}'")
    # An empty write makes sure that the place exists.
    spark.createDataFrame([], schema).write.mode("append").partitionBy("ano").parquet(location)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return table


def conform_staging(df: DataFrame, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Exactly the staging columns and types; missing ones become typed NULLs."""
    present = set(df.columns)
    return df.select(*[
        F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_staging(df: DataFrame, table: str, schema: T.StructType = STAGING_SCHEMA) -> None:
    """Append rows to staging without deduplication, binding columns by name.

    Rows are gathered by year first, so a load adds few files a year; adaptive
    execution splits the large years.
    """
    conform_staging(df, schema).hint("rebalance", "ano").write.mode("append").format("parquet").partitionBy("ano").saveAsTable(table)


def merge_into_staging(incoming: DataFrame, table: str, work_dir: str) -> None:
    """Update or insert ``incoming`` by id in a staging table of ``VERSIONED_SCHEMA``.

    Each id keeps the row landed last.  Only the years that hold a row of these
    ids, before or after, are rewritten; all others keep their files.  The new
    years are complete in ``work_dir``, an unused folder on shared storage,
    before the table changes, and merging the same rows again completes a merge
    that broke off.
    """
    spark = incoming.sparkSession
    merge_latest(None, conform_staging(incoming, VERSIONED_SCHEMA)).write.parquet(f"{work_dir}/batch")
    batch = spark.read.parquet(f"{work_dir}/batch")
    ids = batch.select(F.col("id").alias("_id"))
    same = F.col("id").eqNullSafe(F.col("_id"))
    current = spark.table(table)
    held = current.join(ids, same, "left_semi").select("ano", F.lit(True).alias("held"))
    touched = held.union(batch.select("ano", F.lit(False))).distinct().collect()
    years = list({r.ano for r in touched})
    old = current.where(F.col("ano").isin(years))
    if any(r.held for r in touched):
        merged = old.join(ids, same, "left_anti").unionByName(merge_latest(old.join(ids, same, "left_semi"), batch))
    else:
        # The table has none of these ids, so the batch's rows are the latest already.
        merged = old.unionByName(batch)
    merged.hint("rebalance", "ano").write.partitionBy("ano").parquet(f"{work_dir}/years")
    if not years:
        return
    rewritten = spark.read.schema(current.schema).parquet(f"{work_dir}/years")
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rewritten.select(*current.columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, before)
    # A year whose last accident moved away has no new rows that would replace the old ones.
    for year in set(years) - {r.ano for r in rewritten.select("ano").distinct().collect()}:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (ano = {year})")


def truncate_staging(spark: SparkSession, table: str) -> None:
    """Empty staging, keeping its schema; no other table is touched."""
    spark.sql(f"TRUNCATE TABLE {table}")


def read_staging(spark: SparkSession, table: str, schema: T.StructType = STAGING_SCHEMA) -> DataFrame:
    """Staging rows in the fixed column order."""
    return spark.table(table).select(*schema.fieldNames())
