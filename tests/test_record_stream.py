"""Micro-batches of the record stream."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadstar.schemas import RECORD_SCHEMA
from roadstar.sources.tables import new_run_dir
from roadstar.streaming.landing import start_staging_stream


def test_small_files_share_a_batch(spark):
    run = new_run_dir(spark, "stream-test")
    made = {"id": F.col("n").cast("string"), "uf": F.lit("BA"), "data_inversa": F.lit("2020-01-02")}
    rows = spark.range(12, numPartitions=6).withColumnRenamed("id", "n").select(*(
        made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA
    ))
    rows.write.parquet(f"{run}/landing")
    query = start_staging_stream(spark, f"{run}/landing", f"{run}/staging", f"{run}/checkpoint")
    query.awaitTermination()
    assert spark.read.parquet(f"{run}/staging").count() == 12
    assert [p.batchId for p in query.recentProgress if p.numInputRows] == [0]
