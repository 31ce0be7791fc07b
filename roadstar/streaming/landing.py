"""Streaming jobs over accident record files as they land in a folder.

Each job reads the landing folder as a file stream (oldest files first, a
bounded amount per micro-batch), applies the same cleaning rules as the batch
load and keeps its progress in a checkpoint folder, so a stopped job resumes
from the last committed micro-batch: no file is lost or counted twice.  Jobs
run with an ``availableNow`` trigger (process what has landed, then stop) or
any other trigger the caller passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstar.functions import carnival_flag, null_if_missing, parse_date, state_matches
from roadstar.operators.cleaning import stage_records
from roadstar.schemas import RECORD_SCHEMA
from roadstar.sources.staging import conform_staging


#: Bytes of the files in a micro-batch, enough to keep many cores busy however small each file is.
BATCH_SIZE = 4 << 30


def record_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed accident record files (Parquet) as a stream, oldest first.

    A micro-batch takes files of ``BATCH_SIZE`` together, or ``files_per_batch`` files if given.
    """
    limit = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(RECORD_SCHEMA).option(*limit).parquet(landing)


def _trigger(writer, available_now: bool, interval: str | None):
    if interval is not None:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True) if available_now else writer


def start_staging_stream(
    spark: SparkSession, landing: str, staging_path: str, checkpoint: str,
    files_per_batch: int | None = None, available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned rows of newly landed files to staging, partitioned by year.

    The Parquet file sink commits each micro-batch in its own log, so readers
    of ``staging_path`` see every landed row exactly once, however often the
    job was stopped and restarted.
    """
    rows = conform_staging(stage_records(record_stream(spark, landing, files_per_batch)))
    writer = (
        rows.writeStream.format("parquet").partitionBy("ano")
        .option("path", staging_path).option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def _append_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def start_counts_stream(
    spark: SparkSession, rows: DataFrame, keys: list[Column], updates_path: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Running accident and death counts per key, written as update batches.

    Deaths are summed from ``mortos`` when the rows carry it, else 0.  State
    is one row per key.  Each micro-batch appends the keys it changed,
    tagged with its batch id, to ``updates_path``; :func:`current_counts`
    reads the newest value of every key.  A replayed batch appends the same
    values again, which changes nothing.
    """
    deaths = F.sum("mortos") if "mortos" in rows.columns else F.lit(None)
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("qtd_acidentes"),
        F.coalesce(deaths, F.lit(0)).cast("long").alias("total_mortos"),
    )
    writer = (
        counts.writeStream.outputMode("update").foreachBatch(_append_updates(updates_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def current_counts(spark: SparkSession, updates_path: str, keys: list[str]) -> DataFrame:
    """The newest counts of every key from the update batches."""
    updates = spark.read.parquet(updates_path)
    latest = F.max_by(F.struct("qtd_acidentes", "total_mortos"), "batch_id")
    return updates.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.qtd_acidentes", "_v.total_mortos")


def daily_count_rows(spark: SparkSession, landing: str, cutoff_days: int | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Staged rows of the stream; with a cutoff, rows landing too late are dropped.

    A row is too late when its file landed more than ``cutoff_days`` days
    after midnight of its accident date.  The rule is decided per row from its
    own two times, so the result does not depend on micro-batch boundaries;
    the state (one row per accident date) is bounded by the calendar.
    """
    rows = stage_records(record_stream(spark, landing, files_per_batch), keep=("ingested_at",))
    if cutoff_days is not None:
        limit = F.col("data_completa").cast("timestamp") + F.make_interval(days=F.lit(cutoff_days))
        rows = rows.where(F.col("ingested_at") <= limit)
    return rows


def carnival_rows(spark: SparkSession, landing: str, uf: str = "BA", files_per_batch: int | None = None) -> DataFrame:
    """Raw rows of state ``uf`` dated inside a Carnival window, with their year."""
    stream = record_stream(spark, landing, files_per_batch)
    d = parse_date(null_if_missing(F.col("data_inversa")))
    return (
        stream.where(state_matches("uf", uf)).select(d.alias("d"))
        .where(carnival_flag("d")).select(F.year("d").alias("ano"))
    )
