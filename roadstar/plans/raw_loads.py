"""Loading raw landing files into staging, with a per-file report and resume.

Files lacking ``data_inversa`` or ``horario`` are rejected and load nothing; a
file without ``uf`` loads unfiltered; every other rule is the one for accident
records (:func:`roadstar.operators.cleaning.stage_records`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions import carnival_flag, null_if_missing, parse_date, state_matches
from roadstar.operators.cleaning import stage_records
from roadstar.plans.warehouse import add_to_warehouse, fits_schema
from roadstar.schemas import FILE_STAGING_SCHEMA
from roadstar.sources.csv_folder import folder_label, write_folder_lines
from roadstar.sources.landing import (
    bind_lines,
    file_headers,
    landing_files,
    landing_lines,
)
from roadstar.sources.staging import append_staging

LOG_SCHEMA = "run_id bigint, file_path string, started_at timestamp_ntz, finished_at timestamp_ntz, status string"


def bound_landing_lines(lines: DataFrame, folder: str = "dados",
                        headers: DataFrame | None = None) -> DataFrame:
    """Data lines of the landing files bound to the raw columns, with file flags.

    ``headers`` is :func:`file_headers`' output, computed here when not given.
    """
    landing = landing_lines(lines, folder)
    headers = file_headers(landing, folder) if headers is None else headers
    return bind_lines(landing, headers)


def stage_bound_lines(bound: DataFrame, uf: str = "BA") -> DataFrame:
    """Staging rows (plus ``source_file``) from bound lines of non-rejected files."""
    usable = bound.where(~F.col("_rejected"))
    state_filter = (~F.col("_has_uf")) | state_matches("uf", uf)
    return stage_records(usable, uf, keep=["source_file"], state_filter=state_filter)


def stage_landing_files(lines: DataFrame, folder: str = "dados", uf: str = "BA",
                        headers: DataFrame | None = None) -> DataFrame:
    """Staging rows of every landing file, each with the name of its file."""
    return stage_bound_lines(bound_landing_lines(lines, folder, headers), uf)


def load_report(lines: DataFrame, staged: DataFrame, folder: str = "dados",
                headers: DataFrame | None = None) -> DataFrame:
    """Per landing file: ``loaded``, ``empty`` or ``rejected``, and rows loaded.

    ``staged`` is the staged rows of those files, with ``source_file``;
    ``headers`` the files' headers, computed here when not given.
    """
    headers = file_headers(landing_lines(lines, folder), folder) if headers is None else headers
    headers = headers.select(
        "file_name", (F.size("missing_required") > 0).alias("_rejected")
    )
    counts = staged.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_n"))
    j = headers.join(counts, "file_name", "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    status = F.when(F.col("_rejected"), F.lit("rejected")).when(n == 0, F.lit("empty")).otherwise(F.lit("loaded"))
    return j.select(
        "file_name", status.alias("status"),
        F.when(F.col("_rejected"), F.lit(0).cast("long")).otherwise(n).alias("rows_loaded"),
    )


def carnival_raw_counts(lines: DataFrame, folder: str = "dados", uf: str = "BA") -> DataFrame:
    """Carnival accidents per year counted straight from the raw files.

    Files without a ``uf`` or a ``data_inversa`` column contribute nothing;
    repeated lines count each time.  Used to validate the warehouse.
    """
    bound = bound_landing_lines(lines, folder).where(F.col("_has_uf") & F.col("_has_date"))
    date = parse_date(null_if_missing(F.col("data_inversa")))
    rows = bound.where(state_matches("uf", uf)).select(date.alias("d")).where(carnival_flag("d"))
    return rows.groupBy(F.year("d").alias("ano")).agg(F.count(F.lit(1)).cast("long").alias("qtd_acidentes"))


def load_lines(lines: DataFrame, staging_table: str, work_dir: str, folder: str = "dados", uf: str = "BA") -> tuple[DataFrame, DataFrame]:
    """Append the landing files' rows to staging; return (this load's staged rows, per-file report).

    Headers and staged rows are written under ``work_dir``, an unused folder on
    shared storage: the files are parsed once, and Spark knows how small the
    headers are before it plans the join with the lines.
    """
    spark = lines.sparkSession
    file_headers(landing_lines(lines, folder), folder).write.parquet(f"{work_dir}/headers")
    headers = spark.read.parquet(f"{work_dir}/headers")
    stage_landing_files(lines, folder, uf, headers).write.parquet(f"{work_dir}/staged")
    staged = spark.read.parquet(f"{work_dir}/staged")
    append_staging(staged, staging_table, FILE_STAGING_SCHEMA)
    return staged, load_report(lines, staged, folder, headers)


def load_folder(spark: SparkSession, folder: str, staging_table: str, work_dir: str,
                uf: str = "BA") -> DataFrame:
    """Load a landing folder of CSV files into staging; return the per-file report.

    The folder's ``*.csv`` files are read into a lines table under
    ``work_dir``, cleaned into staging rows (each with its file name) and
    appended to ``staging_table``.  The report counts this load's rows only.
    """
    lines = write_folder_lines(spark, folder, f"{work_dir}/lines")
    return load_lines(lines, staging_table, work_dir, folder_label(folder), uf)[1]


def load_warehouse(lines: DataFrame, staging_table: str, root: str, work_dir: str, folder: str = "dados") -> DataFrame:
    """Take landing files into a lasting warehouse; return the per-file report.

    All staged rows go to ``staging_table``.  Those that fit the star's length
    limits are added to the star published under ``root``; the others are set
    aside in ``work_dir``/set_aside.
    """
    staged, report = load_lines(lines, staging_table, work_dir, folder)
    staged.where(~fits_schema()).write.parquet(f"{work_dir}/set_aside")
    add_to_warehouse(staged.where(fits_schema()), root)
    return report


def committed_files(runs: DataFrame) -> DataFrame:
    """Files some earlier attempt committed (failed or stopped ones wrote nothing)."""
    return runs.where(F.col("status") == F.lit("committed")).select("file_path").distinct()


def _has_rows_of(spark: SparkSession, staging_table: str, file_name: str) -> bool:
    return spark.table(staging_table).where(F.col("source_file") == F.lit(file_name)).limit(1).count() > 0


def resume_load(
    spark: SparkSession,
    lines: DataFrame,
    runs: DataFrame,
    staging_table: str,
    log_path: str,
    work_path: str,
    folder: str = "dados",
    uf: str = "BA",
) -> list[str]:
    """Load the landing files no earlier run committed, one commit per file.

    The rows of all pending files are parsed and cleaned in one distributed
    job and written to ``work_path``, partitioned by file.  Then each file, in
    load order, is appended to staging from its own partition and its attempt
    (run id, times, status) is appended to the log at ``log_path``, so a stop
    loses at most the file in progress.  A file whose last attempt stopped
    without a status may have stopped between its append and its log entry:
    if staging already holds its rows it is logged as committed, not loaded
    again.  Returns the files loaded or so recovered.
    """
    pending = landing_files(lines, folder).join(committed_files(runs), "file_path", "left_anti")
    # One row per file: the load order and stopped attempts are file metadata.
    order = [(r.file_path, r.file_name) for r in pending.orderBy("load_order").collect()]
    last_status = runs.groupBy("file_path").agg(
        F.max_by(F.col("status"), F.struct("started_at", "run_id")).alias("status")
    )
    stopped = {r.file_path for r in last_status.where(F.col("status").isNull()).collect()}
    if not order:
        return []
    names = pending.select(F.col("file_name").alias("source_file"))
    bound = bound_landing_lines(lines, folder).join(names, "source_file", "left_semi")
    stage_bound_lines(bound, uf).write.partitionBy("source_file").parquet(work_path)
    prepared = spark.read.schema(FILE_STAGING_SCHEMA).parquet(work_path)
    last = runs.agg(F.max("run_id")).first()[0]
    run_id = int(last or 0) + 1
    done = []
    for path, name in order:
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        status = "failed"
        try:
            if path in stopped and _has_rows_of(spark, staging_table, name):
                status = "committed"
                done.append(path)
                continue
            append_staging(prepared.where(F.col("source_file") == F.lit(name)), staging_table,
                           FILE_STAGING_SCHEMA)
            status = "committed"
            done.append(path)
        finally:
            finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            entry = spark.createDataFrame([(run_id, path, started, finished, status)], LOG_SCHEMA)
            entry.coalesce(1).write.mode("append").parquet(log_path)
    return done
