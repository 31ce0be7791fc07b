"""Corrections merged into an existing staging table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from roadstar.sources import staging
from roadstar.sources.staging import (
    VERSIONED_SCHEMA, append_staging, create_staging, merge_into_staging, read_staging, truncate_staging, work_database,
)
from roadstar.sources.tables import new_run_dir, shared_root, unique_name


def _table(spark, name):
    db = work_database(spark, f"{shared_root(spark)}/roadstar/{name}", name)
    return create_staging(spark, f"{db}.staging", VERSIONED_SCHEMA)


def _rows(spark, *rows):
    """Made-up accidents: (id, year, deaths, day on which the row landed)."""
    landed = [(i, y, m, "a.csv", 1, datetime(2024, 1, day)) for i, y, m, day in rows]
    return spark.createDataFrame(landed, "id long, ano int, mortos int, source_file string, line_no long, ingested_at timestamp_ntz")


def _held(spark, table):
    return sorted((r.id or 0, r.ano, r.mortos) for r in spark.table(table).select("id", "ano", "mortos").collect())


def _files(spark, table, year):
    return {r[0] for r in spark.table(table).where(F.col("ano") == year).select(F.input_file_name()).collect()}


def test_corrections_replace_insert_and_move(spark):
    table = _table(spark, unique_name("staging_merge"))
    merge_into_staging(_rows(spark, (1, 2017, 0, 1), (2, 2018, 0, 1), (3, 2019, 0, 1), (4, 2019, 0, 1), (None, 2019, 7, 1)),
                       table, new_run_dir(spark, "merge-test"))
    untouched = _files(spark, table, 2017)
    # 2 leaves its year empty, 3 is corrected, an older version of 4 arrives late, 5 is new.
    batch = _rows(spark, (2, 2020, 1, 2), (3, 2019, 2, 2), (3, 2019, 9, 1), (4, 2019, 8, 1), (5, 2020, 3, 2), (None, 2019, 7, 1))
    batch = batch.withColumn("ingested_at", F.when(F.col("id") == 4, F.lit(datetime(2023, 1, 1)).cast("timestamp_ntz")).otherwise(F.col("ingested_at")))
    expected = [(0, 2019, 7), (1, 2017, 0), (2, 2020, 1), (3, 2019, 2), (4, 2019, 0), (5, 2020, 3)]
    for _ in range(2):
        merge_into_staging(batch, table, new_run_dir(spark, "merge-test"))
        assert _held(spark, table) == expected
    assert _files(spark, table, 2017) == untouched


def test_rows_of_new_accidents_are_reduced_once(spark, monkeypatch):
    existing, merge = [], staging.merge_latest
    monkeypatch.setattr(staging, "merge_latest", lambda old, rows: existing.append(old) or merge(old, rows))
    table = _table(spark, unique_name("staging_merge"))
    merge_into_staging(_rows(spark, (1, 2017, 0, 1)), table, new_run_dir(spark, "merge-test"))
    merge_into_staging(_rows(spark, (2, 2017, 5, 1), (2, 2017, 6, 2), (None, 2018, 7, 1)), table, new_run_dir(spark, "merge-test"))
    assert existing == [None, None]
    assert _held(spark, table) == [(0, 2018, 7), (1, 2017, 0), (2, 2017, 6)]


def test_merging_no_rows_changes_nothing(spark):
    table = _table(spark, unique_name("staging_merge"))
    merge_into_staging(_rows(spark), table, new_run_dir(spark, "merge-test"))
    assert _held(spark, table) == []
    merge_into_staging(_rows(spark, (1, 2017, 0, 1)), table, new_run_dir(spark, "merge-test"))
    merge_into_staging(_rows(spark), table, new_run_dir(spark, "merge-test"))
    assert _held(spark, table) == [(1, 2017, 0)]


def test_truncate_keeps_the_schema(spark):
    table = _table(spark, unique_name("staging_merge"))
    append_staging(_rows(spark, (1, 2017, 0, 1)), table, VERSIONED_SCHEMA)
    truncate_staging(spark, table)
    assert read_staging(spark, table, VERSIONED_SCHEMA).count() == 0
    assert read_staging(spark, table, VERSIONED_SCHEMA).schema.fieldNames() == VERSIONED_SCHEMA.fieldNames()
