"""Profiles of the raw accident records: quality, repeats, re-sent ids, late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.functions import (
    canonical_time,
    encode_attributes,
    highway_number,
    is_decimal_text,
    is_missing_token,
    null_if_missing,
    parse_date,
    parse_decimal_comma,
)
from roadstar.functions.text import INTEGER_TEXT
from roadstar.operators.cleaning import with_all_raw_columns
from roadstar.schemas import COUNT_COLUMNS, RAW_COLUMNS


def _fails_rule(name: str, v: Column) -> Column:
    """True when a present, non-token value breaks its column's parsing rule."""
    if name == "data_inversa":
        return parse_date(v).isNull()
    if name == "horario":
        return canonical_time(v).isNull()
    if name == "br":
        return highway_number(v).isNull()
    if name == "km":
        return parse_decimal_comma(v).isNull()
    if name == "id" or name in COUNT_COLUMNS:
        return ~v.rlike(INTEGER_TEXT)
    if name in ("latitude", "longitude"):
        return ~is_decimal_text(v)
    return F.lit(False)


def data_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: NULL values, empty or token values, and invalid values.

    All 90 counts come from one aggregation over the input, which Spark runs
    as a partial aggregate per split; the single result row is then turned
    into one row per column.
    """
    raw = with_all_raw_columns(raw)
    aggs = []
    for c in RAW_COLUMNS:
        v = F.col(c)
        token = is_missing_token(v)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(token).alias(f"{c}__token"),
            F.count_if(v.isNotNull() & ~token & _fails_rule(c, v)).alias(f"{c}__invalid"),
        ]
    one = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").cast("long").alias("null_count"),
            F.col(f"{c}__token").cast("long").alias("token_count"),
            F.col(f"{c}__invalid").cast("long").alias("invalid_count"),
        )
        for c in RAW_COLUMNS
    ]))
    return one.select(rows.alias("r")).select("r.*")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """(source_file, line_no) pairs present more than once, with their copies."""
    return (
        raw.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).cast("long").alias("copies"))
        .where(F.col("copies") > 1)
    )


def resent_accident_ids(raw: DataFrame) -> DataFrame:
    """Ids found on more than one distinct line, with lines, files and versions.

    A version is a distinct combination of the 29 columns after ``id``, NULL
    equal to NULL.  Versions are told apart by their SHA-256 digests, so 32
    bytes travel for each line instead of all its texts.  Repeated copies of a line are
    collapsed first, by a partial aggregation, so each distinct line is
    counted once.  Lines of ids sent only once are left out before distinct
    values are counted, which copies every row for each such count.
    """
    raw = with_all_raw_columns(raw)
    version = F.unhex(F.sha2(encode_attributes(*RAW_COLUMNS[1:]), 256))
    lines = raw.select("id", "source_file", "line_no", version.alias("_v")).groupBy("id", "source_file", "line_no").agg(F.min("_v").alias("_v"))
    resent = lines.withColumn("_lines", F.count(F.lit(1)).over(Window.partitionBy("id"))).where("_lines > 1")
    per_id = resent.groupBy("id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("source_file").cast("long").alias("files"),
        F.count_distinct("_v").cast("long").alias("versions"),
    )
    return per_id


def file_year(source_file: Column) -> Column:
    """The four digits after ``acidentes`` in a file name, as an integer."""
    return F.regexp_extract(source_file, r"acidentes([0-9]{4})", 1).try_cast("int")


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows whose valid date falls in a year before their file's year.

    ``days_late`` counts whole days from the accident to the day its file
    arrived.  A narrow filter and projection: no shuffle.
    """
    date = parse_date(null_if_missing(F.col("data_inversa")))
    fy = file_year(F.col("source_file"))
    rows = raw.select(
        "source_file", "line_no", "id", date.alias("data_completa"), fy.alias("file_year"),
        F.to_date("ingested_at").alias("_arrived"),
    )
    return rows.where(
        F.col("data_completa").isNotNull() & (F.year("data_completa") < F.col("file_year"))
    ).select(
        "source_file", "line_no", "id", "data_completa", "file_year",
        F.datediff("_arrived", "data_completa").alias("days_late"),
    )
