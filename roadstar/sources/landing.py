"""Raw accident CSV files, held as lines of bytes, read with Spark.

The input is a table of lines (``file_path``, ``line_no``, ``content`` bytes);
line 1 of a file is its header.  Files differ in letter case and order of
their header, in encoding (Latin-1 or UTF-8, some with a byte-order mark) and
in which columns they carry, so values are bound to columns by header name,
never by position:

1. per file (one small aggregation): encoding, byte-order mark, line count;
2. per file: the header, split and lower-cased, and from it the position of
   every known column; files with equal headers and encoding form a group;
3. per line: decode with the file's encoding, split on ``;`` outside double
   quotes (a doubled quote inside quotes is one quote) and pick each known
   column at its file's position.

Only one row per file ever leaves the line table's partitions (steps 1-2); the
lines themselves are parsed where they are read.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.schemas import RAW_COLUMNS

REQUIRED_COLUMNS = ["data_inversa", "horario"]
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"
_BOM_HEX = "EFBBBF"


def landing_pattern(folder: str = "dados") -> str:
    """File paths directly inside ``folder`` ending in ``.csv`` exactly."""
    return "^" + re.escape(folder.rstrip("/")) + r"/[^/]+\.csv$"


def landing_lines(lines: DataFrame, folder: str = "dados") -> DataFrame:
    """Lines of the landing files only: no other extension, no nested folder."""
    return lines.where(F.col("file_path").rlike(landing_pattern(folder)))


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


def landing_files(lines: DataFrame, folder: str = "dados") -> DataFrame:
    """One row per landing file: path, name, line count and load order.

    The load order ranks file names in code-point order.  The window runs over
    one row per file, never over lines.
    """
    files = (
        landing_lines(lines, folder).groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("line_count"))
        .withColumn("file_name", _file_name(F.col("file_path")))
    )
    order = Window.orderBy(F.col("file_name").cast("binary"), "file_path")
    return files.select(
        "file_path", "file_name", F.col("line_count").cast("long"),
        F.row_number().over(order).cast("int").alias("load_order"),
    )


def file_encodings(lines: DataFrame) -> DataFrame:
    """Per file: UTF-8 when every line is valid UTF-8, else ISO-8859-1; BOM flag."""
    valid = F.expr("is_valid_utf8(content)")
    bom = (F.col("line_no") == 1) & (F.hex(F.substring("content", 1, 3)) == F.lit(_BOM_HEX))
    agg = lines.groupBy("file_path").agg(
        F.bool_and(valid).alias("_utf8"),
        F.bool_or(bom).alias("has_bom"),
    )
    return agg.select(
        "file_path",
        F.when(F.col("_utf8"), F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        F.coalesce(F.col("has_bom"), F.lit(False)).alias("has_bom"),
    )


def _without_bom(content: Column, line_no: Column) -> Column:
    starts = F.hex(F.substring(content, 1, 3)) == F.lit(_BOM_HEX)
    return F.when((line_no == 1) & starts, F.expr("substr(content, 4)")).otherwise(content)


def decode_line(content: Column, encoding: Column, line_no: Column) -> Column:
    """Line bytes as text in the file's encoding, a leading BOM removed."""
    raw = _without_bom(content, line_no)
    return F.when(encoding == F.lit(UTF8), F.decode(raw, UTF8)).otherwise(F.decode(raw, LATIN1))


def file_headers(lines: DataFrame, folder: str = "dados") -> DataFrame:
    """One row per landing file with its header and header group.

    Columns: file_path, file_name, encoding, column_names (file order,
    lower-cased, not trimmed), missing_required, has_uf and header_group
    (equal for files with equal names and encoding).
    """
    landing = landing_lines(lines, folder)
    enc = file_encodings(landing)
    first = landing.where(F.col("line_no") == 1).select("file_path", "line_no", "content")
    h = first.join(enc, "file_path")
    text = decode_line(F.col("content"), F.col("encoding"), F.col("line_no"))
    names = F.transform(F.split(text, ";", -1), lambda x: F.lower(x))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    headers = h.select(
        "file_path", _file_name(F.col("file_path")).alias("file_name"), "encoding",
        names.alias("column_names"),
    ).select(
        "*",
        F.filter(required, lambda c: ~F.array_contains(F.col("column_names"), c)).alias("missing_required"),
        F.array_contains("column_names", "uf").alias("has_uf"),
    )
    signature = F.concat_ws("\u0001", F.col("encoding"), F.concat_ws("\u0000", "column_names"))
    # One row per file: the ranking window never sees the lines themselves.
    group = F.dense_rank().over(Window.orderBy(signature)).cast("int")
    return headers.withColumn("header_group", group)


def _positions(names: Column) -> list[Column]:
    return [F.array_position(names, c).cast("int").alias(f"_pos_{c}") for c in RAW_COLUMNS]


# A ';' separates fields only outside double quotes, i.e. when an even number
# of quotes follows it on the line.
_SEPARATOR_OUTSIDE_QUOTES = ';(?=(?:[^"]*"[^"]*")*[^"]*$)'


# A quoted stretch, wherever it stands in a field; a doubled quote inside is text.
_QUOTED = '"((?:[^"]++|"")*+)"'


def split_fields(text: Column) -> Column:
    """CSV line to its fields: ``;`` outside double quotes, quotes removed.

    Lines without a quote take a plain split.  Quotes that enclose a stretch of
    a field are removed and each doubled quote inside becomes one.
    """
    quoted = F.transform(
        F.split(text, _SEPARATOR_OUTSIDE_QUOTES, -1),
        lambda f: F.regexp_replace(F.regexp_replace(f, _QUOTED, "$1"), '""', '"'),
    )
    return F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ";", -1))


def bind_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines split into fields and bound to the 30 columns by header name.

    ``headers`` is :func:`file_headers`' output for the same files.  Adds
    ``_has_uf``, ``_rejected`` (the file lacks a required column) and
    ``_has_date`` for the staging rules.
    """
    info = headers.select(
        "file_path", "file_name", "encoding", "has_uf",
        (F.size("missing_required") > 0).alias("_rejected"), *_positions(F.col("column_names")),
    )
    data = lines.where(F.col("line_no") > 1).join(info, "file_path")
    text = decode_line(F.col("content"), F.col("encoding"), F.col("line_no"))
    bound = data.select(
        F.col("file_name").alias("source_file"), "line_no", "has_uf", "_rejected",
        *[F.col(f"_pos_{c}") for c in RAW_COLUMNS], split_fields(text).alias("_f"),
    )
    values = []
    for c in RAW_COLUMNS:
        # get() is NULL outside the array, so a missing column (position 0) is NULL.
        v = F.get(F.col("_f"), F.col(f"_pos_{c}") - 1)
        values.append(F.nullif(v, F.lit("")).alias(c))
    return bound.select(
        "source_file", F.col("line_no").cast("int").alias("line_no"), *values,
        F.col("has_uf").alias("_has_uf"), "_rejected",
        (F.col("_pos_data_inversa") > 0).alias("_has_date"),
    )


def parse_raw_lines(lines: DataFrame, folder: str = "dados", headers: DataFrame | None = None) -> DataFrame:
    """Every data line of every landing file as the 30 raw text columns.

    Rejected files are included; a column the file lacks, or an empty field,
    is NULL; other text, missing-value tokens included, is kept exactly.
    ``headers`` is :func:`file_headers`' output, computed here when not given.
    """
    landing = landing_lines(lines, folder)
    bound = bind_lines(landing, file_headers(landing, folder) if headers is None else headers)
    return bound.select("source_file", "line_no", *RAW_COLUMNS)
