"""Raw accident records to staging rows.

The whole cleaning step is one narrow plan: a filter the Parquet reader can
push down, a projection of built-in expressions and a second filter on the
parsed date.  No shuffle, no Python, so it scales with the number of input
splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import (
    carnival_flag,
    day_shift,
    null_if_missing,
    parse_date,
    parse_decimal_comma,
    parse_integer,
    state_kept,
    state_matches,
)
from roadstar.schemas import COUNT_COLUMNS, RAW_COLUMNS, STAGING_COLUMNS, STAGING_TEXT_COLUMNS


def with_all_raw_columns(raw: DataFrame) -> DataFrame:
    """Add any of the 30 raw accident columns the input lacks, as NULL text."""
    present = {c.lower() for c in raw.columns}
    missing = [F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS if c not in present]
    return raw.select("*", *missing) if missing else raw


def staged_projection(raw: DataFrame) -> list[Column]:
    """The 30 staging columns as expressions over raw text columns.

    Missing-value tokens become NULL first; then ids and counts are parsed as
    integers, km as a decimal with a comma or a dot, the date by its shape, and
    year, month, Carnival flag and day/night shift are derived from them.
    """
    v = {c: null_if_missing(F.col(c)) for c in RAW_COLUMNS}
    date = parse_date(v["data_inversa"])
    exprs: dict[str, Column] = {
        "id": parse_integer(v["id"], "bigint"),
        "km": parse_decimal_comma(v["km"]),
        "data_completa": date,
        "ano": F.year(date),
        "mes": F.month(date),
        "flag_carnaval": carnival_flag(date),
        "turno": day_shift(v["horario"]),
    }
    for c in STAGING_TEXT_COLUMNS:
        exprs[c] = v[c]
    for c in COUNT_COLUMNS:
        exprs[c] = parse_integer(v[c], "int")
    return [exprs[c].alias(c) for c in STAGING_COLUMNS]


def stage_records(
    raw: DataFrame,
    uf: str = "BA",
    keep: Sequence[str] = (),
    state_filter: Column | None = None,
) -> DataFrame:
    """Clean raw accident rows into staging rows.

    Keeps rows of state ``uf`` (upper-cased, not trimmed), parses and derives
    the staging columns and drops rows whose date does not parse.  Repeated
    rows and ids are kept.  ``keep`` names input columns to carry along, such
    as the provenance of each line; ``state_filter`` replaces the state test,
    for inputs where some rows have no state column at all.
    """
    raw = with_all_raw_columns(raw)
    keep_filter = state_matches("uf", uf) if state_filter is None else state_filter
    staged = raw.where(keep_filter).select(*staged_projection(raw), *[F.col(k) for k in keep])
    return staged.where(F.col("data_completa").isNotNull())


def drop_reason(raw: DataFrame, uf: str = "BA") -> Column:
    """Why the staging load drops a row: ``state``, ``date`` or NULL if kept."""
    date = parse_date(null_if_missing(F.col("data_inversa")))
    return (
        F.when(~state_kept("uf", uf), F.lit("state"))
        .when(date.isNull(), F.lit("date"))
    )


def quarantine_records(raw: DataFrame, uf: str = "BA") -> DataFrame:
    """Rows the staging load drops, each with its provenance and reason.

    Together with :func:`stage_records` this partitions the input: every
    row is either staged or quarantined, repeats included.
    """
    raw = with_all_raw_columns(raw)
    reason = drop_reason(raw, uf)
    return (
        raw.select("source_file", "line_no", "id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
