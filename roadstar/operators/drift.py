"""How the raw columns' formats and vocabulary change from one year's files to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.schemas import RAW_COLUMNS


def yearly_format_drift(records: DataFrame) -> DataFrame:
    """One row per raw column and file year, compared with the latest earlier year that has files.

    A value's form is its text with every digit as 9, NULL being a form too.
    Columns: ano_arquivo, coluna, formas_novas and formas_sumidas (forms that
    came and went), parte_nova (share of rows with new forms), distancia (half
    the summed difference of all forms' shares) and exemplo (the most frequent
    new form).  Rows whose file name has no year are left out.  Forms are
    counted on each input split before they are shuffled.
    """
    year = F.regexp_extract("source_file", "acidentes([0-9]{4})", 1).try_cast("int")
    rows = records.withColumn("ano_arquivo", year).where(F.col("ano_arquivo").isNotNull())
    in_order = Window.orderBy("ano_arquivo")  # over one row per year
    years = rows.groupBy("ano_arquivo").agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("linhas")).select(
        "ano_arquivo", "linhas", F.lag("linhas").over(in_order).alias("linhas_antes"),
        F.lead("ano_arquivo").over(in_order).alias("ano_seguinte"),
    )
    forms = F.array(*(
        F.struct(F.lit(c).alias("coluna"), F.translate(F.col(c).cast("string"), "012345678", "9" * 9).alias("forma"))
        for c in RAW_COLUMNS
    ))
    counts = rows.select("ano_arquivo", F.inline(forms)).groupBy("ano_arquivo", "coluna", "forma").agg(F.count(F.lit(1)).alias("n"))
    # A year's forms count for itself and, as the earlier ones, for the next year.
    sides = F.array(
        F.struct(F.col("ano_arquivo").alias("ano"), F.col("n").alias("agora"), F.lit(0).cast("long").alias("antes")),
        F.struct(F.col("ano_seguinte").alias("ano"), F.lit(0).cast("long").alias("agora"), F.col("n").alias("antes")),
    )
    both = counts.join(years.select("ano_arquivo", "ano_seguinte"), "ano_arquivo").select("coluna", "forma", F.inline(sides))
    compared = both.groupBy(F.col("ano").alias("ano_arquivo"), "coluna", "forma").agg(
        F.sum("agora").alias("agora"), F.sum("antes").alias("antes")
    ).join(years.where("linhas_antes IS NOT NULL"), "ano_arquivo")
    new = F.col("antes") == 0
    # Whole numbers over one common denominator, so that shares neither depend on the order of rows nor pass each other.
    apart = F.abs(F.col("agora") * F.col("linhas_antes") - F.col("antes") * F.col("linhas"))
    whole = 2 * F.first("linhas").cast("double") * F.first("linhas_antes").cast("double")
    return compared.groupBy("ano_arquivo", "coluna").agg(
        F.count_if(new).alias("formas_novas"),
        F.count_if(F.col("agora") == 0).alias("formas_sumidas"),
        (F.coalesce(F.sum(F.when(new, 2 * apart)), F.lit(0)).cast("double") / whole).alias("parte_nova"),
        (F.sum(apart).cast("double") / whole).alias("distancia"),
        F.min_by("forma", F.when(new & F.col("forma").isNotNull(), F.struct(-F.col("agora"), F.col("forma")))).alias("exemplo"),
    )
