"""Every version of an accident with the time it was valid, and the figures that held at each time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.operators.upserts import LANDING_ORDER
from roadstar.schemas import STAGING_COLUMNS


def accident_versions(rows: DataFrame) -> DataFrame:
    """(id, version, valid_from, valid_to, other staging columns) of staged rows with their landing columns.

    From the moment rows of an id land, the last of them in landing order is
    its state.  A version is an unbroken time in which no staging column
    changes, NULL equal to NULL; ``valid_to`` is NULL for the version that
    still holds.  Rows that landed together are reduced to one before an id's
    versions meet, so an id sent many times is as cheap as its landing times.
    """
    values = [c for c in STAGING_COLUMNS if c != "id"]
    states = rows.groupBy("id", F.col("ingested_at").alias("valid_from")).agg(
        F.max_by(F.struct(*values), F.struct(*LANDING_ORDER[1:])).alias("state")
    )
    by_time = Window.partitionBy("id").orderBy("valid_from")
    # The first state has none before it, which differs from every state.
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(by_time))
    return states.withColumn("changed", changed).where("changed").select(
        "id", F.row_number().over(by_time).cast("long").alias("version"), "valid_from",
        F.lead("valid_from").over(by_time).alias("valid_to"), *(F.col(f"state.{c}") for c in values),
    )


def published_figures(versions: DataFrame) -> DataFrame:
    """Each year's accidents and deaths from every moment at which they changed.

    ``versions`` is :func:`accident_versions`' output.  A version counts for
    its year from ``valid_from`` until just before ``valid_to``, so it adds to the
    figures once and takes from them once.  These steps are summed per year and
    landing time first; the running totals then see one row for each.
    """
    def step(at: str, sign: int) -> Column:
        deaths = F.coalesce("mortos", F.lit(0)) * sign
        return F.struct(F.col(at).alias("publicado_em"), F.lit(sign).alias("acidentes"), deaths.alias("mortos"))

    steps = versions.select("ano", F.inline(F.array(step("valid_from", 1), step("valid_to", -1))))
    changes = steps.where(F.col("publicado_em").isNotNull()).groupBy("ano", "publicado_em").agg(
        F.sum("acidentes").alias("dif_acidentes"), F.sum("mortos").alias("dif_mortos")
    ).where("dif_acidentes != 0 OR dif_mortos != 0")
    so_far = Window.partitionBy("ano").orderBy("publicado_em").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "ano", "publicado_em", F.sum("dif_acidentes").over(so_far).alias("qtd_acidentes"),
        F.sum("dif_mortos").over(so_far).alias("total_mortos"), "dif_acidentes", "dif_mortos",
    )
