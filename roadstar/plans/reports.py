"""Reports over the accident star.

Every report aggregates the fact table by a member key *before* joining the
dimension: the partial aggregation runs on each input split, so what crosses
the network is one row per member (per split), not one row per accident, and a
busy member cannot skew the join.  Only then are members grouped by the
report's attributes.  Top-k results end in ``orderBy(...).limit(k)``, which
Spark plans as a bounded per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import (
    CARNIVAL_LABEL,
    REST_LABEL,
    highway_label,
    iso_weekday,
    percent,
    period_label,
    rounded_ratio,
    sum_or_zero,
)
from roadstar.operators.dimensions import DIMENSIONS
from roadstar.operators.facts import MEASURES, partial_attributes, partial_members
from roadstar.operators.star import Star
from roadstar.schemas import STAR_KEYS


def _count() -> Column:
    return F.count(F.lit(1)).alias("_n")


def _deaths() -> Column:
    return F.sum("qtd_mortos").alias("_mortos")


def member_totals(
    star: Star,
    table: str,
    columns: Sequence[Column | str],
    measures: Sequence[Column] | None = None,
    fact: DataFrame | None = None,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Fact measures per member of ``table``, with the member's ``columns``.

    ``fact`` and ``dimension`` default to the star's; pass filtered ones to
    restrict the facts or the members counted.
    """
    key = STAR_KEYS[table]
    fact = star.ft_sinistros if fact is None else fact
    dim = star.dimensions[table] if dimension is None else dimension
    measures = [_count(), _deaths()] if measures is None else measures
    per_member = fact.groupBy(key).agg(*measures)
    return per_member.join(dim.select(key, *columns), key).drop(key)


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


def accidents_per_year(star: Star) -> DataFrame:
    """Facts per year, ascending; years without facts are absent."""
    t = member_totals(star, "dm_tempo", ["ano"], [_count()])
    return (
        t.groupBy("ano").agg(F.sum("_n").cast("long").alias("qtd_acidentes"))
        .orderBy(F.asc_nulls_last("ano"))
    )


def accidents_per_month(star: Star) -> DataFrame:
    """Facts and deaths per (year, month), to show seasonality."""
    t = member_totals(star, "dm_tempo", ["ano", "mes"])
    return (
        t.groupBy("ano", "mes")
        .agg(F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos"))
        .orderBy("ano", "mes")
    )


def _highway_totals(star: Star, fact: DataFrame | None = None) -> DataFrame:
    t = member_totals(star, "dm_local", ["br"], fact=fact)
    return t.groupBy("br").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"),
        F.sum("_mortos").cast("long").alias("total_mortos"),
    )


def top_highways(star: Star, k: int = 5, fact: DataFrame | None = None) -> DataFrame:
    """The k highways with most facts, their deaths, labelled ``BR-<number>``.

    Deaths are NULL for a highway whose deaths are all unknown; ties go to the
    lower highway number, the unknown highway last.
    """
    top = _top(_highway_totals(star, fact), k,
               F.desc("qtd_acidentes"), F.asc_nulls_last("br"))
    return top.select(highway_label("br").alias("br"), "qtd_acidentes", "total_mortos")


def carnival_top_highways(star: Star, k: int = 5) -> DataFrame:
    """As :func:`top_highways`, counting only facts on Carnival days."""
    carnival_times = star.dm_tempo.where(F.col("flag_carnaval")).select("sk_tempo")
    fact = star.ft_sinistros.join(carnival_times, "sk_tempo", "left_semi")
    return top_highways(star, k, fact=fact)


def top_highways_by_deaths(star: Star, k: int = 5) -> DataFrame:
    """The k highways with most deaths, with their facts and deaths per 100."""
    t = _highway_totals(star).withColumn("total_mortos", F.coalesce("total_mortos", F.lit(0)).cast("long"))
    top = _top(t, k, F.desc("total_mortos"), F.desc("qtd_acidentes"), F.asc_nulls_last("br"))
    return top.select(
        highway_label("br").alias("br"), "total_mortos", "qtd_acidentes",
        percent("total_mortos", "qtd_acidentes").alias("mortos_por_100"),
    )


def _cause_totals(star: Star) -> DataFrame:
    t = member_totals(star, "dm_causa", ["causa_base"])
    return t.groupBy("causa_base").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos")
    )


def top_causes(star: Star, k: int = 10) -> DataFrame:
    """The k causes with most facts, across types and classes; exact text."""
    top = _top(_cause_totals(star), k, F.desc("qtd_acidentes"), F.asc_nulls_last("causa_base"))
    return top.select("causa_base", "qtd_acidentes")


def deaths_by_cause(star: Star) -> DataFrame:
    """Every cause's facts, deaths and deaths per 100 accidents."""
    return _cause_totals(star).select(
        "causa_base", "qtd_acidentes", "total_mortos",
        percent("total_mortos", "qtd_acidentes").alias("mortos_por_100"),
    )


def _period_rates(t: DataFrame, groups: list[str]) -> DataFrame:
    # Two levels: first per date, then per period, so the distinct day count
    # is a plain count instead of a distinct aggregate.
    per_day = t.groupBy(*groups, "data_completa").agg(
        F.sum("_n").alias("_n"), F.sum("_mortos").alias("_mortos")
    )
    out = per_day.groupBy(*groups).agg(
        F.sum("_n").cast("long").alias("total_acidentes"),
        F.count("data_completa").cast("long").alias("dias_analisados"),
        F.sum("_mortos").cast("long").alias("total_mortos"),
    )
    return out.withColumn(
        "media_acidentes_por_dia", rounded_ratio("total_acidentes", "dias_analisados")
    )


def carnival_vs_rest(star: Star, label: str = CARNIVAL_LABEL) -> DataFrame:
    """Daily accident rate during Carnival against the rest of the year.

    Days are the distinct dates that have facts, not calendar days.
    """
    t = member_totals(star, "dm_tempo", [period_label("flag_carnaval", label).alias("periodo"), "data_completa"])
    return _period_rates(t, ["periodo"]).select(
        "periodo", "total_acidentes", "dias_analisados", "total_mortos", "media_acidentes_por_dia"
    )


def carnival_vs_rest_per_year(star: Star) -> DataFrame:
    """As :func:`carnival_vs_rest`, separately for each year."""
    t = member_totals(
        star, "dm_tempo", ["ano", period_label("flag_carnaval").alias("periodo"), "data_completa"]
    )
    return _period_rates(t, ["ano", "periodo"]).select(
        "ano", "periodo", "total_acidentes", "dias_analisados", "total_mortos",
        "media_acidentes_por_dia",
    )


def dashboard_cube(star: Star) -> DataFrame:
    """Totals and daily rates for every combination of year, highway, cause and period.

    ``filtros`` names the filters that a row sets; the others are NULL, while a
    filter that it names may be NULL as a value.  Facts are reduced to one row
    per date and combination before they are counted for all 16 sets of
    filters, so that step grows with the values, not with the accidents.
    """
    filters = ["ano", "br", "causa_base", "periodo"]
    facts = star.ft_sinistros.groupBy("sk_tempo", "sk_local", "sk_causa").agg(_count(), _deaths())
    times = star.dm_tempo.select("sk_tempo", "data_completa", "ano", period_label("flag_carnaval").alias("periodo"))
    cells = (
        facts.join(times, "sk_tempo")
        .join(star.dm_local.select("sk_local", "br"), "sk_local")
        .join(star.dm_causa.select("sk_causa", "causa_base"), "sk_causa")
        .groupBy(*filters, "data_completa").agg(F.sum("_n").alias("_n"), F.sum("_mortos").alias("_mortos"))
    )
    sets = [[*some, "data_completa"] for n in range(len(filters) + 1) for some in combinations(filters, n)]
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in filters)).alias("filtros")
    per_day = cells.groupingSets(sets, *filters, "data_completa").agg(
        named, F.sum("_n").alias("_n"), F.sum("_mortos").alias("_mortos")
    )
    totals = per_day.groupBy("filtros", *filters).agg(
        F.sum("_n").cast("long").alias("total_acidentes"), F.count("data_completa").alias("dias_analisados"),
        sum_or_zero("_mortos").alias("total_mortos"),
    )
    return totals.withColumn("media_acidentes_por_dia", rounded_ratio("total_acidentes", "dias_analisados"))


def conditions_breakdown(star: Star) -> DataFrame:
    """Facts and deaths by weather and light phase."""
    t = member_totals(star, "dm_condicoes", ["condicao_tempo", "fase_dia"])
    return t.groupBy("condicao_tempo", "fase_dia").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos")
    )


def municipality_ranking(star: Star, k: int = 20) -> DataFrame:
    """The k municipalities with most facts, with deaths; exact text."""
    t = member_totals(star, "dm_local", ["municipio"])
    totals = t.groupBy("municipio").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos")
    )
    return _top(totals, k, F.desc("qtd_acidentes"), F.asc_nulls_last("municipio"))


def km_segment_hotspots(star: Star, k: int = 20, segment_km: int = 10) -> DataFrame:
    """The k (highway, ten-kilometre segment) pairs with most facts."""
    km = F.col("km").try_cast("double")
    start = (F.floor(km / F.lit(segment_km)) * F.lit(segment_km)).try_cast("int")
    local = star.dm_local.where(F.col("br").isNotNull() & F.col("km").isNotNull())
    t = member_totals(star, "dm_local", ["br", start.alias("km_inicio")], dimension=local)
    totals = t.groupBy("br", "km_inicio").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos")
    )
    return _top(totals, k, F.desc("qtd_acidentes"), F.asc("br"), F.asc("km_inicio"))


def severity_by_highway(star: Star) -> DataFrame:
    """Each highway's facts, fatal facts and percentage of fatal facts."""
    fatal = F.count_if(F.col("qtd_mortos") > 0).alias("_fatal")
    t = member_totals(star, "dm_local", ["br"], [_count(), fatal])
    totals = t.groupBy("br").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), F.sum("_fatal").cast("long").alias("qtd_fatais")
    )
    return totals.withColumn("pct_fatais", percent("qtd_fatais", "qtd_acidentes"))


def yearly_change(star: Star) -> DataFrame:
    """Each year's facts beside the previous year's and the percentage change.

    The previous year is found with an equi-join on ``ano - 1`` over the
    per-year totals, not with an unpartitioned window.
    """
    years = accidents_per_year(star)
    prev = years.select((F.col("ano") + 1).alias("ano"), F.col("qtd_acidentes").alias("qtd_ano_anterior"))
    joined = years.join(prev, "ano", "left")
    change = percent(F.col("qtd_acidentes") - F.col("qtd_ano_anterior"), F.col("qtd_ano_anterior"))
    return joined.select(
        "ano", "qtd_acidentes", "qtd_ano_anterior", change.alias("variacao_pct")
    ).orderBy("ano")


def filtered_yearly_counts(star: Star, highway: int | None = 116, period: str = "all") -> DataFrame:
    """Facts and deaths per year for one highway and one period.

    ``period`` is ``all``, ``Carnaval`` or ``Resto do Ano``.  The highway
    filter reaches the fact as a semi-join on location keys.
    """
    fact = star.ft_sinistros
    if highway is not None:
        keys = star.dm_local.where(F.col("br") == F.lit(highway)).select("sk_local")
        fact = fact.join(keys, "sk_local", "left_semi")
    times = star.dm_tempo
    if period == CARNIVAL_LABEL:
        times = times.where(F.col("flag_carnaval"))
    elif period == REST_LABEL:
        times = times.where(~F.coalesce(F.col("flag_carnaval"), F.lit(False)))
    elif period != "all":
        raise ValueError(f"unknown period {period!r}")
    t = member_totals(star, "dm_tempo", ["ano"], fact=fact, dimension=times)
    return t.groupBy("ano").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos")
    ).orderBy("ano")


def rolling_12_month_accidents(star: Star, months: int = 12) -> DataFrame:
    """For each month with facts, its facts and those of the trailing 12 months.

    Each monthly total is spread to the ``months`` months it counts towards and
    summed there, which needs one small aggregation instead of an ordered
    window over all months.
    """
    t = member_totals(star, "dm_tempo", ["ano", "mes"], [_count()])
    monthly = t.groupBy("ano", "mes").agg(F.sum("_n").cast("long").alias("qtd_mes"))
    idx = F.col("ano") * 12 + F.col("mes") - 1
    spread = monthly.select(
        F.explode(F.sequence(idx, idx + F.lit(months - 1))).alias("_idx"), "qtd_mes"
    )
    rolled = spread.groupBy("_idx").agg(F.sum("qtd_mes").cast("long").alias("qtd_12_meses"))
    return (
        monthly.withColumn("_idx", idx).join(rolled, "_idx")
        .select("ano", "mes", "qtd_mes", "qtd_12_meses").orderBy("ano", "mes")
    )


def injury_totals_per_year(star: Star) -> DataFrame:
    """Sums of people, deaths, injured, vehicles and unharmed per year."""
    names = {
        "total_pessoas": "qtd_pessoas", "total_mortos": "qtd_mortos", "total_feridos": "qtd_feridos",
        "total_veiculos": "qtd_veiculos", "total_ilesos": "qtd_ilesos",
    }
    t = member_totals(star, "dm_tempo", ["ano"], [F.sum(m).alias(f"_{o}") for o, m in names.items()])
    return t.groupBy("ano").agg(*[sum_or_zero(f"_{o}").alias(o) for o in names]).orderBy("ano")


def weekday_shift_matrix(star: Star) -> DataFrame:
    """Facts and deaths by weekday (1 Monday to 7 Sunday, from the date) and shift."""
    t = member_totals(star, "dm_tempo", [iso_weekday("data_completa").alias("dia_num"), "turno"])
    return t.groupBy("dia_num", "turno").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos")
    )


def hourly_profile(star: Star) -> DataFrame:
    """Facts and deaths per hour of the day (0-23; NULL for an unknown time)."""
    hour = F.substring("horario", 1, 2).try_cast("int").alias("hora")
    t = member_totals(star, "dm_tempo", [hour])
    return t.groupBy("hora").agg(
        F.sum("_n").cast("long").alias("qtd_acidentes"), sum_or_zero("_mortos").alias("total_mortos")
    ).orderBy(F.asc_nulls_last("hora"))


def holiday_daily_rates(star: Star, holiday_days: DataFrame) -> DataFrame:
    """Daily accident rate for every holiday of a calendar.

    ``holiday_days`` has one row per (holiday, day).  Facts are first reduced
    to one row per date; a date then counts for every holiday whose window
    holds it.
    """
    t = member_totals(star, "dm_tempo", ["data_completa"])
    per_day = t.groupBy("data_completa").agg(F.sum("_n").alias("_n"), F.sum("_mortos").alias("_mortos"))
    days = holiday_days.select("holiday", F.col("day").alias("data_completa"))
    tagged = per_day.join(days, "data_completa")
    out = tagged.groupBy("holiday").agg(
        F.sum("_n").cast("long").alias("total_acidentes"),
        F.count("data_completa").cast("long").alias("dias_analisados"),
        sum_or_zero("_mortos").alias("total_mortos"),
    )
    return out.withColumn("media_acidentes_por_dia", rounded_ratio("total_acidentes", "dias_analisados"))


def partial_key_inflation(staged: DataFrame, star: Star) -> DataFrame:
    """Per year, facts and deaths under full keys against partial keys.

    A staged row gives one fact under full keys.  Under partial keys it gives
    as many as the product of the members it matches in each dimension, which
    is counted without multiplying any row.
    """
    rows, facts = staged.select("ano", F.coalesce("mortos", F.lit(0)).alias("mortos"), *partial_attributes(staged)), F.lit(1)
    for table, members in partial_members(star.dimensions).items():
        names = [c for c in members.columns if c != f"_n_{table}"]
        rows = rows.join(members, names, "left").drop(*names)
        facts = facts * F.coalesce(f"_n_{table}", F.lit(0))
    return rows.groupBy("ano").agg(
        F.count(F.lit(1)).cast("long").alias("qtd_full"), F.sum(facts).cast("long").alias("qtd_partial"),
        F.sum("mortos").cast("long").alias("mortos_full"), F.sum(facts * F.col("mortos")).cast("long").alias("mortos_partial"),
    ).orderBy("ano")


def star_denormalized(star: Star) -> DataFrame:
    """Each fact with its time, location and cause attributes in one wide row."""
    t = star.dm_tempo.select(
        "sk_tempo", "data_completa", "ano", "mes", "dia_semana", "horario", "turno", "flag_carnaval"
    )
    loc = star.dm_local.select("sk_local", "uf", "br", "km", "municipio")
    c = star.dm_causa.select("sk_causa", "causa_base", "tipo_acidente", "classificacao")
    out = star.ft_sinistros.join(t, "sk_tempo").join(loc, "sk_local").join(c, "sk_causa")
    return out.select(
        "id_original", "qtd_pessoas", "qtd_mortos", "qtd_feridos", "qtd_veiculos", "qtd_ilesos",
        "data_completa", "ano", "mes", "dia_semana", "horario", "turno", "flag_carnaval",
        "uf", "br", "km", "municipio", "causa_base", "tipo_acidente", "classificacao",
    )


def facts_with_members(star: Star) -> DataFrame:
    """Each fact's id and measures with the attributes of all four members."""
    facts, names = star.ft_sinistros, ["id_original", *MEASURES]
    for table, spec in DIMENSIONS.items():
        facts = facts.join(star.dimensions[table].select(spec.key, *spec.attribute_names), spec.key)
        names += spec.attribute_names
    return facts.select(*names)


def dashboard_results(star: Star) -> dict[str, DataFrame]:
    """The dashboard's four results."""
    return {
        "accidents_per_year": accidents_per_year(star),
        "top_highways": top_highways(star),
        "top_causes": top_causes(star),
        "carnival_vs_rest": carnival_vs_rest(star),
    }


# Label column of each dashboard result; the other columns are its metrics.
DASHBOARD_LABELS = {
    "accidents_per_year": "ano",
    "top_highways": "br",
    "top_causes": "causa_base",
    "carnival_vs_rest": "periodo",
}


def stack_results(results: dict[str, DataFrame]) -> DataFrame:
    """Stack report results into (report, label, metric, value) rows."""
    frames = []
    for name, df in results.items():
        label = DASHBOARD_LABELS[name]
        metrics = [c for c in df.columns if c != label]
        pairs = F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
        ]))
        frames.append(df.select(
            F.lit(name).alias("report"), F.col(label).cast("string").alias("label"), pairs.alias("_p")
        ).select("report", "label", "_p.metric", "_p.value"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
