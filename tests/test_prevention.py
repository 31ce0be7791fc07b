"""Rescue posts, deadly combinations, the monthly forecast and the risk of a death against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from comparing import data_dir
from pyspark.sql import functions as F

from roadstar.functions import highway_number, whole_metres
from roadstar.operators.forecast import monthly_forecast
from roadstar.operators.posts import rescue_posts
from roadstar.operators.traits import CIRCUMSTANCES, deadly_combinations, fatal_risk, frequent_sets
from roadstar.plans import jobs
from roadstar.sources.tables import new_run_dir


def plain_posts(places, posts, reach_km):
    """Rows of (order, highway, km, accidents, share) for accidents at (highway, metre)."""
    left, rows = Counter(places), []
    while left and len(rows) < posts:
        options, on = [], {}
        for (br, m), n in left.items():
            on.setdefault(br, []).append((m, n))
        for br, km in {(br, m // 1000 + d) for br, m in left for d in range(-reach_km - 1, reach_km + 2)}:
            near = [(abs(m - 1000 * km), n) for m, n in on[br] if abs(m - 1000 * km) <= 1000 * reach_km]
            options.append((-sum(n for _, n in near), sum(n * apart for apart, n in near), br, km))
        count, _, br, km = min(options)
        left = Counter({(b, m): n for (b, m), n in left.items() if b != br or abs(m - 1000 * km) > 1000 * reach_km})
        rows.append((len(rows) + 1, br, km, -count, pytest.approx(1 - left.total() / len(places))))
    return rows


@pytest.mark.parametrize("reach", [1, 3])
def test_rescue_posts(spark, reach):
    rng = random.Random(reach)
    made = [(str(rng.choice((101, 116, 116, 324))), rng.choice((rng.randrange(40) * 1.0, rng.randrange(160) / 4, rng.random() * 30))) for _ in range(300)]
    rows = spark.createDataFrame([*made, (None, 1.0), ("x", 1.0), ("116", None)], "br string, km double")
    places = [tuple(r) for r in rows.select(highway_number("br").alias("br"), whole_metres("km").alias("m")).dropna().collect()]
    for posts in (4, 60):
        assert [tuple(r) for r in rescue_posts(rows, posts, reach).orderBy("ordem").collect()] == plain_posts(places, posts, reach)
    assert rescue_posts(rows.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rescue_posts_of_latest_accidents(spark, folder):
    path = f"{data_dir()}/{folder}"
    rows = jobs.upsert_staging_latest(spark, path).where("mortos > 0 OR feridos_graves > 0")
    places = [tuple(r) for r in rows.select(highway_number("br").alias("br"), whole_metres("km").alias("m")).dropna().collect()]
    assert [tuple(r) for r in jobs.rescue_posts(spark, path).orderBy("ordem").collect()] == plain_posts(places, 20, 25)


def plain_combinations(rows, min_percent):
    """{combination: (accidents, fatal ones)} that are deadlier than each with one trait less."""
    seen, fatal = Counter(), Counter()
    for row in rows:
        found = set()
        for name, value in row.asDict().items():
            if name != "mortos" and value is not None:
                found |= {f"{name}={v}" for v in (value.split(";") if name == "tracado_via" else [value]) if v or name != "tracado_via"}
        for size in range(len(found) + 1):
            for some in itertools.combinations(sorted(found), size):
                seen[some] += 1
                fatal[some] += (row.mortos or 0) > 0
    share = lambda some: fatal[some] / seen[some]
    return {
        " & ".join(some): (n, fatal[some]) for some, n in seen.items()
        if some and 100 * n >= min_percent * len(rows) and all(share(some) > share(some[:i] + some[i + 1:]) for i in range(len(some)))
    }


def test_deadly_combinations(spark):
    rng = random.Random(7)
    columns = [*CIRCUMSTANCES, "tipo_acidente"]
    made = []
    for _ in range(700):
        values = [rng.choice((None, "", "a", "b", "ç & d")) for _ in columns]
        values[3] = rng.choice((None, "Reta", "Reta;Curva", ";Curva;Curva", ""))
        made.append((*values, rng.choice((None, 0, 0, 1 if values[0] == values[1] else 0, 2))))
    rows = spark.createDataFrame(made, ", ".join(f"{c} string" for c in columns) + ", mortos int")
    got = deadly_combinations(rows, new_run_dir(spark, "combinations-test"), 0.05).collect()
    expected = plain_combinations(rows.collect(), 5)
    assert {r.combinacao: (r.qtd_acidentes, r.qtd_fatais) for r in got} == expected and len(got) == len(expected) > 5
    average = sum((r[-1] or 0) > 0 for r in made) / len(made)
    assert all(r.razao == pytest.approx(r.qtd_fatais / r.qtd_acidentes / average) for r in got)
    for few in (rows.limit(0), rows.where("mortos = 0"), rows.where("mortos > 0")):
        assert deadly_combinations(few, new_run_dir(spark, "combinations-test")).count() == 0


def test_frequent_sets_are_counted_over_many_blocks(spark):
    """More traits than a machine word has bits, and blocks of accidents that fill no whole word."""
    rng = random.Random(5)
    made = [(sorted({f"t{min(rng.randrange(90), rng.randrange(90))}" for _ in range(5)}), rng.random() < 0.3) for _ in range(3000)]
    seen, fatal = Counter(), Counter()
    for found, died in made:
        for some in itertools.chain.from_iterable(itertools.combinations(found, n) for n in range(1, 6)):
            seen[some] += 1
            fatal[some] += died
    rows = spark.createDataFrame(made, "traits array<string>, fatal boolean").repartition(7)
    got = frequent_sets(rows, 4, new_run_dir(spark, "sets-test"))
    expected = {some: (n, fatal[some]) for some, n in seen.items() if n >= 4}
    assert {tuple(some): (n, f) for some, n, f in got} == expected and len(got) == len(expected)
    assert max(map(len, expected)) > 2 and sum(len(some) == 1 for some in expected) > 64


def test_deadly_combinations_of_latest_accidents(spark):
    path = f"{data_dir()}/odd"
    rows = jobs.upsert_staging_latest(spark, path).select(*CIRCUMSTANCES, "tipo_acidente", "mortos").collect()
    got = {r.combinacao: (r.qtd_acidentes, r.qtd_fatais) for r in jobs.deadly_combinations(spark, path).collect()}
    assert got == plain_combinations(rows, 1)


def accidents_on(spark, counts):
    """One row per accident for {(highway, year, month): how many}, all on the month's first day but one on its last."""
    rows = []
    for (br, year, month), n in counts.items():
        end = dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)
        rows += [(br, end if i == 0 else dt.date(year, month, 1)) for i in range(n)]
    return spark.createDataFrame(rows, "br string, data_completa date")


def test_forecast_uses_what_fits_each_highway(spark):
    months = [(year, month) for year in (2019, 2020, 2021) for month in range(1, 13)]
    counts = {("116", y, m): 20 if m == 2 else 3 for y, m in months} | {("101", y, m): 5 for y, m in months}
    rows = accidents_on(spark, counts)
    rows = rows.union(spark.createDataFrame([("116", dt.date(2022, 1, 1)), (None, dt.date(2021, 1, 1)), ("116", None)], rows.schema))
    got = {(r.br, r.ano, r.mes): r for r in monthly_forecast(rows, new_run_dir(spark, "forecast-test")).collect()}
    # January 2022 has only begun, so it is forecast too.
    assert set(got) == {(br, 2022, m) for br in (101, 116) for m in range(1, 13)}
    assert {(r.metodo, r.previsto, r.erro_medio) for (br, *_), r in got.items() if br == 101} == {("media", 5.0, 0.0)}
    assert all(r.previsto == (20 if m == 2 else 3) and r.metodo == "ano_anterior" for (br, _, m), r in got.items() if br == 116)


def test_forecast_of_short_histories(spark):
    rows = accidents_on(spark, {("116", 2021, 1): 2, ("116", 2021, 3): 4})
    got = monthly_forecast(rows, new_run_dir(spark, "forecast-test"), 2).orderBy("ano", "mes").collect()
    assert [tuple(r) for r in got] == [(116, 2021, m, "media", 2.0, None) for m in (4, 5)]
    assert monthly_forecast(rows.limit(0), new_run_dir(spark, "forecast-test")).count() == 0


def test_risk_is_learned_from_earlier_years(spark):
    rng = random.Random(3)
    made = []
    for i in range(4000):
        cause, light = rng.choice(("Velocidade", "Chuva", None)), rng.choice(("Noite", "Dia"))
        chance = 0.05 + 0.4 * (cause == "Velocidade") + 0.2 * (light == "Noite")
        made.append((i, 2015 + i % 8, cause, light, int(rng.random() < chance), chance))
    rows = spark.createDataFrame(made, "id long, ano int, causa_acidente string, fase_dia string, mortos int, chance double")
    missing = [c for c in (*CIRCUMSTANCES, "br", "horario") if c not in rows.columns]
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in missing} | {"data_completa": F.make_date("ano", F.lit(1), F.lit(1))})
    got = fatal_risk(rows, 2).join(rows.select("id", "chance"), "id").collect()
    assert len(got) == 4000 and {r.ano for r in got if r.held_back} == {2021, 2022}
    held = [r for r in got if r.held_back]
    assert sum(abs(r.risco - r.chance) for r in held) / len(held) < 0.05
    assert {r.risco for r in fatal_risk(rows.where("mortos = 0")).collect()} == {0.0}
    assert fatal_risk(rows.limit(0)).count() == 0
