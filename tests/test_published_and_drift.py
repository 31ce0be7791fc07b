"""Published figures, format drift and the dashboard's totals against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from roadstar.operators.drift import yearly_format_drift
from roadstar.plans import jobs, reports, warehouse
from roadstar.schemas import RAW_COLUMNS
from roadstar.sources.staging import work_database
from roadstar.sources.tables import new_run_dir, unique_name


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def plain_drift(rows):
    """{(year, column): other output columns} of raw records, shares as fractions."""
    forms, totals = defaultdict(Counter), Counter()
    for r in rows:
        if year := re.search("acidentes([0-9]{4})", r["source_file"] or ""):
            totals[int(year[1])] += 1
            for c in RAW_COLUMNS:
                forms[int(year[1]), c][None if r[c] is None else re.sub("[0-9]", "9", str(r[c]))] += 1
    found = {}
    for earlier, year in zip(sorted(totals), sorted(totals)[1:]):
        for c in RAW_COLUMNS:
            now, old = forms[year, c], forms[earlier, c]
            new = {f: n for f, n in now.items() if f not in old}
            apart = sum(abs(Fraction(now[f], totals[year]) - Fraction(old[f], totals[earlier])) for f in now.keys() | old.keys()) / 2
            example = min((f for f in new if f is not None), key=lambda f: (-new[f], f), default=None)
            found[year, c] = (len(new), len(old.keys() - now.keys()), pytest.approx(sum(new.values()) / totals[year]), pytest.approx(float(apart)), example)
    return found


def test_format_drift(spark, folder):
    got = jobs.yearly_format_drift(spark, folder).collect()
    assert {(r.ano_arquivo, r.coluna): tuple(r)[2:] for r in got} == plain_drift(jobs.records(spark, folder).collect())
    assert all(r.parte_nova <= r.distancia for r in got)


def test_format_drift_of_few_years(spark):
    rows = jobs.records(spark, f"{data_dir()}/sf0.001").limit(30)
    of = lambda name: rows.withColumn("source_file", F.lit(name))
    assert yearly_format_drift(of("acidentes2015_1.csv").union(of("other.csv"))).count() == 0
    # All values of one year are new or none is, and years without files between them don't matter.
    emptied = of("acidentes2019_1.csv").withColumns({c: F.lit(None).cast("string") for c in ("uf", "br")})
    got = {r.coluna: r for r in yearly_format_drift(of("acidentes2015_1.csv").union(emptied)).collect()}
    assert {r.ano_arquivo for r in got.values()} == {2019} and got["municipio"].distancia == 0 and got["uf"].exemplo is None


def test_dashboard_cube(spark, folder):
    star = jobs.star(spark, folder)
    facts = star.ft_sinistros.join(star.dm_tempo, "sk_tempo").join(star.dm_local, "sk_local").join(star.dm_causa, "sk_causa")
    rows = facts.select("ano", "br", "causa_base", F.when(F.col("flag_carnaval"), "Carnaval").otherwise("rest").alias("periodo"), "data_completa", "qtd_mortos").collect()
    names = ["ano", "br", "causa_base", "periodo"]
    counts, days, deaths = Counter(), defaultdict(set), Counter()
    for r in rows:
        for n in range(5):
            for some in combinations(names, n):
                key = (",".join(some), *(r[c] if c in some else None for c in names))
                counts[key] += 1
                days[key].add(r.data_completa)
                deaths[key] += r.qtd_mortos or 0
    expected = {k: (n, len(days[k]), deaths[k]) for k, n in counts.items()}
    cube = jobs.dashboard_cube(spark, folder)
    got = {}
    for r in cube.collect():
        period = r.periodo if r.periodo in (None, "Carnaval") else "rest"
        got[r.filtros, r.ano, r.br, r.causa_base, period] = (r.total_acidentes, r.dias_analisados, r.total_mortos)
        assert r.media_acidentes_por_dia == pytest.approx(r.total_acidentes / r.dias_analisados, abs=0.00501)
    assert got == expected and cube.count() == len(expected)
    periods = cube.where("filtros = 'periodo'").select("periodo", "total_acidentes", "dias_analisados", "total_mortos", "media_acidentes_por_dia")
    assert sorted(map(tuple, periods.collect())) == sorted(map(tuple, reports.carnival_vs_rest(star).collect()))


def test_started_star_takes_loads_and_inserts(spark):
    root = new_run_dir(spark, "started-star")
    database = work_database(spark, f"{root}/tables", unique_name("started"))
    warehouse.start_star(spark, f"{root}/star", database)
    assert warehouse.read_published_star(spark, f"{root}/star").ft_sinistros.count() == 0
    rows = jobs.staged(spark, f"{data_dir()}/sf0.001").where(warehouse.fits_schema()).limit(40)
    warehouse.add_to_warehouse(rows, f"{root}/star")
    spark.sql(f"INSERT INTO {database}.dm_tempo (sk_tempo, data_completa) VALUES (-1, DATE'1999-01-02')")
    star = warehouse.read_published_star(spark, f"{root}/star")
    assert star.ft_sinistros.count() == 40
    added = star.dm_tempo.where("sk_tempo = -1").first()
    assert (added.data_completa, added.flag_carnaval) == (dt.date(1999, 1, 2), False)
