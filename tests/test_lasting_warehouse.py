"""A star that later loads find again, add to and report from; corrected parsing rules."""

import os
import re
from datetime import date

import pytest
from comparing import data_dir, normalized
from pyspark.sql import functions as F

from roadstar.functions import parse_date
from roadstar.plans import jobs, raw_loads, reports, warehouse
from roadstar.operators.star import build_partial_star, build_star
from roadstar.sources.landing import split_fields
from roadstar.sources.staging import create_staging, read_staging
from roadstar.schemas import FILE_STAGING_SCHEMA
from roadstar.sources.tables import new_run_dir, read_table, unique_name


def files_of(runs):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for r in runs for d, _, fs in os.walk(re.sub("^file:/*", "/", r)) for f in fs}


def test_loads_share_one_star(spark):
    rows = jobs.staged(spark, f"{data_dir()}/sf0.001").where(warehouse.fits_schema())
    root = new_run_dir(spark, "lasting-test")
    first = F.col("ano") < 2020
    warehouse.add_to_warehouse(rows.where(first), root)
    before = files_of(warehouse.published_runs(spark, root))
    warehouse.add_to_warehouse(rows.where(~first), root)
    assert before.items() <= files_of(warehouse.published_runs(spark, root)).items()
    star, whole = warehouse.read_published_star(spark, root), build_star(rows)
    for name, table in whole.dimensions.items():
        assert normalized(star.tables[name].select(*table.columns).collect()) == normalized(table.collect())
    assert star.ft_sinistros.count() == star.ft_sinistros.select("sk_sinistro").distinct().count() == rows.count()
    with pytest.raises(warehouse.StarConstraintError):
        warehouse.add_to_warehouse(rows.limit(3).withColumn("municipio", F.lit("M" * 101)), root)
    assert normalized(reports.accidents_per_year(warehouse.read_published_star(spark, root)).collect()) == normalized(reports.accidents_per_year(whole).collect())


def test_two_runs_end_like_one(spark):
    folder = f"{data_dir()}/sf0.001"
    got = jobs.landing_to_dashboard(spark, folder)
    rows = raw_loads.stage_landing_files(read_table(spark, folder, "csv_lines")).where(warehouse.fits_schema())
    expected = reports.stack_results(reports.dashboard_results(build_star(rows)))
    assert normalized(got.where("run = 2").drop("run").collect()) == normalized(expected.collect())
    assert got.where("run = 1 AND report = 'accidents_per_year' AND label = '2025'").count() <= 1


def test_loading_twice_reports_the_same(spark):
    lines = read_table(spark, f"{data_dir()}/sf0.001", "csv_lines")
    table = create_staging(spark, unique_name("load_test"), FILE_STAGING_SCHEMA)
    one, two = (normalized(raw_loads.load_lines(lines, table, new_run_dir(spark, "load-test"))[1].collect()) for _ in range(2))
    assert one == two and read_staging(spark, table).count() == 2 * sum(r[2] for r in one)


def test_partial_keys_counted_without_multiplying(spark):
    for folder in ("sf0.001", "odd"):
        rows = jobs.staged(spark, f"{data_dir()}/{folder}")
        star = build_partial_star(rows)
        facts = star.ft_sinistros.join(star.dm_tempo, "sk_tempo").groupBy("ano").agg(F.count(F.lit(1)), F.coalesce(F.sum("qtd_mortos"), F.lit(0)))
        expected = {r[0]: (r[1], r[2]) for r in facts.collect()}
        got = reports.partial_key_inflation(rows, build_star(rows)).collect()
        assert {r.ano: (r.qtd_partial, r.mortos_partial) for r in got if r.qtd_partial} == expected


@pytest.mark.parametrize(("text", "day"), [
    ("\t2019-05-04 ", date(2019, 5, 4)), ("2019-5-4", None), (" 4/5/2016\n", date(2016, 5, 4)), ("　4/5/17", date(2017, 5, 4)), ("2020-02-30", None), ("", None),
])
def test_dates(spark, text, day):
    assert spark.range(1).select(parse_date(F.lit(text))).first()[0] == day


@pytest.mark.parametrize(("line", "fields"), [
    ('"a"b;x', ["ab", "x"]), (' "a;b";', [" a;b", ""]), ('ab "x;y" z', ["ab x;y z"]), ('"say ""hi""";""', ['say "hi"', ""]), ('"""";"a\u0085b"', ['"', "a\u0085b"]), ("a;b", ["a", "b"]),
])
def test_quoted_fields(spark, line, fields):
    assert spark.range(1).select(split_fields(F.lit(line))).first()[0] == fields


def test_carnival_flag_defaults_to_false():
    ddl = next(s for s in warehouse.star_ddl("db") if "dm_tempo" in s)
    assert "`flag_carnaval` BOOLEAN DEFAULT FALSE" in ddl
