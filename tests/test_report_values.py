"""Reports over six made-up accidents, with results worked out by hand."""

import datetime as dt

import pytest
from comparing import normalized

from roadstar.operators.holidays import holiday_days, holidays_by_date
from roadstar.operators.profiling import duplicate_lines, late_arrivals, resent_accident_ids
from roadstar.operators.star import build_star
from roadstar.plans import reports
from roadstar.plans.warehouse import write_star
from roadstar.sources.staging import conform_staging
from roadstar.sources.tables import new_run_dir

SATURDAY, MONDAY, JUNE, JANUARY = dt.date(2015, 2, 14), dt.date(2015, 2, 16), dt.date(2015, 6, 1), dt.date(2016, 1, 5)
COLUMNS = (
    "id long, data_completa date, horario string, turno string, flag_carnaval boolean, br string, km double, municipio string, "
    "causa_acidente string, condicao_metereologica string, fase_dia string, pessoas int, mortos int, feridos int, veiculos int, ilesos int"
)
ACCIDENTS = [
    (1, SATURDAY, "09:00:00", "Dia", True, "116", 12.5, "Feira", "Sono", "Chuva", "Dia", 4, 2, 1, 2, 1),
    (2, SATURDAY, "22:10:00", "Noite", True, "116", 14.0, "Feira", "Álcool", "Sol", "Noite", 2, 0, 0, 1, 2),
    (3, MONDAY, "09:30:00", "Dia", True, "101", 7.0, "Ilhéus", "Sono", "Chuva", "Dia", 1, None, 1, 1, 0),
    (4, JUNE, "10:00:00", "Dia", False, "116", 12.5, "Feira", "Sono", "Sol", "Dia", 3, 1, 2, 1, 0),
    (5, JANUARY, None, "Noite", False, "101", None, "Ilhéus", "Álcool", "Sol", "Noite", None, 0, None, None, None),
    (6, JANUARY, "23:00:00", "Noite", False, None, 3.0, None, "Sono", None, None, 3, 3, 0, 1, 0),
]
#: Results in the order of the report's columns; rankings in their order.
EXPECTED = {
    "accidents_per_year": [(2015, 4), (2016, 2)],
    "accidents_per_month": [(2015, 2, 3, 2), (2015, 6, 1, 1), (2016, 1, 2, 3)],
    "top_highways": [("BR-116", 3, 3), ("BR-101", 2, 0), (None, 1, 3)],
    "top_highways_by_deaths": [("BR-116", 3, 3, 100.0), (None, 3, 1, 300.0), ("BR-101", 0, 2, 0.0)],
    "carnival_top_highways": [("BR-116", 2, 2), ("BR-101", 1, None)],
    "top_causes": [("Sono", 4), ("Álcool", 2)],
    "deaths_by_cause": [("Sono", 4, 6, 150.0), ("Álcool", 2, 0, 0.0)],
    "carnival_vs_rest": [("Carnaval", 3, 2, 2, 1.5), ("Resto do Ano", 3, 2, 4, 1.5)],
    "carnival_vs_rest_per_year": [(2015, "Carnaval", 3, 2, 2, 1.5), (2015, "Resto do Ano", 1, 1, 1, 1.0), (2016, "Resto do Ano", 2, 1, 3, 2.0)],
    "conditions_breakdown": [("Chuva", "Dia", 2, 2), ("Sol", "Noite", 2, 0), ("Sol", "Dia", 1, 1), (None, None, 1, 3)],
    "municipality_ranking": [("Feira", 3, 3), ("Ilhéus", 2, 0), (None, 1, 3)],
    "km_segment_hotspots": [(116, 10, 3, 3), (101, 0, 1, 0)],
    "severity_by_highway": [(116, 3, 2, 66.67), (101, 2, 0, 0.0), (None, 1, 1, 100.0)],
    "yearly_change": [(2015, 4, None, None), (2016, 2, 4, -50.0)],
    "filtered_yearly_counts": [(2015, 3, 3)],
    "rolling_12_month_accidents": [(2015, 2, 3, 3), (2015, 6, 1, 4), (2016, 1, 2, 6)],
    "injury_totals_per_year": [(2015, 10, 3, 4, 5, 3), (2016, 3, 3, 0, 1, 0)],
    "weekday_shift_matrix": [(6, "Dia", 1, 2), (6, "Noite", 1, 0), (1, "Dia", 2, 1), (2, "Noite", 2, 3)],
    "hourly_profile": [(9, 2, 2), (10, 1, 1), (22, 1, 0), (23, 1, 3), (None, 1, 0)],
}
#: Reports whose rows come in a stated order.
ORDERED = {"top_highways", "top_highways_by_deaths", "carnival_top_highways", "top_causes", "municipality_ranking", "km_segment_hotspots"}


@pytest.fixture(scope="module")
def star(spark):
    rows = spark.createDataFrame(ACCIDENTS, COLUMNS).selectExpr("*", "year(data_completa) AS ano", "month(data_completa) AS mes")
    return write_star(build_star(conform_staging(rows)), f"{new_run_dir(spark, 'values-test')}/star")


@pytest.mark.parametrize("name", EXPECTED)
def test_report(star, name):
    rows = [tuple(r) for r in getattr(reports, name)(star).collect()]
    assert rows == EXPECTED[name] if name in ORDERED else normalized(rows) == normalized(EXPECTED[name])


def test_filters(star):
    count = lambda *chosen: [tuple(r) for r in reports.filtered_yearly_counts(star, *chosen).collect()]
    assert count(116, "Carnaval") == [(2015, 2, 2)]
    assert count(None, "Resto do Ano") == [(2015, 1, 1), (2016, 2, 3)]


def test_wide_rows(star):
    wide = {r.id_original: r for r in reports.star_denormalized(star).collect()}
    assert len(wide) == 6 and tuple(wide[3][c] for c in ("qtd_mortos", "data_completa", "br", "km", "causa_base")) == (None, MONDAY, 101, "7", "Sono")


def test_holidays(spark, star):
    windows = [("Carnaval", SATURDAY, MONDAY), ("carnaval ", SATURDAY, MONDAY), ("Festa", MONDAY, JUNE), ("Aberto", JANUARY, None)]
    calendar = holiday_days(spark.createDataFrame(windows, "holiday string, first_day date, last_day date"))
    assert normalized(reports.holiday_daily_rates(star, calendar).collect()) == [("carnaval", 3, 2, 2, 1.5), ("festa", 2, 2, 1, 1.0)]
    dates = star.dm_tempo.select("data_completa").distinct()
    assert {r[0]: tuple(r)[1:] for r in holidays_by_date(dates, calendar).collect()} == {
        SATURDAY: (["carnaval"], True), MONDAY: (["carnaval", "festa"], True), JUNE: (["festa"], False), JANUARY: ([], False)
    }


def test_repeated_and_late_lines(spark):
    landed, later = dt.datetime(2016, 3, 1, 23), dt.datetime(2016, 4, 1)
    lines = [
        ("7", "acidentes2016_000.csv", 2, landed, "31/12/2015", "0"), ("7", "acidentes2016_000.csv", 2, landed, "31/12/2015", "0"),
        ("7", "acidentes2016_000_retificacao.csv", 2, later, "31/12/2015", "1"), ("8", "acidentes2016_000.csv", 3, landed, "01/01/2016", "0"),
        ("8", "acidentes2016_000.csv", 4, landed, "01/01/2016", "0"), ("9", "acidentes2016_000.csv", 5, landed, "31/02/2015", None),
    ]
    raw = spark.createDataFrame(lines, "id string, source_file string, line_no int, ingested_at timestamp_ntz, data_inversa string, mortos string")
    assert [tuple(r) for r in duplicate_lines(raw).collect()] == [("acidentes2016_000.csv", 2, 2)]
    assert normalized(resent_accident_ids(raw).collect()) == [("7", 2, 2, 2), ("8", 2, 1, 1)]
    day = dt.date(2015, 12, 31)
    assert normalized(late_arrivals(raw).collect()) == normalized([
        *[("acidentes2016_000.csv", 2, "7", day, 2016, 61)] * 2, ("acidentes2016_000_retificacao.csv", 2, "7", day, 2016, 92)
    ])
