"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from comparing import data_dir, duck_views, normalized
from roadstar.plans import jobs
from roadstar.plans.reference_sql import DIMENSION_ATTRIBUTES_SQL, ORACLE_SQL, PARTIAL_KEY_FACTS_SQL

JOBS = {
    "records_to_staging": jobs.records_to_staging,
    "accidents_per_year": jobs.accidents_per_year,
    "accidents_per_month": jobs.accidents_per_month,
    "top_highways": jobs.top_highways,
    "carnival_top_highways": jobs.carnival_top_highways,
    "top_highways_by_deaths": jobs.top_highways_by_deaths,
    "top_causes": jobs.top_causes,
    "deaths_by_cause": jobs.deaths_by_cause,
    "carnival_vs_rest": jobs.carnival_vs_rest,
    "carnival_vs_rest_per_year": jobs.carnival_vs_rest_per_year,
    "conditions_breakdown": jobs.conditions_breakdown,
    "municipality_ranking": jobs.municipality_ranking,
    "km_segment_hotspots": jobs.km_segment_hotspots,
    "severity_by_highway": jobs.severity_by_highway,
    "yearly_change": jobs.yearly_change,
    "filtered_yearly_counts": jobs.filtered_yearly_counts,
    "rolling_12_month_accidents": jobs.rolling_12_month_accidents,
    "injury_totals_per_year": jobs.injury_totals_per_year,
    "weekday_shift_matrix": jobs.weekday_shift_matrix,
    "carnival_accidents_per_year": jobs.carnival_accidents_per_year,
    "state_filter": jobs.state_filter,
    "parse_km": jobs.parse_km,
    "day_shift": jobs.day_shift_per_time,
    "canonical_time": jobs.canonical_time_per_time,
    "highway_number": jobs.highway_number_per_code,
    "parse_accident_date": jobs.parse_accident_date,
    "carnival_flag": jobs.carnival_flag_per_date,
    "km_text": jobs.km_text_per_value,
    "duplicate_lines": jobs.duplicate_lines,
    "quarantine_rejected_rows": jobs.quarantine_rejected_rows,
    "late_arrivals": jobs.late_arrivals,
    "upsert_staging_latest": jobs.upsert_staging_latest,
    "resent_accident_ids": jobs.resent_accident_ids,
    "holiday_flag_from_calendar": jobs.holiday_flag_from_calendar,
    "holiday_daily_rates": jobs.holiday_daily_rates,
    "landing_file_list": jobs.landing_file_list,
    "data_quality_profile": jobs.data_quality_profile,
    "hourly_profile": jobs.hourly_profile,
    "star_denormalized": jobs.star_denormalized,
}
DIMENSIONS = {
    "dim_time": jobs.dim_time_job,
    "dim_location": jobs.dim_location_job,
    "dim_conditions": jobs.dim_conditions_job,
    "dim_cause": jobs.dim_cause_job,
}
FOLDERS = ["sf0.001", "odd"]


def test_every_reference_has_a_job():
    assert set(ORACLE_SQL) == set(JOBS)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return f"{data_dir()}/{request.param}"


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, folder, name):
    expected = normalized(duck_views(folder).execute(ORACLE_SQL[name]).fetchall())
    got = normalized(JOBS[name](spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("name", sorted(DIMENSIONS))
def test_dimension_members_match_reference(spark, folder, name):
    expected = normalized(duck_views(folder).execute(DIMENSION_ATTRIBUTES_SQL[name]).fetchall())
    dim = DIMENSIONS[name](spark, folder)
    key = dim.columns[0]
    attrs = [c for c in dim.columns[1:] if c not in ("regional", "delegacia", "uop", "latitude", "longitude")]
    got = normalized(dim.select(*attrs).collect())
    assert got == expected
    assert dim.select(key).distinct().count() == dim.count()
    assert dim.where(f"{key} IS NULL").count() == 0


def test_partial_key_facts_match_reference(spark, folder):
    expected = normalized(duck_views(folder).execute(PARTIAL_KEY_FACTS_SQL).fetchall())
    fact = jobs.load_star_partial_keys(spark, folder)
    got = normalized(fact.select("id_original", "qtd_pessoas", "qtd_mortos", "qtd_feridos", "qtd_veiculos",
                                 "qtd_ilesos").collect())
    assert got == expected
