"""Physical plans: built-in expressions only, filters at the scan, no cartesian products."""

from __future__ import annotations

import re

import pytest

from comparing import data_dir
from roadstar.operators.constraints import check_constraints
from roadstar.operators.spellings import unify_spellings
from roadstar.plans import jobs, warehouse
from roadstar.sources.tables import new_run_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return f"{data_dir()}/sf0.001"


@pytest.mark.parametrize("job", [
    jobs.accidents_per_year, jobs.top_highways, jobs.carnival_vs_rest, jobs.star_denormalized,
    jobs.load_star_partial_keys, jobs.parse_raw_lines_job, jobs.data_quality_profile,
    jobs.holiday_daily_rates, jobs.rolling_12_month_accidents, jobs.yearly_change,
])
def test_no_python_and_no_cartesian_product(spark, folder, job):
    plan = plan_text(job(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_state_filter_and_columns_reach_the_scan(spark, folder):
    df = jobs.accidents_per_year(spark, folder)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().toString()
    assert "PushedFilters: [In(uf, [BA,Ba,bA,ba])]" in text
    assert "latitude" not in text.split("ReadSchema")[1].split("\n")[0]


def test_reports_aggregate_before_the_join(spark, folder):
    text = jobs.top_causes(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    join_at = text.find("Join")
    assert join_at > 0
    assert "Aggregate [sk_causa" in text[join_at:]


def test_constraint_check_broadcasts_no_dimension(spark, folder):
    star = jobs.written_star(spark, folder)
    assert "Broadcast" not in plan_text(check_constraints(star))


def test_unifying_spellings_broadcasts_no_members(spark, folder):
    star = jobs.written_star(spark, folder)
    changed = spark.createDataFrame([], "coluna string, grafia string, grafia_unificada string")
    facts = unify_spellings(star, changed).ft_sinistros
    plan = facts._jdf.queryExecution().sparkPlan().toString()
    to_members = [line for line in plan.splitlines() if "Join [sk_" in line]
    assert len(to_members) == 4 and all("SortMergeJoin" in line for line in to_members)


def test_partial_keys_shuffle_no_texts(spark, folder):
    plan = jobs.load_star_partial_keys(spark, folder)._jdf.queryExecution().optimizedPlan()
    joins = [line for line in plan.toString().splitlines() if "Join Inner" in line]
    assert len(joins) == 4 and all("municipio" not in line and "causa" not in line.replace("dm_causa", "") for line in joins)


def test_staging_code_is_short_enough_to_be_compiled(spark, folder, capsys):
    """The JVM only interprets methods of more than 8000 bytes."""
    jobs.staged(spark, folder).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_partial_key_code_is_short_enough_to_be_compiled(spark, folder, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # An adaptive plan shows its code only after it ran.
    try:
        jobs.load_star_partial_keys(spark, folder).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_adding_to_a_star_broadcasts_no_members(spark, folder):
    star, place = jobs.star(spark, folder), new_run_dir(spark, "star")
    warehouse.write_star(star, place)
    for members in warehouse.new_rows(star, [place]).dimensions.values():
        assert "Broadcast" not in plan_text(members)


def test_choosing_rows_by_id_broadcasts_no_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "id long, v string")
    found = warehouse.rows_of(rows, "id", spark.createDataFrame([(1,), (None,), (4,)], "i long"))
    assert "Broadcast" not in plan_text(found)
    assert {r.v for r in found.collect()} == {"a", "b"}


def test_resent_ids_shuffle_digests_instead_of_texts(spark, folder):
    plan = plan_text(jobs.resent_accident_ids(spark, folder))
    assert "sha2(" in plan and "struct(" not in plan
