"""Laws of the star on real input tables: one fact per staged row, stable keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from roadstar.operators.constraints import check_constraints
from roadstar.operators.dimensions import insert_missing_members, member_attributes
from roadstar.operators.star import build_star
from roadstar.plans import jobs, warehouse
from roadstar.sources.tables import new_run_dir, read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def test_fact_rows_and_measures_equal_staging(spark, folder):
    staged = jobs.staged(spark, folder)
    fact = build_star(staged).ft_sinistros
    s = staged.agg(F.count(F.lit(1)), F.sum("mortos"), F.sum("pessoas"), F.sum("veiculos")).first()
    f = fact.agg(F.count(F.lit(1)), F.sum("qtd_mortos"), F.sum("qtd_pessoas"), F.sum("qtd_veiculos")).first()
    assert tuple(s) == tuple(f)
    assert fact.select("sk_sinistro").distinct().count() == fact.count()


def test_every_fact_key_has_its_member(spark, folder):
    rules = {(r.table_name, r.rule): r.violations for r in check_constraints(jobs.star(spark, folder)).collect()}
    for key in ("sk_tempo", "sk_local", "sk_condicoes", "sk_causa"):
        assert rules[("ft_sinistros", f"fk:{key}")] == 0
    assert all(v == 0 for (t, r), v in rules.items() if r.startswith("pk:"))


def test_reconciliation_all_ok(spark, folder):
    assert all(r.ok for r in jobs.staging_fact_reconciliation(spark, folder).collect())


def test_key_stability_laws(spark, folder):
    for r in jobs.dimension_key_stability(spark, folder).collect():
        assert r.distinct_keys == r.members
        assert r.same_key == r.shared_members


def test_append_equals_full_load(spark, folder):
    counts = {r.table_name: r.rows for r in jobs.append_batch_to_star(spark, folder).collect()}
    full = build_star(jobs.staged(spark, folder))
    assert counts == {name: df.count() for name, df in full.tables.items()}


def test_merge_location_members_is_idempotent(spark, folder):
    existing = read_table(spark, folder, "location_members")
    incoming = member_attributes(jobs.staged(spark, folder), "dm_local")
    once = insert_missing_members(existing, incoming, "dm_local")
    twice = insert_missing_members(once, incoming, "dm_local")
    assert twice.count() == once.count()
    assert existing.exceptAll(once.select(*existing.columns)).count() == 0
    assert once.select("sk_local").distinct().count() == once.count() - (
        existing.count() - existing.select("sk_local").distinct().count())


def test_publish_blocks_violations_and_keeps_previous(spark, folder):
    root = new_run_dir(spark, "publish-test")
    staged = jobs.staged(spark, folder)
    clean = staged.where(F.char_length("municipio") <= 100).where(F.char_length("causa_acidente") <= 255)
    first = warehouse.write_checked_star(build_star(clean), root)
    assert first.published
    second = warehouse.write_checked_star(build_star(staged.withColumn("municipio", F.lit("M" * 101))), root)
    assert not second.published
    assert ("dm_local", "max_length:municipio") in {(t, r) for t, r, _ in second.violations}
    assert warehouse.published_runs(spark, root) == first.runs


def test_staged_plus_quarantined_equals_input(spark, folder):
    from roadstar.operators.cleaning import quarantine_records

    raw = jobs.records(spark, folder)
    assert jobs.staged(spark, folder).count() + quarantine_records(raw).count() == raw.count()
