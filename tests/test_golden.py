"""End-to-end results on the twelve golden rows, with full and partial keys."""

from __future__ import annotations

import pytest

from golden import golden_records
from roadstar.operators.cleaning import stage_records
from roadstar.operators.constraints import check_constraints
from roadstar.operators.star import build_partial_star, build_star
from roadstar.plans import reports


@pytest.fixture(scope="module")
def staged(spark):
    return stage_records(golden_records(spark))


@pytest.fixture(scope="module")
def full(staged):
    return build_star(staged)


@pytest.fixture(scope="module")
def partial(staged):
    return build_partial_star(staged)


def as_dict(df, key, *values):
    return {r[key]: tuple(r[v] for v in values) for r in df.collect()}


def test_staging_and_dimension_sizes(staged, full):
    assert staged.count() == 9
    sizes = {t: df.count() for t, df in full.dimensions.items()}
    assert sizes == {"dm_tempo": 9, "dm_local": 6, "dm_condicoes": 2, "dm_causa": 3}


def test_full_keys(full):
    fact = full.ft_sinistros
    assert fact.count() == 9
    assert fact.select("id_original").distinct().count() == 9
    assert as_dict(reports.accidents_per_year(full), "ano", "qtd_acidentes") == {2015: (7,), 2022: (2,)}
    assert as_dict(reports.top_highways(full), "br", "qtd_acidentes", "total_mortos") == {
        "BR-101": (5, 1), "BR-116": (2, 2), "BR-324": (2, 1)}
    assert as_dict(reports.top_causes(full), "causa_base", "qtd_acidentes") == {
        "Velocidade": (4,), "Sono": (3,), "Álcool": (2,)}
    assert as_dict(reports.carnival_vs_rest(full), "periodo", "total_acidentes", "dias_analisados",
                   "total_mortos", "media_acidentes_por_dia") == {
        "Carnaval": (5, 4, 2, 1.25), "Resto do Ano": (4, 4, 2, 1.0)}


def test_partial_keys(partial):
    fact = partial.ft_sinistros
    assert fact.count() == 18
    assert fact.select("id_original").distinct().count() == 7
    assert as_dict(reports.accidents_per_year(partial), "ano", "qtd_acidentes") == {2015: (14,), 2022: (4,)}
    assert as_dict(reports.top_highways(partial), "br", "qtd_acidentes", "total_mortos") == {
        "BR-101": (8, 2), "BR-116": (8, 8), "BR-324": (2, 2)}
    assert as_dict(reports.top_causes(partial), "causa_base", "qtd_acidentes") == {
        "Sono": (8,), "Velocidade": (6,), "Álcool": (4,)}
    assert as_dict(reports.carnival_vs_rest(partial), "periodo", "total_acidentes", "dias_analisados",
                   "total_mortos", "media_acidentes_por_dia") == {
        "Carnaval": (8, 3, 4, 2.67), "Resto do Ano": (10, 3, 8, 3.33)}


def test_constraints_clean(full):
    bad = check_constraints(full).where("violations > 0").collect()
    assert bad == []
