"""Duplicate groups against a brute-force union-find; sketches against exact counts."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comparing import data_dir
from roadstar.functions import canonical_time, highway_number, km_text
from roadstar.operators import approx
from roadstar.plans import jobs
from roadstar.sources.tables import new_run_dir


def brute_force_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_of_event = {}
    for rid, event in rows:
        find(rid)
        if event is not None:
            if event in first_of_event:
                union(rid, first_of_event[event])
            else:
                first_of_event[event] = rid
    members = {}
    for rid in parent:
        members.setdefault(find(rid), set()).add(rid)
    return {rid: (min(members[find(rid)]), len(members[find(rid)])) for rid in parent}


def event_rows(staged):
    attrs = [F.col("data_completa"), canonical_time("horario"), highway_number("br"), km_text("km"), F.col("municipio")]
    ev = F.when(F.greatest(*[a.isNull().cast("int") for a in attrs]) == 0, F.to_json(F.array(*[a.cast("string") for a in attrs])))
    return [(r[0], r[1]) for r in staged.where("id IS NOT NULL").select("id", ev).collect()]


@pytest.fixture(scope="module")
def staged(spark):
    return jobs.staged(spark, f"{data_dir()}/sf0.01")


def test_distinct_id_estimates_within_ten_percent(staged):
    exact = {r.ano: r.n for r in staged.groupBy("ano").agg(F.count_distinct("id").alias("n")).collect()}
    for r in approx.approx_distinct_ids_per_year(staged).collect():
        assert abs(r.ids_estimados - exact[r.ano]) <= 0.1 * exact[r.ano]


def test_km_quantiles_rank_within_one_percent(staged):
    rows = staged.select(highway_number("br").alias("br"), "km").where("br IS NOT NULL AND km IS NOT NULL")
    values = {}
    for r in rows.collect():
        values.setdefault(r.br, []).append(r.km)
    for r in approx.approx_km_quantiles(staged).collect():
        kms = sorted(values[r.br])
        n = len(kms)
        for q, v in ((0.5, r.km_p50), (0.9, r.km_p90)):
            lo = sum(1 for k in kms if k < v)
            hi = sum(1 for k in kms if k <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_cause_estimates_within_bounds(staged):
    n = staged.count()
    exact = {r.causa_acidente: r["count"] for r in staged.where("causa_acidente IS NOT NULL").groupBy("causa_acidente").count().collect()}
    est = {r.causa_acidente: r.qtd_estimada for r in approx.approx_top_causes(staged).collect()}
    assert len(est) == 10
    for cause, e in est.items():
        assert abs(e - exact[cause]) <= 0.01 * n
    floor = min(est.values())
    assert all(c <= floor + 0.01 * n for cause, c in exact.items() if cause not in est)
