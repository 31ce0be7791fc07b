"""Corrected, versioned and related accidents against plain Python over the staged rows."""

import datetime as dt
import os
import random
import re

import pytest

from comparing import data_dir
from roadstar.operators.placebo import placebo_test
from roadstar.operators.spellings import  unify_spellings
from roadstar.operators.star import build_star
from roadstar.plans import jobs, reports
from roadstar.schemas import STAGING_COLUMNS
from roadstar.sources.tables import new_run_dir

CUT = dt.datetime.fromisoformat(jobs.CORRECTIONS_CUT)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def latest(rows):
    return {r.id: r for r in rows}


def values(row):
    return tuple(row[c] for c in STAGING_COLUMNS)


def member_values(spark, rows, schema):
    """Ids with measures and member attributes of facts built from staged rows."""
    return {r.id_original: tuple(r) for r in reports.facts_with_members(build_star(spark.createDataFrame(rows, schema))).collect()}


def files_of(run):
    path = re.sub("^file:/*", "/", run)
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs}


def plain_followers(rows):
    """(id, earlier id, seconds, metres) of rows (id, seconds, highway, metres)."""
    found = []
    for i, s, br, m in rows:
        near = [(s - s0, abs(m - m0), j) for j, s0, b, m0 in rows if b == br and 0 < s - s0 <= 7200 and abs(m - m0) <= 2000]
        if near:
            after, apart, j = min(near)
            found.append((i, j, after, apart))
    return sorted(found)


def test_placebo_without_other_windows(spark):
    days = spark.createDataFrame([(dt.date(2020, 2, 21),), (dt.date(2020, 2, 26),)], "data_completa date")
    assert [tuple(r) for r in placebo_test(days).collect()] == [(2020, 2, 0, None, 0, 1.0)]
    assert placebo_test(days.where("false")).count() == 0
