"""Downloads loaded over one another: staging and star follow, and what did not change stays."""

import os
import re
from collections import Counter

import pytest
from comparing import data_dir, normalized
from pyspark.sql import functions as F

from roadstar.operators.star import build_star
from roadstar.plans import downloads, reports
from roadstar.plans.raw_loads import stage_landing_files
from roadstar.plans.warehouse import StarConstraintError, fits_schema, published_runs, read_published_star
from roadstar.schemas import FILE_STAGING_SCHEMA
from roadstar.sources.tables import new_run_dir, read_table


def rows_per_file(staged):
    found = {}
    for r in staged.collect():
        found.setdefault(r.source_file, Counter())[tuple(r)] += 1
    return found


def files_under(folder):
    path = re.sub("^file:/*", "/", folder)
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs}


def facts(star):
    return normalized(reports.facts_with_members(star).collect())


def test_a_download_replaces_the_one_before(spark):
    name = F.regexp_extract("file_path", "([^/]+)$", 1)
    lines = read_table(spark, f"{data_dir()}/sf0.001", "csv_lines").where(name < "acidentes2019")
    revised = name.startswith("acidentes2017")
    # The first download lacks one year, has one line less in the files of another, and a year that is withdrawn later.
    first = lines.where(~name.startswith("acidentes2018") & ~(revised & (F.col("line_no") == 3)))
    second = lines.where(~name.startswith("acidentes2015"))
    # A chunk of one file is sent twice.
    second = second.unionByName(second.where(revised & F.col("line_no").between(5, 9)).withColumn("line_no", F.col("line_no") + 100000))
    root = new_run_dir(spark, "download-test")
    report = downloads.sync_download(first, root).collect()
    assert {r.change for r in report} == {"new"} and all(r.rows_before == r.rows_removed == 0 and r.rows_after == r.rows_added for r in report)
    files, keys = files_under(root), {r.sk_sinistro for r in read_published_star(spark, f"{root}/star").ft_sinistros.collect()}

    got = {r.source_file: tuple(r)[1:] for r in downloads.sync_download(second, root).collect()}
    assert files.items() <= files_under(root).items()
    before, after = (rows_per_file(stage_landing_files(part).select(*FILE_STAGING_SCHEMA.fieldNames())) for part in (first, second))
    known = {r.f for r in first.select(name.alias("f")).distinct().collect()}
    expected = {}
    for r in second.where(F.col("file_path").rlike(r"^dados/[^/]+\.csv$")).select(name.alias("f")).distinct().collect():
        old, new = before.get(r.f, Counter()), after.get(r.f, Counter())
        change = "new" if r.f not in known else "changed" if r.f.startswith("acidentes2017") else "unchanged"
        expected[r.f] = (change, old.total(), new.total(), (old - new).total(), (new - old).total())
    # A file that holds only its header has no line to lose.
    assert {f: v[1:] for f, v in got.items()} == {f: v[1:] for f, v in expected.items()}
    assert all(got[f][0] == v[0] or v[1:] == (0, 0, 0, 0) for f, v in expected.items())
    assert {"new", "changed", "unchanged"} == {v[0] for v in got.values()}

    staged = downloads.staged_rows(spark, root)
    assert rows_per_file(staged) == after
    star = read_published_star(spark, f"{root}/star")
    assert facts(star) == facts(build_star(staged.where(fits_schema())))
    gone = sum((before.get(f, Counter()) - after.get(f, Counter())).total() for f in before)
    assert len(keys - {r.sk_sinistro for r in star.ft_sinistros.collect()}) <= gone

    runs = published_runs(spark, f"{root}/star")
    again = downloads.sync_download(second, root).collect()
    assert {(r.change, r.rows_removed, r.rows_added) for r in again} == {("unchanged", 0, 0)}
    assert {r.source_file: r.rows_after for r in again} == {f: v[2] for f, v in got.items()}
    assert published_runs(spark, f"{root}/star") == runs


def test_a_refused_download_changes_nothing(spark, monkeypatch):
    lines = read_table(spark, f"{data_dir()}/sf0.001", "csv_lines").where("file_path LIKE '%acidentes2016%'")
    root = new_run_dir(spark, "download-test")
    downloads.sync_download(lines.where("line_no <> 2"), root)
    staged, star = (normalized(downloads.staged_rows(spark, root).collect()), facts(read_published_star(spark, f"{root}/star")))
    # Without this filter a municipality that is too long reaches the star.
    monkeypatch.setattr(downloads, "fits_schema", lambda: F.lit(True))
    monkeypatch.setattr(downloads, "stage_landing_files", lambda *a, **k: stage_landing_files(*a, **k).withColumn("municipio", F.lit("M" * 101)))
    with pytest.raises(StarConstraintError):
        downloads.sync_download(lines, root)
    assert normalized(downloads.staged_rows(spark, root).collect()) == staged
    assert facts(read_published_star(spark, f"{root}/star")) == star
