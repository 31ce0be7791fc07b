"""The raw-line parser against Python's csv module over the same bytes."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq
import pytest

from comparing import data_dir
from roadstar.plans import jobs
from roadstar.schemas import RAW_COLUMNS

LANDING = re.compile(r"^dados/[^/]+\.csv$")


def brute_force(folder: str):
    table = pq.read_table(f"{folder}/csv_lines.parquet").to_pylist()
    files = {}
    for r in table:
        if LANDING.match(r["file_path"]):
            files.setdefault(r["file_path"], []).append((r["line_no"], bytes(r["content"])))
    encodings, headers, rows = {}, {}, []
    for path, lines in files.items():
        lines.sort()
        try:
            for _, b in lines:
                b.decode("utf-8")
            enc = "UTF-8"
        except UnicodeDecodeError:
            enc = "ISO-8859-1"
        encodings[path] = enc
        first = lines[0][1]
        if first.startswith(b"\xef\xbb\xbf"):
            first = first[3:]
        names = [n.lower() for n in first.decode(enc).split(";")]
        headers[path] = names
        for line_no, b in lines[1:]:
            fields = next(csv.reader([b.decode(enc)], delimiter=";", quotechar='"', doublequote=True))
            values = {}
            for c in RAW_COLUMNS:
                v = fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
                values[c] = v if v != "" else None
            rows.append((path.split("/")[-1], line_no) + tuple(values[c] for c in RAW_COLUMNS))
    return encodings, headers, sorted(rows, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


def test_parse_raw_lines_matches_csv_module(spark, folder):
    _, _, expected = brute_force(folder)
    got = sorted((tuple(r) for r in jobs.parse_raw_lines_job(spark, folder).collect()), key=repr)
    assert got == expected


def test_encodings_and_headers_match(spark, folder):
    encodings, headers, _ = brute_force(folder)
    got_enc = {r.file_path: r.encoding for r in jobs.file_encoding(spark, folder).collect()}
    assert {p: got_enc[p] for p in encodings} == encodings
    got = {r.file_path: list(r.column_names) for r in jobs.file_header_groups(spark, folder).collect()}
    assert got == headers


def test_load_report_sums_to_staged_rows(spark, folder):
    loaded = sum(r.rows_loaded for r in jobs.load_report(spark, folder).collect())
    assert loaded == jobs.raw_files_to_staging(spark, folder).count()


def test_carnival_raw_check_matches_brute_force(spark, folder):
    import datetime as dt

    from roadstar.functions.dates import window_days

    days = set(window_days())
    _, headers, rows = brute_force(folder)
    with_state = {p.split("/")[-1] for p, names in headers.items() if "uf" in names and "data_inversa" in names}
    idx_uf, idx_date = 2 + RAW_COLUMNS.index("uf"), 2 + RAW_COLUMNS.index("data_inversa")
    expected = {}
    for r in rows:
        if r[0] not in with_state or r[idx_uf] is None or r[idx_uf].upper() != "BA":
            continue
        text = (r[idx_date] or "").strip()
        d = None
        for fmt, pattern in (("%Y-%m-%d", r"\d{4}-\d{1,2}-\d{1,2}"), ("%d/%m/%Y", r"\d{1,2}/\d{1,2}/\d{4}"),
                             ("%d/%m/%y", r"\d{1,2}/\d{1,2}/\d{2}")):
            if re.fullmatch(pattern, text):
                try:
                    d = dt.datetime.strptime(text, fmt).date()
                except ValueError:
                    d = None
                break
        if d in days:
            expected[d.year] = expected.get(d.year, 0) + 1
    got = {r.ano: r.qtd_acidentes for r in jobs.carnival_raw_check(spark, folder).collect()}
    assert got == expected


def test_dashboard_stacks_the_four_reports(spark, folder):
    stacked = jobs.dashboard_refresh(spark, folder)
    got = {(r.report, r.label, r.metric): r.value for r in stacked.collect()}
    per_year = {str(r.ano): r.qtd_acidentes for r in jobs.accidents_per_year(spark, folder).collect()}
    assert {k[1]: v for k, v in got.items() if k[0] == "accidents_per_year"} == per_year
    rates = {r.periodo: r.media_acidentes_por_dia for r in jobs.carnival_vs_rest(spark, folder).collect()}
    assert {k[1]: v for k, v in got.items() if k[2] == "media_acidentes_por_dia"} == rates
    assert {k[0] for k in got} == {"accidents_per_year", "top_highways", "top_causes", "carnival_vs_rest"}
