"""Raw landing files held as lines of bytes: listing, encodings, headers, binding.

Every file here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadstar.plans import raw_loads
from roadstar.sources.landing import file_encodings, file_headers, landing_files, parse_raw_lines

BOM = b"\xef\xbb\xbf"
ROW_A = "1;13/02/2015;10:00:00;BA;12,5;ILHÉUS;Reta"
ROW_B = '2;2015-02-14;11:00:00;ba;300;JEQUIÉ;"Curva em ""S"";subida"'


def file_lines(path, header, rows, encoding="utf-8", bom=False):
    data = [header] + rows
    out = []
    for i, text in enumerate(data, start=1):
        b = text.encode(encoding)
        if bom and i == 1:
            b = BOM + b
        out.append((path, i, bytearray(b)))
    return out


@pytest.fixture(scope="module")
def lines(spark):
    h = "id;data_inversa;horario;uf;km;municipio;tracado_via"
    rows = []
    rows += file_lines("dados/a.csv", h, [ROW_A, ROW_B])
    rows += file_lines("dados/b.csv", "TRACADO_VIA;MUNICIPIO;KM;UF;HORARIO;DATA_INVERSA;ID;LATITUDE",
                       ['Reta;ILHÉUS;12,5;BA;10:00:00;13/02/2015;1;-12,9',
                        '"Curva em ""S"";subida";JEQUIÉ;;ba;11:00:00;2015-02-14;2;'], encoding="latin-1")
    rows += file_lines("dados/c.csv", h, [ROW_A, ROW_B], bom=True)
    rows += file_lines("dados/d.csv", "id;data_inversa;horario;km", ["3;13/02/2015;09:00:00;1,0"])
    rows += file_lines("dados/e.csv", "id;horario;uf", ["4;09:00:00;BA"])
    rows += file_lines("dados/f.csv", h, [])
    rows += file_lines("dados/g.csv", h, ["5;13/02/2015;09:00:00;SP;1;X;Y"])
    rows += file_lines("dados/notes.txt", "just a note", [])
    rows += file_lines("dados/DATA.CSV", h, [ROW_A])
    rows += file_lines("dados/old/x.csv", h, [ROW_A])
    return spark.createDataFrame(rows, "file_path string, line_no int, content binary")


def test_landing_files_and_order(lines):
    got = [(r.file_name, r.line_count, r.load_order) for r in landing_files(lines).orderBy("load_order").collect()]
    assert got == [("a.csv", 3, 1), ("b.csv", 3, 2), ("c.csv", 3, 3), ("d.csv", 2, 4), ("e.csv", 2, 5),
                   ("f.csv", 1, 6), ("g.csv", 2, 7)]


def test_encodings(lines):
    enc = {r.file_path: (r.encoding, r.has_bom) for r in file_encodings(lines).collect()}
    assert enc["dados/a.csv"] == ("UTF-8", False)
    assert enc["dados/b.csv"] == ("ISO-8859-1", False)
    assert enc["dados/c.csv"] == ("UTF-8", True)


def test_headers_and_groups(lines):
    h = {r.file_path: r for r in file_headers(lines).collect()}
    assert h["dados/c.csv"].column_names[0] == "id"
    assert h["dados/a.csv"].header_group == h["dados/c.csv"].header_group
    assert h["dados/a.csv"].header_group != h["dados/b.csv"].header_group
    assert list(h["dados/e.csv"].missing_required) == ["data_inversa"]
    assert not h["dados/d.csv"].has_uf
    assert "dados/notes.txt" not in h and "dados/DATA.CSV" not in h and "dados/old/x.csv" not in h


def test_values_bind_by_name_across_case_order_and_encoding(lines):
    rows = parse_raw_lines(lines).where("source_file in ('a.csv', 'b.csv', 'c.csv')").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, {})[r.id] = (r.municipio, r.tracado_via, r.uf, r.data_inversa)
    assert by_file["a.csv"] == by_file["c.csv"]
    assert by_file["a.csv"]["1"] == by_file["b.csv"]["1"] == ("ILHÉUS", "Reta", "BA", "13/02/2015")
    assert by_file["a.csv"]["2"][1] == 'Curva em "S";subida'
    assert by_file["b.csv"]["2"][1] == 'Curva em "S";subida'
    km = {r.id: r.km for r in rows if r.source_file == "b.csv"}
    assert km == {"1": "12,5", "2": None}


def test_staging_and_report(lines):
    staged = raw_loads.stage_landing_files(lines)
    counts = {r.source_file: r["count"] for r in staged.groupBy("source_file").count().collect()}
    assert counts == {"a.csv": 2, "b.csv": 2, "c.csv": 2, "d.csv": 1}
    report = {r.file_name: (r.status, r.rows_loaded) for r in raw_loads.load_report(lines, staged).collect()}
    assert report == {"a.csv": ("loaded", 2), "b.csv": ("loaded", 2), "c.csv": ("loaded", 2),
                      "d.csv": ("loaded", 1), "e.csv": ("rejected", 0), "f.csv": ("empty", 0),
                      "g.csv": ("empty", 0)}


def test_carnival_raw_counts_skip_files_without_state(lines):
    got = {r.ano: r.qtd_acidentes for r in raw_loads.carnival_raw_counts(lines).collect()}
    assert got == {2015: 6}


def test_resume_loads_only_uncommitted_files_once(spark, lines):
    import datetime as dt

    from roadstar.schemas import FILE_STAGING_SCHEMA
    from roadstar.sources.staging import create_staging, read_staging, work_database
    from roadstar.sources.tables import new_run_dir, shared_root, unique_name

    t = dt.datetime(2026, 1, 20, 2, 0)
    # Made-up load log: a.csv committed; b.csv failed; c.csv stopped mid-file.
    runs = spark.createDataFrame(
        [(1, "dados/a.csv", t, t, "committed"), (1, "dados/b.csv", t, t, "failed"), (1, "dados/c.csv", t, None, None)],
        raw_loads.LOG_SCHEMA,
    )
    db = work_database(spark, f"{shared_root(spark)}/roadstar/warehouse")
    table = create_staging(spark, f"{db}.{unique_name('resume_test')}", FILE_STAGING_SCHEMA)
    run = new_run_dir(spark, "resume-test")
    done = raw_loads.resume_load(spark, lines, runs, table, f"{run}/log", f"{run}/pending")
    assert done == ["dados/b.csv", "dados/c.csv", "dados/d.csv", "dados/e.csv", "dados/f.csv", "dados/g.csv"]
    loaded = read_staging(spark, table, FILE_STAGING_SCHEMA)
    counts = {r.source_file: r["count"] for r in loaded.groupBy("source_file").count().collect()}
    assert counts == {"b.csv": 2, "c.csv": 2, "d.csv": 1}
    log = spark.read.parquet(f"{run}/log")
    assert log.where("status = 'committed'").count() == 6
    again = raw_loads.resume_load(spark, lines, runs.unionByName(log), table, f"{run}/log2", f"{run}/pending2")
    assert again == []
    assert read_staging(spark, table, FILE_STAGING_SCHEMA).count() == 5
    # A stop between the append of b.csv and its log entry: its rows are in
    # staging but its last attempt has no status.  It must not load twice.
    t2 = dt.datetime(2026, 1, 21, 2, 0)
    cut_log = log.where("file_path != 'dados/b.csv'").unionByName(
        spark.createDataFrame([(2, "dados/b.csv", t2, None, None)], raw_loads.LOG_SCHEMA))
    third = raw_loads.resume_load(spark, lines, runs.unionByName(cut_log), table, f"{run}/log3", f"{run}/pending3")
    assert third == ["dados/b.csv"]
    assert read_staging(spark, table, FILE_STAGING_SCHEMA).count() == 5


def test_folder_of_files_reads_like_the_lines_table(spark, lines, tmp_path):
    from roadstar.sources.csv_folder import write_folder_lines

    folder = tmp_path / "dados"
    folder.mkdir()
    (folder / "old").mkdir()
    for r in lines.collect():
        name = r.file_path.split("/", 1)[1]
        target = folder / name
        with open(target, "ab") as fh:
            fh.write(bytes(r.content) + b"\n")
    got = write_folder_lines(spark, str(folder), str(tmp_path / "work"))
    expected = lines.where("file_path rlike '^dados/[^/]+[.]csv$'")
    # The text source drops a byte-order mark at the start of a file.
    unbommed = F.when(F.hex(F.substring("content", 1, 3)) == "EFBBBF", F.expr("substr(content, 4)")).otherwise(
        F.col("content"))
    cols = ["file_path", "line_no", unbommed.alias("content")]
    assert got.count() == expected.count()
    assert got.select(cols).exceptAll(expected.select(cols)).count() == 0


def test_folder_load_reports_every_file(spark, tmp_path):
    from roadstar.plans.raw_loads import load_folder
    from roadstar.schemas import FILE_STAGING_SCHEMA
    from roadstar.sources.staging import create_staging, work_database
    from roadstar.sources.tables import shared_root, unique_name

    folder = tmp_path / "landing"
    folder.mkdir()
    h = "id;data_inversa;horario;uf;km;municipio\n"
    (folder / "a.csv").write_bytes((h + "1;13/02/2015;10:00:00;BA;1,5;ILHÉUS\n").encode("latin-1"))
    (folder / "b.csv").write_bytes(BOM + (h + "2;2015-02-14;11:00:00;ba;2;JEQUIÉ\n3;x;1:00;SP;1;Y\n").encode())
    (folder / "c.csv").write_bytes(b"id;uf\n4;BA\n")
    db = work_database(spark, f"{shared_root(spark)}/roadstar/warehouse")
    table = create_staging(spark, f"{db}.{unique_name('folder_test')}", FILE_STAGING_SCHEMA)
    report = {r.file_name: (r.status, r.rows_loaded)
              for r in load_folder(spark, str(folder), table, str(tmp_path / "work")).collect()}
    assert report == {"a.csv": ("loaded", 1), "b.csv": ("loaded", 1), "c.csv": ("rejected", 0)}
    names = {r.municipio for r in spark.table(table).collect()}
    assert names == {"ILHÉUS", "JEQUIÉ"}


def test_line_numbers_exact_across_file_blocks(spark, tmp_path):
    from roadstar.sources.csv_folder import write_folder_lines

    folder = tmp_path / "many"
    folder.mkdir()
    (folder / "big.csv").write_text("".join(f"line-{n};{'x' * (n % 37)}\n" for n in range(1, 3001)))
    (folder / "small.csv").write_text("h\nline-2\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = write_folder_lines(spark, str(folder), str(tmp_path / "work"))
        blocks = spark.read.parquet(str(tmp_path / "work" / "positions")).select("block").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 5
    rows = got.where("file_path = 'many/big.csv'").collect()
    assert len(rows) == 3000
    assert all(bytes(r.content).split(b";")[0] == f"line-{r.line_no}".encode() for r in rows)
    assert {r.line_no for r in got.where("file_path = 'many/small.csv'").collect()} == {1, 2}
