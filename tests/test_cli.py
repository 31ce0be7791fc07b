"""The command line loads files into a warehouse, reports from it, and runs jobs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from comparing import data_dir
from roadstar.__main__ import available_jobs, main


def test_lists_jobs():
    names = available_jobs()
    assert {"load_star", "carnival_vs_rest", "raw_files_to_staging"} <= set(names)
    assert "records" in names and "_database" not in names and "star" not in names


def test_runs_a_job(spark, tmp_path):
    out = tmp_path / "out"
    assert main(["top_causes", f"{data_dir()}/sf0.001", str(out)]) == 0
    assert pq.read_table(str(out)).num_rows == 10


def test_loads_and_reports(spark, tmp_path, capsys):
    # Made-up accident files.
    head = "id;data_inversa;horario;uf;br;km;municipio;causa_acidente;mortos"
    files = {
        "first/a.csv": [head, "1;13/02/2015;09:00:00;BA;116;1,5;X;Sono;1", "2;01/03/2016;19:00:00;BA;101;2;Y;Chuva;0", "3;01/03/2016;19:00:00;SP;101;2;Y;Chuva;0"],
        "first/b.csv": [head.replace("horario", "hora"), "4;13/02/2015;09:00:00;BA;116;1,5;X;Sono;1"],
        "second/c.csv": [head.upper(), "5;2016-05-01;10:00:00;ba;116;7;Z;Sono;2"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    root, table = str(tmp_path / "warehouse"), "cli_staging"
    assert main(["load", str(tmp_path / "first"), root, "--table", table]) == 0
    assert capsys.readouterr().out.splitlines()[-3:] == ["file_name\tstatus\trows_loaded", "a.csv\tloaded\t2", "b.csv\trejected\t0"]
    # A later session knows nothing of the table but its place.
    spark.sql(f"DROP TABLE {table}")
    assert main(["load", str(tmp_path / "second"), root, "--table", table]) == 0
    assert spark.table(table).count() == 3
    capsys.readouterr()
    assert main(["report", "accidents_per_year", root]) == 0
    assert capsys.readouterr().out.splitlines() == ["ano\tqtd_acidentes", "2015\t1", "2016\t2"]
    assert main(["report", "top_highways", root, "--output", str(tmp_path / "top")]) == 0
    assert pq.read_table(str(tmp_path / "top")).to_pylist()[0] == {"br": "BR-116", "qtd_acidentes": 2, "total_mortos": 3}
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", root])


def test_follows_a_download(spark, tmp_path, capsys):
    # Made-up accident files; the second download revises one of them.
    head, kept = "id;data_inversa;horario;uf;br;km;municipio;causa_acidente;mortos", "1;13/02/2015;09:00:00;BA;116;1,5;X;Sono;1"
    downloads = {"first": {"a.csv": [head, kept, "2;01/03/2016;19:00:00;BA;101;2;Y;Chuva;0"], "b.csv": [head, kept]},
                 "second": {"a.csv": [head, kept, "2;01/03/2016;19:00:00;BA;101;2;Y;Chuva;1"], "b.csv": [head, kept]}}
    root = str(tmp_path / "warehouse")
    for name, files in downloads.items():
        folder = tmp_path / name / "dados"
        folder.mkdir(parents=True)
        for file, lines in files.items():
            (folder / file).write_text("\n".join(lines) + "\n")
        assert main(["sync", str(folder), root]) == 0
    assert capsys.readouterr().out.splitlines()[-2:] == ["a.csv\tchanged\t2\t2\t1\t1", "b.csv\tunchanged\t1\t1\t0\t0"]
    assert main(["report", "top_highways", root]) == 0
    assert capsys.readouterr().out.splitlines()[1:] == ["BR-116\t2\t2", "BR-101\t1\t1"]
