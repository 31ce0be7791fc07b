"""Twelve hand-written accident rows on the holiday, shift and key boundaries.

All values are made up for the tests.  Rows 1-4 sit on the Carnival and
day/night boundaries; row 2 differs from row 1 only in direction, row 4 only
in the case of its state; rows 7 and 8 have an unknown time and km; rows 10
and 11 test the April 2022 Carnival; rows 5 (other state), 6 (impossible
date) and 9 (no state) never reach staging.
"""

from __future__ import annotations

from roadstar.schemas import RAW_COLUMNS

GOLDEN_ROWS = [
    ("1", "13/02/2015", "06:00:00", "BA", "101", "12,5", "ILHÉUS", "Velocidade", "Crescente", "1"),
    ("2", "18/02/2015", "17:59:59", "BA", "101", "12,50", "ILHÉUS", "Velocidade", "Decrescente", "0"),
    ("3", "19/02/2015", "18:00:00", "BA", "116", "300", "JEQUIÉ", "Sono", "Crescente", "2"),
    ("4", "12/02/2015", "05:59:59", "ba", "116", "300,0", "JEQUIÉ", "Sono", "Crescente", "0"),
    ("5", "13/02/2015", "12:00:00", "SP", "116", "10", "REGISTRO", "Sono", "Crescente", "5"),
    ("6", "31/02/2015", "12:00:00", "BA", "101", "12,5", "ILHÉUS", "Sono", "Crescente", "0"),
    ("7", "14/02/2015", "", "BA", "101", "12,5", "ILHÉUS", "Velocidade", "Crescente", "0"),
    ("8", "20/06/2015", "09:00:00", "BA", "324", "abc", "SALVADOR", "Sono", "Crescente", "0"),
    ("9", "13/02/2015", "12:00:00", "", "101", "12,5", "ILHÉUS", "Sono", "Crescente", "0"),
    ("10", "20/04/2022", "23:30:00", "BA", "324", "520,1", "SALVADOR", "Álcool", "Crescente", "1"),
    ("11", "01/03/2022", "10:00:00", "BA", "101", "700", "EUNÁPOLIS", "Velocidade", "Crescente", "0"),
    ("12", "13/02/2015", "20:00:00", "BA", "101", "12,5", "ILHÉUS", "Álcool", "Crescente", "0"),
]
GOLDEN_COLUMNS = ["id", "data_inversa", "horario", "uf", "br", "km", "municipio", "causa_acidente",
                  "sentido_via", "mortos"]


def golden_records(spark):
    """The twelve rows as accident records; other raw columns hold one constant."""
    rows = []
    for i, values in enumerate(GOLDEN_ROWS):
        given = dict(zip(GOLDEN_COLUMNS, values))
        raw = [given.get(c, "1" if c in ("pessoas", "feridos", "veiculos", "ilesos") else "x")
               for c in RAW_COLUMNS]
        rows.append(["golden.csv", i + 2] + raw)
    schema = "source_file string, line_no int, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr("*", "timestamp_ntz'2016-01-06 12:00:00' AS ingested_at")
