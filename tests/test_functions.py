"""Boundary values of the column functions, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadstar.functions import (
    canonical_time,
    carnival_flag,
    day_shift,
    highway_label,
    highway_number,
    km_text,
    null_if_missing,
    parse_date,
    parse_decimal_comma,
    period_label,
    rounded_ratio,
    state_kept,
    state_matches,
)


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def mapped(spark, values, fn, type_name="string"):
    df = one_column(spark, values, type_name)
    return dict((r[0], r[1]) for r in df.select("v", fn(F.col("v")).alias("out")).collect())


def test_state_filter_keeps_case_variants_only(spark):
    out = mapped(spark, ["BA", "ba", "Ba", "bA", "SP", " BA", "BA ", "BAHIA", "NA", None], state_kept)
    assert out == {"BA": True, "ba": True, "Ba": True, "bA": True, "SP": False, " BA": False,
                   "BA ": False, "BAHIA": False, "NA": False, None: False}


def test_state_filter_equals_upper_comparison(spark):
    values = ["BA", "ba", "Ba", "bA", "ßA", "BÁ", "b", "BAA", "", None]
    df = one_column(spark, values)
    rows = df.select(
        F.coalesce(state_matches("v"), F.lit(False)), F.coalesce(F.upper("v") == "BA", F.lit(False))
    ).collect()
    assert all(a == b for a, b in rows)


def test_parse_km(spark):
    out = mapped(spark, ["12,5", "12.5", "-3,0", "300", "1.234,5", "abc", "12d", "nan", "", None, ".5", "7."],
                 parse_decimal_comma)
    assert out == {"12,5": 12.5, "12.5": 12.5, "-3,0": -3.0, "300": 300.0, "1.234,5": None, "abc": None,
                   "12d": None, "nan": None, "": None, None: None, ".5": 0.5, "7.": 7.0}


def test_parse_date(spark):
    d = dt.date
    out = mapped(spark, ["2017-03-01", "01/03/2017", "1/3/17", "29/02/2016", "31/02/2015", "2020-02-30",
                         "sem data", " 2019-05-04 ", "04/08/18", None], parse_date)
    assert out == {"2017-03-01": d(2017, 3, 1), "01/03/2017": d(2017, 3, 1), "1/3/17": d(2017, 3, 1),
                   "29/02/2016": d(2016, 2, 29), "31/02/2015": None, "2020-02-30": None, "sem data": None,
                   " 2019-05-04 ": d(2019, 5, 4), "04/08/18": d(2018, 8, 4), None: None}


def test_carnival_flag(spark):
    d = dt.date
    days = [d(2015, 2, 13), d(2015, 2, 18), d(2017, 3, 1), d(2022, 4, 24), d(2015, 2, 12), d(2015, 2, 19),
            d(2022, 3, 1), d(2026, 2, 17), None]
    out = mapped(spark, days, carnival_flag, "date")
    assert [out[x] for x in days] == [True, True, True, True, False, False, False, False, False]


def test_day_shift_is_text_comparison(spark):
    out = mapped(spark, ["06:00:00", "17:59:59", "05:59:59", "18:00:00", "6:30:00", "xx:xx", None], day_shift)
    assert out == {"06:00:00": "Dia", "17:59:59": "Dia", "05:59:59": "Noite", "18:00:00": "Noite",
                   "6:30:00": "Noite", "xx:xx": "Noite", None: "Noite"}


def test_canonical_time(spark):
    out = mapped(spark, ["6:30", "06:30:00", "23:59:59", "25:00:00", "12:60", "abc", "xx:xx", None],
                 canonical_time)
    assert out == {"6:30": "06:30:00", "06:30:00": "06:30:00", "23:59:59": "23:59:59", "25:00:00": None,
                   "12:60": None, "abc": None, "xx:xx": None, None: None}


def test_highway_number_and_label(spark):
    df = one_column(spark, ["116", "116.0", "0116", "020", "BR-116", "(null)", "NA", None])
    rows = {r[0]: (r[1], r[2]) for r in df.select(
        "v", highway_number("v").alias("n"), highway_label(highway_number("v"))).collect()}
    assert rows == {"116": (116, "BR-116"), "116.0": (116, "BR-116"), "0116": (116, "BR-116"),
                    "020": (20, "BR-20"), "BR-116": (None, None), "(null)": (None, None),
                    "NA": (None, None), None: (None, None)}


def test_km_text(spark):
    out = mapped(spark, [300.0, 12.5, -3.0, 0.1, 1e7, 1.5e-5, None], km_text, "double")
    assert out == {300.0: "300", 12.5: "12.5", -3.0: "-3", 0.1: "0.1", 1e7: "10000000",
                   1.5e-5: "0.000015", None: None}


def test_km_text_round_trips(spark):
    values = [k / 10 for k in range(0, 20000, 7)] + [k / 100 for k in range(0, 5000, 13)]
    df = one_column(spark, values, "double")
    bad = df.where(km_text("v").cast("double") != F.col("v")).count()
    assert bad == 0
    texts = df.select(km_text("v")).collect()
    assert all(not t[0].endswith(".0") and "E" not in t[0] for t in texts)


def test_period_label_and_rounding(spark):
    df = spark.createDataFrame([(True, 8, 3), (False, 1, 8), (None, 203, 200), (True, 1, 0)],
                               "f boolean, n int, d int")
    rows = df.select(period_label("f"), rounded_ratio("n", "d")).collect()
    assert [tuple(r) for r in rows] == [("Carnaval", 2.67), ("Resto do Ano", 0.12),
                                        ("Resto do Ano", 1.01), ("Carnaval", None)]


def test_missing_tokens_become_null(spark):
    values = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "#N/A", "n/a", "", " NA", "x", None]
    out = mapped(spark, values, null_if_missing)
    assert [out[v] for v in values] == [None] * 10 + [" NA", "x", None]


def test_key_of_filled_attributes_equals_the_member_key(spark):
    from roadstar.functions.keys import filled_member_key, member_key

    rows = spark.createDataFrame([(1, "a|", "b"), (-20, "", "ã:1"), (116, "~", "|")], "n int, s string, t string")
    assert rows.where(filled_member_key("n", "s", "t") != member_key("n", "s", "t")).count() == 0
    assert rows.where(filled_member_key("s") != member_key("s")).count() == 0
