"""Pseudonyms: permutations, forms, validity and links.  All personal data here is invented."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from roadstar.llm import pseudonyms as p

KEY = b"test key"


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation(size):
    found = [p.permute(i, size, KEY) for i in range(size)]
    assert sorted(found) == list(range(size))
    assert size < 90 or found != [p.permute(i, size, b"other") for i in range(size)]


def form(text):
    text = re.sub("[0-9a-f]{32,}", lambda m: "9" * len(m[0]), text)
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


PERSONAL = [
    "jo.doe34@mail7.example.com", "4111111111111111", "4111-1111-1111-1111", "378282246310005", "+1 (017) 555-7713", "555-123-4567", "+49 30 1234567",
    "78.44.219.6", "1985-03-12", "31/12/1999", "12/31/1999", "123-45-6789", "GB82 WEST 1234 5698 7654 32", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"',
]
ORDINARY = [
    "Version 2.0.", "4111111111111112", "1234567890123456789012", "999.1.1.1", "2021-02-30", "45/45/2020", "000-12-3456", "a@b", "1,234,567 people", "1/2", "3.14159",
    "GB00 WEST 1234 5698 7654 32", "token = value", "chapter 12, page 2024", "",
]


@pytest.mark.parametrize("value", PERSONAL)
def test_values_keep_their_form_and_links(value):
    one, n = p.pseudonymise(f"Ask {value}, or {value}### now", KEY)
    new = one[4:].split(", or ")[0]
    assert n == 2 and new != value and one == f"Ask {new}, or {new}### now"
    assert form(new) == form(value)
    assert p.pseudonymise(new, KEY)[1] == 1  # still valid
    assert p.pseudonymise(value, b"other key")[0] != new


@pytest.mark.parametrize("text", ORDINARY)
def test_ordinary_text_stays(text):
    assert p.pseudonymise(text, KEY) == (text, 0)


def test_neighbours_are_told_apart():
    text, n = p.pseudonymise("call +1 (017) 555-7713 4929348385146306 5555555555554444 97.51.17.173 é.5@mail.example.org", KEY)
    assert n >= 4 and form(text) == form("call +1 (017) 555-7713 4929348385146306 5555555555554444 97.51.17.173 é.5@mail.example.org")
    assert "7713" not in text and "5555555555554444" not in text


@pytest.mark.parametrize("value", ["ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "BE68539007547034", "BE68 5390 0754 7034", "NO93 8601 1117 947"])
@pytest.mark.parametrize("after", [" BIC CAIXESBB", " 12", " IBAN", " AT61 1904 3002 3457 3201", ""])
def test_account_ends_where_its_country_says(value, after):
    # Published example numbers in sentences made up for the test; nobody's accounts.
    text, n = p.pseudonymise(f"To {value}{after}", KEY)
    assert n == 1 + after.startswith(" AT") and text[3:3 + len(value)] == p.pseudonymise(value, KEY)[0] != value
    assert after.startswith(" AT") or text.endswith(after)


def test_same_date_in_any_form():
    a, b = (p.pseudonymise(t, KEY)[0] for t in ("2001-05-17", "17.05.2001"))
    assert date.fromisoformat(a).strftime("%d.%m.%Y") == b


def test_long_unbroken_text_is_quick():
    assert p.pseudonymise("a1" * 300_000 + "@", KEY)[1] == 0


def test_documents(spark):
    rows = [(1, None, 3), (2, "", 3), (2, "plain", 3), (None, "mail jo.doe34@mail7.example.com", 3), (5, "mail jo.doe34@mail7.example.com " * 2000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int")
    out = p.pseudonymise_documents(docs, KEY)
    assert out.columns == docs.columns
    new = p.pseudonymise(rows[3][1], KEY)[0]
    assert sorted(map(tuple, out.collect()), key=str) == sorted([*rows[:3], (None, new, 3), (5, (new + " ") * 2000, 3)], key=str)
    counts = docs.select(p.pseudonyms(F.col("text"), KEY)["n_replaced"].alias("n")).collect()
    assert sorted(r.n for r in counts) == [0, 0, 0, 1, 2000]
    assert p.pseudonymise_documents(docs.limit(0), KEY).count() == 0
