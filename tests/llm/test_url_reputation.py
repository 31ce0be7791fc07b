"""URL parts, rules and host reputation.  All hosts are invented."""

import pytest
from pyspark.sql import functions as F

from roadstar.llm import url_reputation as u
from roadstar.sources.tables import new_run_dir

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]
URLS = {
    "https://WWW.Example.com/en/1?x=/a": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "x://a.net?u=http://b.com/": ("a.net", "", None, "allow"),
    "http://É.com/#f": ("É.com", "/", "com/", "allow"),
    "no scheme.com/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "://": ("", "", None, "allow"),
    "http://a\nb.com/x\ny": ("a\nb.com", "/x\ny", "com/", "allow"),
}


def test_parts_and_rules(spark):
    rows = [(i, url, "x") for i, url in enumerate(URLS)]
    got = u.judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES, new_run_dir(spark, "urls-test")).collect()
    assert {rows[r.page_id][1]: (r.host, r.path, r.rule, r.verdict) for r in got} == URLS


def test_reputation_spreads_from_labelled_pages(spark):
    pages = [(f"http://bad{i}.farm.net/{kind}/{j}",) for i in range(20) for j in range(10) for kind in ("es", "en")]
    pages += [(f"http://good{i}.com/{j}",) for i in range(20) for j in range(10)]
    pages += [("http://new.farm.net/en/1",), ("http://unknown.org/1",), ("http://good1.com",)]
    frame = spark.createDataFrame(pages, "url string").withColumn("page_id", F.monotonically_increasing_id())
    got = {(r.host, r.path): r.verdict for r in u.judge_urls(frame, RULES, new_run_dir(spark, "urls-test")).collect()}
    assert got["bad3.farm.net", "/en/1"] == "block"
    assert got["unknown.org", "/1"] == got["good1.com", ""] == "allow"


def test_hosts_without_bad_pages_pass(spark):
    pages = [(i, f"http://bad{i % 5}.farm{i % 3}.net/es/{i}") for i in range(300)] + [(300, "http://unknown.org/1")]
    got = u.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), RULES, new_run_dir(spark, "urls-test"))
    assert [r.page_id for r in got.where("verdict = 'allow'").collect()] == [300]


def test_path_rule_does_not_condemn_the_host(spark):
    pages = [(i, f"http://site{i % 10}.shop.net/{'es' if i % 40 < 10 else 'en'}/{i}") for i in range(800)]
    got = u.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), RULES, new_run_dir(spark, "urls-test"))
    assert {(r.path[:4], r.verdict) for r in got.collect()} == {("/es/", "block"), ("/en/", "allow")}


@pytest.mark.parametrize(("name", "domain", "suffix"), [
    ("a.b.example.com", "example.com", "com"), ("a.example.co.uk", "example.co.uk", "co.uk"), ("com", "com", "com"), ("10.0.0.1", "10.0.0.1", "1"), ("", "", ""),
    ("telco.de", "telco.de", "de"),
])
def test_levels(spark, name, domain, suffix):
    row = spark.range(1).select(u.registered_domain(F.lit(name)), u.suffix(F.lit(name))).first()
    assert tuple(row) == (domain, suffix)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert u.judge_urls(pages, RULES, new_run_dir(spark, "urls-test")).count() == 0
