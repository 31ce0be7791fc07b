"""Text measures against plain Python; robust outliers on planted junk."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from roadstar.llm import quality_rules
from roadstar.sources.tables import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\x0b ", "one", "é ß 漢字 😀 x", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40,
             "line\n\n line\nline\n \nother line\nline", "a|b <c> 100% #1 $5 & *", "  no-break space \x1f unit"]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["\t".join(rng.choice("ab") + rng.choice(" \n") for _ in range(30)) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", quality_rules.measures(F.col("text")).alias("m"))
    for r in rows.collect():
        assert tuple(r.m[:5]) == plain_measures(texts[r.i]), texts[r.i]


def prose(rng, n=120):
    return " ".join("".join(rng.choice(("ba", "to", "ri", "sel", "an")) for _ in range(rng.randrange(1, 5))) for _ in range(n))


def test_junk_is_rejected_and_prose_is_kept(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, rng.randrange(60, 400)), ("en", None)[i % 2], "s", i) for i in range(600)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(rng).split()), "en", "s", i) for i in range(60)]
    junk += [(2000 + i, " ".join(w for w in prose(rng, 15).split() for _ in range(7)), None, "s", i) for i in range(60)]
    rare = [(3000, prose(rng), "fr", "t", 0), (3001, "too short", "fr", "t", 0), (3002, None, None, None, None), (None, prose(rng), "en", "s", 0)]
    docs = spark.createDataFrame(rows + junk + rare, "doc_id long, text string, lang string, source string, measures int")
    kept = quality_rules.keep_good_documents(docs, new_run_dir(spark, "quality-test"))
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {*range(600), 3000, None}


def test_few_documents_are_judged_by_all(spark):
    rng = random.Random(4)
    junk = lambda: " ".join(w + "###" for w in prose(rng).split())
    rows = [(i, prose(rng, rng.randrange(60, 400)), "en") for i in range(60)] + [(100 + i, junk(), "en") for i in range(5)]
    rare = [(200, prose(rng), "fr"), (201, junk(), "fr")]
    more = [(300 + i, prose(rng, rng.randrange(60, 400)), "en") for i in range(60)]
    for docs in (rows + rare, rows + more + rare):
        frame = spark.createDataFrame([(*r, "s") for r in docs], "doc_id long, text string, lang string, source string")
        kept = {r.doc_id for r in quality_rules.keep_good_documents(frame, new_run_dir(spark, "quality-test")).collect()}
        assert kept == {r[0] for r in docs if "#" not in r[1]}


def plain_estimate(x, coverage=quality_rules.COVERAGE):
    """The smallest-determinant covariance of many random starts, refined until it stays."""
    rng, size, best = np.random.default_rng(0), int(np.ceil(coverage * len(x))), None
    tolerance = np.diag(np.square(list(quality_rules.STATISTICS.values())))
    moments = lambda part: (part.mean(0), np.cov(part.T, bias=True) * quality_rules._spread_correction() + tolerance)
    for _ in range(30):
        mean, cov = moments(x[rng.choice(len(x), 20, replace=False)])
        for _ in range(50):
            off = x - mean
            mean, cov = moments(x[np.argsort(np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov), off), kind="stable")[:size]])
        if best is None or np.linalg.det(cov) < np.linalg.det(best[1]):
            best = mean, cov
    return best


def test_estimates_equal_numpy(spark):
    rng = np.random.default_rng(1)
    clean = rng.multivariate_normal([1, 0, 0, -1], np.diag([.04, .01, .02, .09]) + .005, 1600)
    x = np.concatenate([clean, rng.normal([3, 2, 1, -4], .05, (400, 4))])
    rows = spark.createDataFrame([("a", *r) for r in x.tolist()] + [("b", *r) for r in clean.tolist()], "pool string, x_0 double, x_1 double, x_2 double, x_3 double")
    for r in quality_rules.robust_estimates(rows, new_run_dir(spark, "quality-test")).collect():
        mean, cov = plain_estimate(x if r.pool == "a" else clean)
        assert r.n == (2000 if r.pool == "a" else 1600)
        assert np.allclose([r[f"mean_{i}"] for i in range(4)], mean, atol=.02)
        assert np.allclose([r[f"cov_{i}_{j}"] for i in range(4) for j in range(i + 1)], cov[np.tril_indices(4)], atol=.006)


def test_one_more_document_hardly_moves_an_estimate(spark):
    rng = random.Random(5)
    known = []
    for size in (99, 100, 101):
        rng.seed(5)
        rows = [(prose(rng, rng.randrange(60, 400)), "en", "a") for _ in range(400)] + [(prose(rng, rng.randrange(20, 60)), "en", "b") for _ in range(size)]
        docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("measures", quality_rules.measures(F.col("text")))
        work_dir = new_run_dir(spark, "quality-test")
        quality_rules.judge(docs, work_dir)
        row = spark.read.parquet(f"{work_dir}/known").where("_source = 'b'").first()
        known.append([row[f"mean_{i}"] for i in range(4)] + [row[f"cov_{i}_{i}"] for i in range(4)])
    assert np.allclose(known[0], known[1], rtol=.03, atol=.002) and np.allclose(known[1], known[2], rtol=.03, atol=.002)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert quality_rules.keep_good_documents(docs, new_run_dir(spark, "quality-test")).count() == 0
