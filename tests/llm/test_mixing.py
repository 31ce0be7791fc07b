"""Source targets, the schedule and the mixed texts against plain Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadstar.llm import mixing
from roadstar.sources.tables import new_run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, held, total = {}, set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in held)
        open_weight = sum(weight[s] for s in names if s not in held)
        target = {s: 3 * sizes[s] if s in held else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in held and target[s] > 3 * sizes[s]}
        if not above:
            return target
        held |= above


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice("abcdefgh") * rng.randrange(1, 6) + ("\n" if rng.random() < 0.1 else "") for _ in range(n))
    found = [(None, "b"), ("", "b"), (" \t", "é"), (text(6000), "a"), ("x", "tiny"), ("", "wordless")]
    found += [(text(rng.randrange(1, 300)), rng.choice(("a", "a", "a", "a", "b", "é", None, "Z", "small"))) for _ in range(400)]
    found += [(text(2), "small")]
    return [(i, t, s, i) for i, (t, s) in enumerate(found)] + [(7, found[7][0], found[7][1], 7), (None, "no id here", "a", 0)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start int").repartition(3)


def test_targets_are_met(spark, rows, docs):
    got = mixing.mix_words(docs, new_run_dir(spark, "mixing-test")).collect()
    sizes, count = Counter(), {}
    for i, t, s, _ in rows:
        count[i] = (len(WORD.findall(t or "")), s)
        sizes[s] += count[i][0]
    targets, taken = plain_targets(sizes), Counter()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    for r in got:
        size, source = count[r.doc_id]
        assert (r.size, r.source_size) == (size, sizes[source]) and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * size
        taken[source] += r.taken
    assert {s: taken[s] for s in sizes} == {s: round(targets[s]) for s in sizes}
    again = mixing.mix_words(docs.repartition(5), new_run_dir(spark, "mixing-test")).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_sources_alternate(spark):
    sources = spark.createDataFrame([(0, 60_000), (1, 30_000), (2, 9_999), (3, 1)], "source_no int, quota long")
    turns = [(r.source_no, r.block) for r in mixing.schedule(sources, 100).orderBy("turn").collect()]
    assert Counter(s for s, _ in turns) == {0: 600, 1: 300, 2: 100, 3: 1}
    for s in range(4):
        assert [b for x, b in turns if x == s] == list(range(sum(x == s for x, _ in turns)))
    for at in range(0, 300, 50):
        assert abs(sum(s == 0 for s, _ in turns[at:at + 50]) - 30) <= 3


def test_mixed_texts(spark, rows, docs):
    mixed = mixing.mix_documents(docs, new_run_dir(spark, "mixing-test"))
    assert mixed.columns == docs.columns
    texts = {r[0]: r[1] for r in rows}
    words, sizes, longest = Counter(), Counter(), Counter()
    for r in mixed.collect():
        assert texts[r.doc_id] == r.text
        words[r.source] += len(WORD.findall(r.text))
    # One document is there twice, and its rows are taken together.
    for i, t, s, _ in rows:
        n = len(WORD.findall(t or ""))
        sizes[s] += n
        longest[s] = max(longest[s], 2 * n if i == 7 else n)
    for source, target in plain_targets(sizes).items():
        assert round(target) <= words[source] < target + longest[source] + 1


def test_clashing_columns(spark, rows, docs):
    own = docs.withColumnsRenamed({"start": "turn"}).withColumns({"text_hash": F.lit(1), "pass": F.lit("x"), "size": F.lit(None).cast("int"), "part": F.lit(0)})
    mixed = mixing.mix_documents(own, new_run_dir(spark, "mixing-test"))
    assert mixed.columns == own.columns and mixed.where("text_hash = 1 AND pass = 'x'").count() == mixed.count() > 0


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_words(none, new_run_dir(spark, "mixing-test")).count() == 0
    assert mixing.mix_documents(none, new_run_dir(spark, "mixing-test")).count() == 0
