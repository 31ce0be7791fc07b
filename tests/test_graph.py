"""Connected components against plain Python."""

import random

from roadstar.operators.graph import connected_components
from roadstar.sources.tables import new_run_dir


def components_of(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in list(root)}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(1000, 1100)]
    star = [(5000, 4000 + i) for i in range(60)]
    scattered = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    odd = [(7, 7), (None, 3), (3, None), (None, None), (1, 2), (2, 1), (1, 2)]
    links = chain + star + scattered + odd
    frame = spark.createDataFrame(links, "a long, b long")
    got = connected_components(frame, new_run_dir(spark, "graph-test")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == components_of(links)


def test_components_of_no_links(spark):
    frame = spark.createDataFrame([], "a long, b long")
    assert connected_components(frame, new_run_dir(spark, "graph-test")).count() == 0
