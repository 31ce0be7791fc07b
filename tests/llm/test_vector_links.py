"""Vector links against brute force, with copies, a crowded cluster and unusable vectors."""

import numpy as np
import pytest

from roadstar.llm import vector_links
from roadstar.sources.tables import new_run_dir


def brute_force(rows, threshold=0.9):
    usable = [i for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows if i in set(usable)}
    links, label = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    for i in usable:
        for j in usable:
            a, b = vectors[i], vectors[j]
            if i < j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                links[i] += 1
                links[j] += 1
                low, high = sorted((label[i], label[j]))
                label = {k: low if x == high else x for k, x in label.items()}
    return {i: (links[i], label[i], label[i] == i) for i, _ in rows}


@pytest.mark.parametrize(("bucket_rows", "block_rows"), [(512, 2048), (8, 10)])
def test_links_match_brute_force(spark, monkeypatch, bucket_rows, block_rows):
    monkeypatch.setattr(vector_links, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    vectors = []
    for spread, size in ((0.05, 60), (0.25, 40), (0.3, 30), (2.0, 60)):
        centre = rng.normal(size=16)
        vectors += [(centre + rng.normal(size=16) * spread).tolist() for _ in range(size)]
    vectors += [vectors[3]] * 5 + [[2 * x for x in vectors[3]]]
    vectors += [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [1.0, 2.1]]
    rows = [(i * 3 + 1, v) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, marks int").repartition(3)
    got = vector_links.vector_links(frame, new_run_dir(spark, "vectors-test")).collect()
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(rows)


def test_recall_plan():
    bits, tables = vector_links.plan(50_000, 0.9)
    assert 1 - (1 - (1 - np.arccos(0.9) / np.pi) ** bits) ** tables >= 1 - vector_links.MISSED


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_links.vector_links(frame, new_run_dir(spark, "vectors-test")).count() == 0
