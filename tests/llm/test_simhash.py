"""SimHash fingerprints and groups against bit-by-bit brute force."""

import random
import re

import numpy as np
import pytest
import xxhash

from roadstar.llm import simhash
from roadstar.sources.tables import new_run_dir


def plain_fingerprint(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= radius and label[i] != label[j]:
                lo, hi = sorted((label[i], label[j]))
                label = [lo if x == hi else x for x in label]
    return label


TEXTS = ["", None, " \n\t", "one", "Two words", "a b c", "A B C", "É é\x0bÀ b c d", "x " * 500, "the quick brown fox jumps " * 9]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_by_definition(text):
    assert simhash.fingerprint((text or "").encode(), 3) == plain_fingerprint(text)


def test_long_texts_are_hashed_in_parts(monkeypatch):
    text = " ".join(map(str, range(1000)))
    whole = simhash.fingerprint(text.encode(), 3)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 64)
    assert simhash.fingerprint(text.encode(), 3) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_groups_match_brute_force(radius):
    rng = random.Random(radius)
    values, bucket = [], []
    for b, size in enumerate((70, 40, 9, 2, 2, 1)):
        base = rng.getrandbits(64)
        for _ in range(size):
            values.append(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}))
            bucket.append(b)
    got = simhash.close_groups(np.array(values, np.uint64), np.array(bucket), radius)
    at = 0
    for size in (70, 40, 9, 2, 2, 1):
        assert [x - at for x in got[at:at + size]] == plain_groups(values[at:at + size], radius)
        at += size


@pytest.mark.parametrize("bucket_rows", [1024, 3])
def test_links_lose_no_pair(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    rng = random.Random(5)
    values = []
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(6):
            values.append(value)
            value ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
    values = sorted(set(values))
    frame = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fingerprint long")
    label = {v: v for v in values}
    for r in simhash.close_links(frame, 2).collect():
        a, b = label[r.a % (1 << 64)], label[r.b % (1 << 64)]
        label = {k: min(a, b) if v == max(a, b) else v for k, v in label.items()}
    assert [values[i] for i in plain_groups(values, 2)] == [label[v] for v in values]


def test_documents_end_to_end(spark):
    base = " ".join(f"w{i}" for i in range(400))
    texts = [*TEXTS, base, base + " end", "start " + base, base, "other text altogether here"]
    rows = [(i + 5, t, "kept") for i, t in enumerate(texts)] + [(None, "a b c", "kept"), (8, "one again", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    groups = plain_groups(prints, 2)
    smallest = {g: min(r[0] for r, h in zip(rows, groups) if h == g and r[0] is not None) for g in groups}
    got = simhash.near_duplicates(docs, new_run_dir(spark, "simhash-test")).collect()
    expected = [(r[0], p, smallest[g]) for r, p, g in zip(rows, prints, groups)]
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=str) == sorted(expected, key=str)
    kept = simhash.drop_near_duplicates(docs, new_run_dir(spark, "simhash-test"))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert set(smallest.values()) <= set(ids) and len(ids) == len(set(ids)) + (ids.count(8) > 1)


def test_other_text_with_a_dropped_id_stays(spark):
    base = " ".join(f"w{i}" for i in range(50))
    rows = [(1, base), (2, base), (2, "other text altogether here"), (3, "other text altogether here")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), new_run_dir(spark, "simhash-test"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs, new_run_dir(spark, "simhash-test")).count() == 0


def test_rows_without_an_id_and_repeated_rows(spark):
    base = " ".join(f"w{i}" for i in range(50))
    rows = [(None, base, "x"), (None, base, "x"), (1, base, "b"), (1, base, "a"), (1, base, None), (1, base, "a"), (2, base, "c"), (3, None, "d")]
    for parts in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(parts)
        kept = simhash.drop_near_duplicates(docs, new_run_dir(spark, "simhash-test"))
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3], rows[7]], key=str)


def test_too_wide_a_radius_is_refused(spark):
    with pytest.raises(ValueError, match="radius"):
        simhash.near_duplicates(spark.createDataFrame([(1, "a")], "doc_id long, text string"), "unused", radius=4)
