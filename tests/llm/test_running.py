"""Running totals within large groups against a plain sum."""

import random

from pyspark.sql import functions as F

from roadstar.llm.running import running_start


def test_running_start_equals_a_plain_sum(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("x", "y") for i in range(100)]
    frame = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "g string, i long, v long")
    got = running_start(frame, "g", F.floor(F.col("i") / 8), ["i"], "v", "start").collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.start == sum(v for g, i, v in rows if g == r.g and i < r.i)
