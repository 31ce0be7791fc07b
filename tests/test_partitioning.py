"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from comparing import data_dir, normalized
from roadstar.plans import jobs

JOBS = [jobs.top_causes, jobs.carnival_vs_rest, jobs.km_segment_hotspots, jobs.resent_accident_ids,
        jobs.upsert_staging_latest, jobs.parse_raw_lines_job]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_with_other_partition_counts(spark, job):
    folder = f"{data_dir()}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(normalized(job(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
