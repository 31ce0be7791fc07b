"""Quality rules: fixed limits first, then robust outliers within a language and source.

Each text is measured by counts that need only its own words.  A document that
fails a fixed limit is rejected.  For the others four statistics are compared
with those of the same language and source: the Mahalanobis distance from a
minimum-covariance-determinant estimate, which follows the most compact three
quarters of a group and so isn't drawn towards junk.  Each group's estimate is
blended with that of its language, and this with that of all documents, the
more the fewer documents it has.  So a small group is judged mostly by its
like, and no number of documents switches the estimate.

Everything is built-in column functions.  Texts are measured where they are
read; only sums per group are shuffled, combined before they travel.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
#: Statistic and the standard deviation that always counts as ordinary spread.
STATISTICS = {"word_length": 0.1, "symbols": 0.01, "duplicate_lines": 0.1, "variety": 0.15}
#: Share of a group that the estimate follows.
COVERAGE = 0.75
#: Refinements go on while some estimate's log determinant falls by STILL_FALLING, up to MAX_TURNS of them.
STILL_FALLING, MAX_TURNS = 0.05, 25
#: How rarely an ordinary document may be as far out as a rejected one.
OUTLIER_CHANCE = 1e-8
#: Documents with which a group weighs as much as what it is blended with.
EQUAL_ROWS = 100
#: Estimates that tasks may hold beside the rows, a few hundred bytes each; with more, Spark plans the join.
HELD_ESTIMATES = 50_000


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of WINDOW_WORDS words that occur twice or more, the first time included."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        groups = _let(placed, lambda s: F.filter(
            F.transform(s, lambda x, k: F.when(
                (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"]
            )), lambda i: i.isNotNull()
        ))
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("sum"))
        return F.aggregate(
            F.sort_array(groups), start,
            lambda a, i: F.struct(i.alias("last"), (a["sum"] + F.least(F.lit(WINDOW_WORDS), i - a["last"])).alias("sum")),
            lambda a: a["sum"],
        )

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW_WORDS - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS))
    )
    found = _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW_WORDS, found).otherwise(0)


def measures(text: Column) -> Column:
    """Struct of a text's counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_different_words.

    Words are runs of anything but ASCII white space.  A NULL text has none.
    """
    whole = F.coalesce(text.cast("string"), F.lit(""))

    def counted(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return _let(F.array_remove(F.split(t, r"[\x20\x09-\x0D]+"), ""), lambda w: _let(lines, lambda ls: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(ls).cast("long").alias("n_lines"),
            F.size(F.array_distinct(w)).cast("long").alias("n_different_words"),
        )))

    return _let(whole, counted)


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])


def statistics(m: Column) -> list[Column]:
    """The four transformed statistics, in the order of STATISTICS; all are finite."""
    words, chars = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["word_chars"], F.lit(1))
    return [
        F.log(chars / words),
        m["n_symbols"] / chars,
        m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        # The number of different words grows with a text's length to about this power.
        F.log(F.greatest(m["n_different_words"], F.lit(1)) / F.pow(words, F.lit(0.85))),
    ]


def _chi2_4(x: float) -> float:
    """Chance that a chi-square variable with four degrees of freedom exceeds x."""
    return math.exp(-x / 2) * (1 + x / 2)


def _chi2_4_quantile(exceeded: float) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_4(mid) > exceeded else (low, mid)
    return high


def _spread_correction() -> float:
    """By how much the covariance of a normal group's central COVERAGE falls short of the whole group's."""
    x = _chi2_4_quantile(1 - COVERAGE)
    return COVERAGE / (1 - _chi2_4(x) - math.exp(-x / 2) * (x / 2) ** 2 / 2)


def _whitening(moments: DataFrame) -> DataFrame:
    """Add the inverse of the covariance's Cholesky factor (white_i_j) and the log determinant."""
    df, n = moments, len(STATISTICS)
    for i in range(n):
        for j in range(i + 1):
            rest = F.col(f"cov_{i}_{j}") - sum((F.col(f"low_{i}_{k}") * F.col(f"low_{j}_{k}") for k in range(j)), F.lit(0.0))
            df = df.withColumn(f"low_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-12))) if i == j else rest / F.col(f"low_{j}_{j}"))
    for i in range(n):
        for j in range(i + 1):
            rest = sum((F.col(f"low_{i}_{k}") * F.col(f"white_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            df = df.withColumn(f"white_{i}_{j}", (F.lit(1.0) if i == j else -rest) / F.col(f"low_{i}_{i}"))
    log_det = sum((2 * F.log(f"low_{i}_{i}") for i in range(n)), F.lit(0.0))
    return df.withColumn("log_det", log_det).drop(*(c for c in df.columns if c.startswith("low_")))


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance, with the estimate beside the row."""
    off = [x[i] - F.col(f"mean_{i}") for i in range(len(x))]
    return sum(F.pow(sum(F.col(f"white_{i}_{j}") * off[j] for j in range(i + 1)), F.lit(2)) for i in range(len(x)))


def _pools() -> list[Column]:
    """The three groups a document is in: all documents, its language, and its language and source."""
    nulls = {"ignoreNullFields": "false"}
    return [F.lit("all"), F.to_json(F.struct("lang"), nulls), F.to_json(F.struct("lang", "source"), nulls)]


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Three estimates per pool to start from: by quartiles, by the outer tenths, and by mean and covariance."""
    n, tolerances = len(STATISTICS), [t ** 2 for t in STATISTICS.values()]
    x = [f"x_{i}" for i in range(n)]
    known = rows.groupBy("pool").agg(
        *(F.percentile_approx(c, [0.1, 0.25, 0.5, 0.75, 0.9], 1000).alias(c) for c in x),
        *(F.avg(c).alias(f"avg_{i}") for i, c in enumerate(x)),
        *(F.covar_pop(x[i], x[j]).alias(f"covar_{i}_{j}") for i in range(n) for j in range(i + 1)),
    )

    def spread(low: int, high: int, width: float) -> list[Column]:
        """Medians, and variances as a normal distribution with these percentiles has them; ``width`` is its standard distance."""
        return [F.col(c)[2].alias(f"mean_{i}") for i, c in enumerate(x)] + [
            (F.pow((F.col(x[i])[high] - F.col(x[i])[low]) / width, F.lit(2)) + tolerances[i] if i == j else F.lit(0.0)).alias(f"cov_{i}_{j}")
            for i in range(n) for j in range(i + 1)
        ]

    plain = [F.col(f"avg_{i}").alias(f"mean_{i}") for i in range(n)] + [
        (F.col(f"covar_{i}_{j}") + (tolerances[i] if i == j else 0.0)).alias(f"cov_{i}_{j}") for i in range(n) for j in range(i + 1)
    ]
    starts = F.explode(F.array(*(F.struct(F.lit(k).alias("start"), *c) for k, c in enumerate((spread(1, 3, 1.349), spread(0, 4, 2.563), plain)))))
    return known.select("pool", starts.alias("s")).select("pool", "s.*")


def robust_estimates(rows: DataFrame, work_dir: str) -> DataFrame:
    """(pool, n, mean_i, cov_i_j): the minimum-covariance-determinant estimate of each pool of rows (pool, x_i).

    Each of several first estimates is refined: the nearest COVERAGE of the
    pool gives the next estimate, whose determinant is smaller, until none
    falls any more.  The smallest is kept.  ``rows`` is read several times, so
    pass a written table.
    """
    spark, n = rows.sparkSession, len(STATISTICS)
    names, key = [f"x_{i}" for i in range(n)], ["pool", "start"]

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    estimate = written(_whitening(_first_estimates(rows)), "estimate-0")
    small = estimate.count() <= HELD_ESTIMATES
    beside = F.broadcast if small else lambda df: df
    correction = _spread_correction()
    for turn in range(1, MAX_TURNS + 1):
        far = rows.join(beside(estimate), "pool").select(*key, *names, _distance([F.col(c) for c in names]).alias("far"))
        limit = written(far.groupBy(*key).agg(F.percentile_approx("far", COVERAGE, 1000).alias("limit")), f"limit-{turn}")
        core = far.join(beside(limit), key).where("far <= limit")
        moments = core.groupBy(*key).agg(
            *(F.avg(c).alias(f"mean_{i}") for i, c in enumerate(names)),
            *((F.covar_pop(names[i], names[j]) * correction + (tolerance ** 2 if i == j else 0.0)).alias(f"cov_{i}_{j}")
              for i, tolerance in enumerate(STATISTICS.values()) for j in range(i + 1)),
        )
        before, estimate = estimate.select(*key, F.col("log_det").alias("before")), written(_whitening(moments), f"estimate-{turn}")
        # The first estimates cover whole pools, so their determinants say nothing about the next.
        if turn > 1 and estimate.join(before, key).where(F.col("log_det") < F.col("before") - STILL_FALLING).isEmpty():
            break
    kept = [c for c in estimate.columns if c.startswith(("mean_", "cov_"))]
    best = estimate.groupBy("pool").agg(F.min_by(F.struct(*kept), F.struct("log_det", "start")).alias("e")).select("pool", "e.*")
    return written(best.join(rows.groupBy("pool").agg(F.count(F.lit(1)).alias("n")), "pool"), "estimates")


def _blended(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add to (pool_0, pool_1, pool_2) the estimate of the last, blended with those before it by their weights."""
    n = len(STATISTICS)
    moments = [f"mean_{i}" for i in range(n)] + [f"cov_{i}_{j}" for i in range(n) for j in range(i + 1)]
    df = groups.join(estimates.drop("n").withColumnRenamed("pool", "pool_0"), "pool_0")
    for level in (1, 2):
        own = estimates.select(F.col("pool").alias(f"pool_{level}"), F.col("n").alias("own_n"), *(F.col(c).alias(f"own_{c}") for c in moments))
        df = df.join(own, f"pool_{level}")
        # Squared, since a few documents say next to nothing about a covariance.
        size = F.pow("own_n", F.lit(2))
        w = size / (size + EQUAL_ROWS ** 2)
        apart = [F.col(f"own_mean_{i}") - F.col(f"mean_{i}") for i in range(n)]
        both = {c: w * F.col(f"own_{c}") + (1 - w) * F.col(c) for c in moments}
        # Two groups together also spread by how far apart their centres are.
        both |= {f"cov_{i}_{j}": both[f"cov_{i}_{j}"] + w * (1 - w) * apart[i] * apart[j] for i in range(n) for j in range(i + 1)}
        df = df.withColumns(both).drop("own_n", *(f"own_{c}" for c in moments))
    return df


def judge(measured: DataFrame, work_dir: str) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that hold lang, source and ``measures`` (a struct).

    A document fails by a fixed limit, or by its distance from the blended
    estimate of its language and source.  NULL is a language or source like
    any other.  ``measured`` is read several times, so pass a written table;
    ``work_dir`` is an unused folder on shared storage.
    """
    spark = measured.sparkSession
    usable = measured.where(~base_failed(F.col("measures")))
    usable.select(
        F.explode(F.array(*_pools())).alias("pool"), *(x.alias(f"x_{i}") for i, x in enumerate(statistics(F.col("measures"))))
    ).write.parquet(f"{work_dir}/statistics")
    estimates = robust_estimates(spark.read.parquet(f"{work_dir}/statistics"), work_dir)

    groups = usable.select("lang", "source").distinct().select(
        F.col("lang").alias("_lang"), F.col("source").alias("_source"), *(p.alias(f"pool_{i}") for i, p in enumerate(_pools()))
    )
    # Written first, so that Spark knows how small the table is before it plans the join.
    _whitening(_blended(groups, estimates)).drop("pool_0", "pool_1", "pool_2").write.parquet(f"{work_dir}/known")
    known = spark.read.parquet(f"{work_dir}/known")
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    near = F.coalesce(_distance(statistics(F.col("measures"))) <= _chi2_4_quantile(OUTLIER_CHANCE), F.lit(True))
    failed = base_failed(F.col("measures"))
    return measured.join(known, same, "left").select(
        *(measured[c] for c in measured.columns), failed.alias("base_failed"), (~failed & near).alias("kept")
    )


def keep_good_documents(docs: DataFrame, work_dir: str) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns.

    The texts are written once beside their measures, which spares both a
    second measuring and a shuffle of texts.
    """
    path = f"{work_dir}/measured"
    docs.select("lang", "source", F.struct(*docs.columns).alias("row"), measures(F.col("text")).alias("measures")).write.parquet(path)
    return judge(docs.sparkSession.read.parquet(path), work_dir).where("kept").select("row.*")
