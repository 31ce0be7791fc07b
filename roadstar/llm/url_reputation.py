"""URL filtering by rules, and by the reputation that a host's pages give it.

Rules decide the pages they cover.  Every other page is judged by its host:
the share of bad pages among the host's, shrunk towards that of its registered
domain, which is shrunk towards its suffix, and that towards all pages.  How
strongly each level shrinks is estimated from how much the level's members
differ (a beta-binomial model), and each level's doubt is handed down to the
next.  A host is blocked only if its share of bad pages is above the limit
beyond reasonable doubt, so hosts that little is known of pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Second labels that are part of a public suffix before a two-letter country label, as in co.uk.
SHARED_SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "ne", "net", "or", "org")
#: A host is blocked if its share of bad pages lies above LIMIT by DOUBT standard deviations.
LIMIT, DOUBT = 0.5, 2.0


def host(url: Column) -> Column:
    """What stands between ``://`` and the path, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def suffix(host: Column) -> Column:
    """A host's public suffix: its last label, or the last two as in ``co.uk``."""
    return F.regexp_extract(host, rf"((?:(?<![^.])(?:{'|'.join(SHARED_SECOND_LABELS)})\.[a-z]{{2}}|[^.]*))$", 1)


def registered_domain(host: Column) -> Column:
    """The suffix and the label before it; an address of four numbers is its own domain."""
    whole = host.rlike(r"^\d+(\.\d+){3}(:\d+)?$")
    before = F.regexp_extract(host, rf"([^.]+\.(?:(?:{'|'.join(SHARED_SECOND_LABELS)})\.[a-z]{{2}}|[^.]*))$", 1)
    return F.when(whole | (before == ""), host).otherwise(before)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (verdict, rule), or NULL.

    A rule is a verdict and a host with a path, like ``("block", "example.com/en/")``.
    It fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _shrunk(members: DataFrame) -> DataFrame:
    """Replace the parent's ``mean`` and ``variance`` by each member's own expected share of bad pages and its variance.

    ``members`` also holds n and bad, the member's pages and the bad ones among them.
    """
    expected = F.col("n") * F.col("mean")
    spread = F.col("mean") * (1 - F.col("mean"))
    sums = members.agg(
        F.sum(F.pow(F.col("bad") - expected, F.lit(2)) - F.col("n") * spread).alias("excess"),
        F.sum(F.greatest(F.col("n") * (F.col("n") - 1), F.lit(0.0)) * spread).alias("pairs"),
        F.count_if(F.col("n") > 1).alias("known"),
    ).first()
    # The correlation of two pages of one member; near 0 members are alike, near 1 each is of a kind.
    found = max(sums.excess / sums.pairs, 0.0) if sums.pairs else 0.0
    # One more member counts as of a kind, since a few can't show that all are alike.
    alike = min(max((found * sums.known + 1) / (sums.known + 1), 0.01), 0.99)
    weight = 1 / alike - 1
    total = F.col("n") + weight
    mean = (F.col("mean") * weight + F.col("bad")) / total
    return members.withColumns({
        "mean": mean, "variance": mean * (1 - mean) / (total + 1) + F.pow(weight / total, F.lit(2)) * F.col("variance"),
    })


def host_reputation(outcomes: DataFrame, work_dir: str) -> DataFrame:
    """(host, mean, deviation): each host's expected share of bad pages and how unsure that is.

    ``outcomes`` holds a page's host and how much it counts as ``bad`` and as
    ``good``.  ``work_dir`` is an unused folder on shared storage.
    """
    outcomes.groupBy("host").agg(F.sum(F.col("bad") + F.col("good")).alias("n"), F.sum("bad").alias("bad")).withColumns(
        {"domain": registered_domain(F.col("host")), "suffix": suffix(F.col("host"))}
    ).write.parquet(f"{work_dir}/hosts")
    hosts = outcomes.sparkSession.read.parquet(f"{work_dir}/hosts")
    n, bad = (x or 0.0 for x in hosts.agg(F.sum("n"), F.sum("bad")).first())
    mean = (bad + 1) / (n + 2)
    sums, found = (F.sum("n").alias("n"), F.sum("bad").alias("bad")), ("mean", "variance")
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumns({"mean": F.lit(mean), "variance": F.lit(mean * (1 - mean) / (n + 3))}))
    domains = _shrunk(hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", *found), "suffix"))
    return _shrunk(hosts.join(domains.select("domain", *found), "domain")).select("host", "mean", F.sqrt("variance").alias("deviation"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], work_dir: str, undecided: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages`` (page_id, url).

    verdict is ``allow`` or ``block``: that of the longest fitting rule, else
    that of the host's reputation.  For that, pages that a rule blocks are bad
    and those that a rule allows good.  A page that no rule decides counts as
    ``undecided`` of a good one: nothing speaks against it, but nothing vouches
    for it.  So a rule for one path doesn't condemn a whole host.
    A URL without a host is allowed.  ``work_dir`` is an unused folder on
    shared storage.
    """
    found = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = found.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.col("fits.verdict")
    good = F.when(verdict == "block", 0.0).when(verdict == "allow", 1.0).otherwise(float(undecided))
    outcomes = ruled.where("host != ''").select("host", F.when(verdict == "block", 1.0).otherwise(0.0).alias("bad"), good.alias("good"))
    doubtful = F.col("mean") - DOUBT * F.col("deviation") > LIMIT
    return ruled.join(host_reputation(outcomes, work_dir), "host", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce(verdict, F.when(doubtful, "block").otherwise("allow")).alias("verdict"),
    )
