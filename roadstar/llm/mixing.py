"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one long stream of words, repeated
as often as its target asks, and cut into blocks of equal size.  Golden-ratio
points, mapped through the cumulative block counts, say whose turn it is; the
r-th turn of a source takes its r-th block.  So every stretch of the schedule
holds the sources close to their weights, and each source gives exactly its
target.
"""

from __future__ import annotations

from decimal import Decimal, getcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.running import running_start

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block.
BLOCK_WORDS = 1024
#: Points for each block: with three, no source can come up short of turns.
POINTS = 3
#: Ranges of the shuffled order within a source, and of the schedule, that are summed apart.
RANGES = 4096


def source_targets(sized: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_no, source_size, target): the words each source shall give.

    ``sized`` holds source and size.  Sources in code point order, NULL last,
    get the ``weights`` in turn.  Targets share the words of all sources by
    weight; none exceeds ``most`` times its source, and what that leaves over
    is shared among the rest the same way.
    """
    # From here on there is one row per source.
    whole = Window.partitionBy(F.lit(0))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = totals.withColumn("source_no", F.row_number().over(whole.orderBy(F.asc_nulls_last("source"))) - 1)
    turn = F.array(*(F.lit(float(w)) for w in weights))[F.col("source_no") % len(weights)]
    weighed = numbered.withColumn("weight", turn).withColumn("most", F.col("source_size") * most)
    # A source is held at its limit if the share per weight exceeds limit / weight; those with the lowest come first.
    before = whole.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0))
    share = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return weighed.withColumn("share", share).select(
        "source", "source_no", "source_size",
        F.least(F.col("most").cast("double"), F.col("weight") * F.max("share").over(whole)).alias("target"),
    )


def streamed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Every row's size in words and its place in the shuffled stream of its source.

    Columns: doc_id, text_hash, size, source_no, source_size, target, quota
    (the target in whole words) and start (the words before the row).  A NULL
    text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select("doc_id", "source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), F.xxhash64(text).alias("text_hash"))
    targets = source_targets(sized).withColumnRenamed("source", "_source")
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source").withColumns({
        "quota": F.round("target").cast("long"), "shuffled": F.xxhash64("doc_id", "text_hash", F.lit(seed)),
    })
    bin_ = F.floor(F.col("shuffled") / (2.0 ** 64 / RANGES))
    return running_start(placed, "source_no", bin_, ["shuffled", "doc_id", "text_hash"], "size", "start").drop("shuffled")


def _golden(k: Column) -> Column:
    """The fractional part of k times the golden ratio, accurate for k far beyond 2**40."""
    getcontext().prec = 60
    ratio = (Decimal(5).sqrt() - 1) / 2
    high = F.shiftright(k, 20) * F.lit(float(ratio * 2 ** 20 % 1))
    both = high - F.floor(high) + F.pmod(k, F.lit(1 << 20)) * F.lit(float(ratio))
    return both - F.floor(both)


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(turn, source_no, block): whose block comes when; turns ascend with gaps.

    ``sources`` holds source_no and quota, one row per source.
    """
    counted = sources.withColumn("blocks", F.ceil(F.col("quota") / block_words)).where("blocks > 0")
    before = Window.partitionBy(F.lit(0)).orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    total = counted.agg(F.sum("blocks")).first()[0] or 0
    # A source owns a stretch of the numbers below ``total``.  Points meet the few sources of their part of them.
    width = total // RANGES + 1
    stretches = counted.withColumn("first", F.coalesce(F.sum("blocks").over(before), F.lit(0))).withColumn("end", F.col("first") + F.col("blocks"))
    owners = stretches.withColumn("part", F.explode(F.sequence(F.floor(F.col("first") / width), F.floor((F.col("end") - 1) / width))))
    unit = F.least(F.floor(_golden(F.col("id")) * total), F.lit(total - 1))
    points = sources.sparkSession.range(POINTS * total).select(
        F.col("id").alias("turn"), unit.alias("unit"), F.floor(unit / width).alias("part"), F.lit(1).alias("one")
    )
    owned = points.join(owners, "part").where("first <= unit AND unit < end").select("turn", "source_no", "blocks", "one")
    ranked = running_start(owned, "source_no", F.floor(F.col("turn") * RANGES / max(POINTS * total, 1)), ["turn"], "one", "block")
    return ranked.where("block < blocks").select("turn", "source_no", "block")


def mixed_pieces(stream: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as pieces of documents: turn, source_no, start (of the row in its source), pass, words.

    ``stream`` is a written ``streamed`` table.  A document that crosses blocks
    is in several pieces; one that is taken again comes with the next pass.
    """
    filled = stream.where("size > 0 AND start < quota")
    passes = filled.withColumn("pass", F.explode(F.sequence(
        F.lit(0), F.floor((F.col("quota") - F.col("start") - 1) / F.col("source_size"))
    ))).withColumn("at", F.col("pass") * F.col("source_size") + F.col("start"))
    to = F.least(F.col("at") + F.col("size"), F.col("quota"))
    pieces = passes.withColumn("to", to).withColumn("block", F.explode(F.sequence(
        F.floor(F.col("at") / block_words), F.floor((F.col("to") - 1) / block_words)
    ))).select(
        "source_no", "start", "pass", "block",
        (F.least("to", (F.col("block") + 1) * block_words) - F.greatest("at", F.col("block") * block_words)).alias("words"),
    )
    turns = schedule(stream.select("source_no", "quota").distinct(), block_words)
    return pieces.join(turns, ["source_no", "block"]).drop("block")


def mix_words(docs: DataFrame, work_dir: str) -> DataFrame:
    """Per row of ``docs`` what the mix takes of it: doc_id, size, source_size, target, taken (words, repeats counted).

    A source's taken words equal its target, rounded; a row without words is
    taken 0 times.  Reruns take the same.  ``work_dir`` is an unused folder on
    shared storage.
    """
    streamed(docs).write.parquet(f"{work_dir}/stream")
    stream = docs.sparkSession.read.parquet(f"{work_dir}/stream")
    taken = mixed_pieces(stream).groupBy("source_no", "start").agg(F.sum("words").alias("words"))
    return stream.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0).cast("long").alias("taken"),
    )


def mix_documents(docs: DataFrame, work_dir: str) -> DataFrame:
    """The mixed collection: the columns of ``docs``, a row for each time a document is taken, in schedule order.

    Every text stays whole, so a source may exceed its target by less than one
    document.  Rows equal in doc_id and text are one document and are taken
    together.  Documents without words are not taken.
    """
    streamed(docs).write.parquet(f"{work_dir}/stream")
    stream = docs.sparkSession.read.parquet(f"{work_dir}/stream")
    taken = mixed_pieces(stream).groupBy("source_no", "start", "pass").agg(F.min("turn").alias("turn"))
    copies = stream.where("size > 0").join(taken, ["source_no", "start"]).groupBy("doc_id", "text_hash", "pass").agg(F.min("turn").alias("turn"))
    same = docs["doc_id"].eqNullSafe(copies["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == copies["text_hash"])
    found = docs.join(copies, same)
    return found.repartitionByRange(copies["turn"]).sortWithinPartitions(copies["turn"]).select(*(docs[c] for c in docs.columns))
