"""Phrases whose words stand together more often than chance, mined from all texts.

Every place in a text gives one window: the word there and up to four that
follow it.  How often a phrase occurs is how many windows begin with it, so
counting windows counts all phrases at once.

Tasks count windows in a HAT-trie: a shallow trie over word ids whose leaves
are hash tables, which burst into tables one word deeper when they grow too
large.  When a task holds too many windows, whole subtrees leave it as sorted
runs.  A run is dealt into parts by the first two words of its windows, and by
the third too if both are very frequent, so no part grows with a frequent word.
What a run holds of a part travels as one row of packed ids, and Spark gathers
each part in one place, where its windows are merged in order.

Only words that are frequent enough to be in a reported phrase take part.
They have numeric ids, small ones for the most frequent, which take less room;
0 stands for the end of a phrase, and a phrase is held in three columns of one
or two ids each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.running import running_start
from roadstar.llm.word_blocks import BLOCK_BYTES, block_numbers, numbered
from roadstar.llm.words import parts, split_words

#: Words of the longest phrase.
LONGEST = 5
GAPS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
#: Windows in a hash table before it bursts, and in all tables of a task before subtrees leave it.
TABLE_WINDOWS, TASK_WINDOWS = 1 << 15, 1 << 20
#: Words a part of all windows stands for, and the fewest parts.
PART_WORDS, LEAST_PARTS = 1 << 22, 256
#: Phrases of two words with ids below this are spread over the parts.
COMMON = 64
KEY = ["k1", "k2", "k3"]
#: Runs keep the count in the half of the third column that holds no id.
_RUN = pa.schema([(k, pa.int64()) for k in KEY])
_COUNTED = pa.schema([*_RUN, ("n", pa.int64())])


class HatTrie:
    """Counts windows of LONGEST word ids: hash tables under a trie of the first words."""

    def __init__(self, table_windows: int = TABLE_WINDOWS):
        self._root: dict = {}
        self._most = table_windows
        self.windows = 0

    def add(self, windows: np.ndarray) -> None:
        """Count the rows of an array of ids, one window each."""
        keys = np.ascontiguousarray(windows, ">u4")
        order = np.argsort(keys[:, 0], kind="stable")
        self._add(self._root, keys[order], 0)

    def _add(self, node: dict, keys: np.ndarray, depth: int) -> None:
        """Count windows, sorted by the word at ``depth``, below a node that branches on this word."""
        firsts = keys[:, depth]
        cuts = np.append(np.flatnonzero(np.append(True, firsts[1:] != firsts[:-1])), len(keys)).tolist()
        whole = keys.view(f"V{4 * LONGEST}").ravel().tolist()
        for word, start, end in zip(firsts[cuts[:-1]].tolist(), cuts, cuts[1:]):
            below = node.get(word)
            if below is None:
                below = node[word] = Counter()
            if type(below) is dict:
                some = keys[start:end]
                self._add(below, some[np.argsort(some[:, depth + 1], kind="stable")], depth + 1)
                continue
            before = len(below)
            below.update(whole[start:end])
            self.windows += len(below) - before
            if len(below) > self._most and depth + 2 < LONGEST:
                node[word] = self._burst(below, depth + 1)

    @staticmethod
    def _burst(table: Counter, depth: int) -> dict:
        """The same windows in one table for each word at ``depth``."""
        node: dict = {}
        for key, n in table.items():
            word = int.from_bytes(key[4 * depth:4 * depth + 4], "big")
            node.setdefault(word, Counter())[key] = n
        return node

    def _tables(self, node: dict | Counter) -> Iterator[Counter]:
        if type(node) is dict:
            for below in node.values():
                yield from self._tables(below)
        else:
            yield node

    def spill(self, keep: int) -> Iterator[pa.RecordBatch]:
        """Take out whole subtrees, the largest first, until at most ``keep`` windows are left; together they are a sorted run."""
        sizes = {word: sum(map(len, self._tables(node))) for word, node in self._root.items()}
        leaving = []
        for word in sorted(sizes, key=sizes.get, reverse=True):
            if self.windows <= keep:
                break
            self.windows -= sizes[word]
            leaving.append(word)
        tables = [table for word in leaving for table in self._tables(self._root.pop(word))]
        if tables:
            counts = np.fromiter(chain.from_iterable(t.values() for t in tables), np.int64)
            yield _run(b"".join(chain.from_iterable(tables)), counts)


def _run(windows: bytes, counts: np.ndarray) -> pa.RecordBatch:
    ids = np.frombuffer(windows, ">u4").reshape(-1, LONGEST).astype(np.int64)
    keys = [ids[:, 0] << 32 | ids[:, 1], ids[:, 2] << 32 | ids[:, 3], ids[:, 4] << 32 | counts]
    order = np.lexsort(keys[::-1])
    return pa.RecordBatch.from_arrays([pa.array(k[order]) for k in keys], schema=_RUN)


def pack(columns: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, compressed; bytes of equal weight stand together, as the high ones are mostly zero."""
    data = np.ascontiguousarray(columns, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, rows: int = 1) -> np.ndarray:
    """What ``pack`` was given, with its number of rows."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(rows, -1)


def dealt(run: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """A run's windows with their counts, packed in one row per part."""
    k1, k2, k3 = (c.to_numpy() for c in run.columns)
    columns = np.stack([half for k in (k1, k2, k3) for half in (k >> 32, k & 0xFFFFFFFF)]).astype("<u4")
    third = np.where((columns[:2] < COMMON).all(0), columns[2], 0).astype(np.uint64)
    mixed = (k1.astype(np.uint64) ^ third << np.uint64(8)) * np.uint64(0x9E3779B97F4A7C15)
    part = (mixed >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    part, columns = part[order], columns[:, order]
    cuts = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part))
    packed = []
    for start, end in zip(cuts, cuts[1:]):
        some = columns[:, start:end].copy()
        some[0, 1:] -= columns[0, start:end - 1]
        packed.append(pack(some))
    return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]].astype(np.int32)), pa.array(packed, pa.binary())], names=["part", "windows"])


def _word_blocks(docs: DataFrame) -> DataFrame:
    """One row per block and language: the words' numbers from 1, with 0 at each break, and the different words with their counts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = block_numbers()
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for place, lang in enumerate(langs.dictionary.to_pylist()):
                for _, texts in parts(batch["text"].filter(pa.compute.equal(langs.indices, place)), BLOCK_BYTES):
                    words, _, pieces = split_words(texts, GAPS, BREAKS, lower=True)
                    if len(words):
                        numbers, different = numbered(words)
                        broken = np.insert(numbers + 1, np.flatnonzero(np.diff(pieces)) + 1, 0).astype("<u4")
                        yield pa.RecordBatch.from_arrays([
                            pa.array([next(blocks)]), pa.array([lang]), pa.array([pack(broken)]),
                            pa.ListArray.from_arrays([0, len(different)], different.cast(pa.string())),
                            pa.ListArray.from_arrays([0, len(different)], np.bincount(numbers)),
                        ], names=["block", "lang", "numbers", "words", "counts"])

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(
        cut, "block long, lang string, numbers binary, words array<string>, counts array<long>"
    )


def windows_of(numbers: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Windows of two words or more, given words' numbers with 0 at breaks, and the id (or 0) of each number."""
    row = np.concatenate([ids[numbers], np.zeros(LONGEST, ids.dtype)])
    starts = np.flatnonzero((row[:-1] > 0) & (row[1:] > 0))
    found = np.stack([row[starts + i] for i in range(LONGEST)], 1)
    for i in range(2, LONGEST):
        found[found[:, i - 1] == 0, i] = 0
    return found


def _counted_runs(blocks: DataFrame, parts: int) -> DataFrame:
    """Windows with their counts in a task, dealt into parts, from blocks with the ids of their known words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = HatTrie()
        for batch in batches:
            for row in range(len(batch)):
                numbers = unpack(batch["numbers"][row].as_py())[0]
                known = batch["known"][row].values
                ids = np.zeros(int(numbers.max()) + 1, np.uint32)
                ids[known.field("number").to_numpy() + 1] = known.field("value").to_numpy()
                windows = windows_of(numbers, ids)
                for at in range(0, len(windows), TASK_WINDOWS // 4):
                    trie.add(windows[at:at + TASK_WINDOWS // 4])
                    if trie.windows > TASK_WINDOWS:
                        yield from (dealt(run, parts) for run in trie.spill(TASK_WINDOWS // 2))
        yield from (dealt(run, parts) for run in trie.spill(0))

    return blocks.select("numbers", "known").mapInArrow(count, "part int, windows binary")


def _merged(runs: DataFrame, least: int) -> DataFrame:
    """Phrases of two words or more that begin at least ``least`` windows, with their number ``n``."""

    def counted(runs: list[np.ndarray]) -> pa.RecordBatch:
        """The phrases of one part."""
        ids = np.concatenate(runs, 1).astype(np.int64)
        k1, k2, k3, n = ids[0] << 32 | ids[1], ids[2] << 32 | ids[3], ids[4] << 32, ids[5]
        order = np.lexsort((k3, k2, k1))
        k1, k2, k3, n = k1[order], k2[order], k3[order], n[order]
        fresh, found = np.zeros(len(n), bool), []
        fresh[0] = True
        for length in range(2, LONGEST + 1):
            # The columns hold two ids each; an odd length leaves the second one out.
            if length == 2:
                new, last = k1, k1 & 0xFFFFFFFF
            elif length < 5:
                new, last = (k2 >> 32, k2 >> 32) if length == 3 else (k2, k2 & 0xFFFFFFFF)
            else:
                new, last = k3, k3
            fresh = fresh | np.append(True, new[1:] != new[:-1])
            starts = np.flatnonzero(fresh)
            sums = np.add.reduceat(n, starts)
            enough = sums >= least
            if length == 2:
                # Other parts may hold more of these, so they are passed on whatever their count.
                enough |= (k1[starts] >> 32 < COMMON) & (last[starts] < COMMON)
            enough &= last[starts] > 0
            chosen = starts[enough]
            zero = np.zeros(len(chosen), np.int64)
            second = zero if length == 2 else k2[chosen] >> 32 << 32 if length == 3 else k2[chosen]
            found.append((k1[chosen], second, k3[chosen] if length == 5 else zero, sums[enough]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=_COUNTED)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part.as_py(), windows.as_py()) for batch in batches for part, windows in zip(*batch.columns))
        for _, same in groupby(rows, itemgetter(0)):
            runs = [unpack(windows, 6) for _, windows in same]
            for run in runs:
                np.cumsum(run[0], out=run[0])
            yield counted(runs)

    gathered = runs.repartition("part").sortWithinPartitions("part")
    return gathered.mapInArrow(merge, "k1 long, k2 long, k3 long, n long").groupBy(*KEY).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _ids() -> F.Column:
    """The ids of a phrase's three columns."""
    both = (f(F.col(k)) for k in KEY for f in (lambda c: F.shiftright(c, 32), lambda c: c.bitwiseAND(0xFFFFFFFF)))
    return F.filter(F.array(*both), lambda i: i > 0)


def _key(ids: F.Column, start, length) -> list[F.Column]:
    """The three columns of the ``length`` ids from ``start`` (counted from 0)."""
    at = lambda i: F.when(F.lit(i) < length, F.get(ids, start + F.lit(i))).otherwise(F.lit(0))
    return [(F.shiftleft(at(2 * i), 32) + (at(2 * i + 1) if i < 2 else 0)).alias(k) for i, k in enumerate(KEY)]


def mine_phrases(docs: DataFrame, work_dir: str, least: int = 100, absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have two to five words, A-Z lower-cased, with no punctuation or
    line end between them, and occur ``least`` times or more (a).  A phrase is
    cut in two where it holds together least: l and r count the parts, n all
    words of the language, and the score is a * n / (l * r) in thousandths,
    rounded down.  A phrase is left out if a longer one that holds it occurs at
    least ``absorbed_percent`` percent as often.  Equal scores are ordered by a,
    then by phrase.  A NULL language is ``und``; NULL and empty texts have no
    words; every row counts, repeated ones too.  ``work_dir`` is an unused
    folder on shared storage.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    blocks = written(_word_blocks(docs), "blocks")
    totals = written(blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c)).alias("total")), "totals")
    # A word's row lists where blocks refer to it, so blocks' words are shuffled only once.
    placed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("number", "w")).select(
        "block", "lang", "number", F.col("w.words").alias("word"), F.sum("w.counts").over(Window.partitionBy("lang", "w.words")).alias("n")
    )
    frequent = written(placed.where(F.col("n") >= least).groupBy("lang", "word", "n").agg(
        F.collect_list(F.struct("block", "number")).alias("places")
    ), "frequent")
    rarity = F.struct(-F.floor(F.log2("n")), F.pmod(F.xxhash64("lang", "word"), F.lit(4096)))
    words = written(running_start(
        frequent.drop("places").withColumns({"all": F.lit(0), "one": F.lit(1)}), "all", rarity, ["lang", "word"], "one", "before"
    ).select("lang", "word", "n", (F.col("before") + 1).cast("long").alias("id")), "words")

    known = frequent.join(words.select("lang", "word", "id"), ["lang", "word"]).select("id", F.inline("places")).groupBy("block").agg(
        F.collect_list(F.struct("number", F.col("id").alias("value"))).alias("known")
    )
    parts = max(LEAST_PARTS, (totals.agg(F.sum("total")).first()[0] or 0) // PART_WORDS)
    runs = _counted_runs(blocks.select("block", "numbers").join(known, "block"), parts)
    phrases = written(_merged(runs, least), "phrases")

    single = words.select(F.shiftleft("id", 32).alias("k1"), F.lit(0).cast("long").alias("k2"), F.lit(0).cast("long").alias("k3"), "n")
    counts = phrases.unionByName(single)
    listed = phrases.select(*KEY, F.col("n").alias("a"), _ids().alias("ids"))

    # The longest phrases that hold a phrase, by how often they occur.
    size = F.size("ids")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(0), size - length), lambda start: F.struct(start.alias("start"), length.alias("length"))
    )))
    holding = listed.where(size > 2).select("ids", "a", F.explode(inner).alias("part")).select(
        *_key(F.col("ids"), F.col("part.start"), F.col("part.length")), "a"
    ).groupBy(*KEY).agg(F.max("a").alias("longer"))
    left = listed.join(holding, KEY, "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a"))
    ).drop("longer")

    cuts = left.select(*(F.col(k).alias(f"p_{k}") for k in KEY), "ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    first = cuts.select("*", *_key(F.col("ids"), F.lit(0), F.col("cut"))).join(counts.withColumnRenamed("n", "l"), KEY).drop(*KEY)
    both = first.select("*", *_key(F.col("ids"), F.col("cut"), size - F.col("cut"))).join(counts.withColumnRenamed("n", "r"), KEY).drop(*KEY)

    # The first word tells the language.
    texts = written(both.select("*", F.posexplode("ids").alias("place", "id")).where("cut = 1").join(words.select("id", "lang", "word"), "id").groupBy(
        *(f"p_{k}" for k in KEY)
    ).agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("text")).select(
        *(f"p_{k}" for k in KEY), "lang", F.array_join("text.word", " ").alias("phrase")
    ), "texts")
    scored = both.join(texts, [f"p_{k}" for k in KEY]).join(totals, "lang").withColumn("score", F.expr(
        "1000 * (cast(a as decimal(19, 0)) * cast(total as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))"
    ))
    weakest = scored.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("best")
    ).select("lang", "phrase", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return weakest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
