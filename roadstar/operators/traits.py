"""What accidents have in common: their traits, deadly combinations of them, and the chance of a death they tell."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.functions import canonical_time

#: Columns whose values are traits of an accident.
CIRCUMSTANCES = ("fase_dia", "condicao_metereologica", "tipo_pista", "tracado_via", "uso_solo", "sentido_via", "causa_acidente")
#: Share of all accidents that a combination needs.
MIN_SHARE = 0.01
#: Places for traits in the risk model; traits that share one share a weight.
TRAIT_PLACES = 1 << 14


def traits(*columns: str) -> Column:
    """The distinct ``column=value`` texts of a row; NULL gives none, ``tracado_via`` one per part between semicolons."""
    def of(c: str) -> Column:
        values = F.filter(F.split(c, ";"), lambda v: v != "") if c == "tracado_via" else F.array(c)
        return F.coalesce(F.transform(values, lambda v: F.concat(F.lit(f"{c}="), v)), F.array().cast("array<string>"))

    return F.array_distinct(F.array_compact(F.concat(*map(of, columns))))


def _packed(rows: DataFrame, names: list[str]) -> DataFrame:
    """Blocks of rows as bits: for each trait in ``names`` which rows have it, and at last which are fatal."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((len(names) + 1, -(-len(batch) // 64) * 64), bool)
            trait = pa.compute.index_in(batch["traits"].flatten(), pa.array(names, pa.string()))
            row = pa.compute.list_parent_indices(batch["traits"]).filter(trait.is_valid())
            bits[trait.drop_null().to_numpy(), row.to_numpy()] = True
            bits[-1, :len(batch)] = batch["fatal"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, axis=1).tobytes()])], names=["bits"])

    return rows.mapInArrow(pack, "bits binary")


def _counted(packed: DataFrame, n_names: int, sets: np.ndarray) -> np.ndarray:
    """Of each row of trait numbers in ``sets``: how many accidents have all of them, and how many fatal ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, len(sets)), np.int64)
        for batch in batches:
            for block in batch["bits"]:
                bits = np.frombuffer(block.as_py(), np.uint64).reshape(n_names + 1, -1)
                for at in range(0, len(sets), 1024):
                    some = sets[at:at + 1024]
                    have = bits[some[:, 0]]
                    for trait in some.T[1:]:
                        have &= bits[trait]
                    found[0, at:at + 1024] += np.bitwise_count(have).sum(1, np.int64)
                    found[1, at:at + 1024] += np.bitwise_count(have & bits[-1]).sum(1, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), *map(pa.array, found)], names=["i", "n", "f"])

    summed = packed.mapInArrow(count, "i long, n long, f long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    counts = np.zeros((len(sets), 2), np.int64)
    for r in summed.collect():
        counts[r.i] = r.n, r.f
    return counts


def frequent_sets(rows: DataFrame, least: float, work_dir: str) -> list[tuple[list[str], int, int]]:
    """(traits, accidents, fatal ones) of every set of traits that ``least`` accidents have.

    Sets grow by one trait at a time, and only from sets that are frequent themselves.
    An accident has few traits, so there are few frequent sets however many accidents there are.
    """
    each = rows.select(F.explode("traits").alias("trait")).groupBy("trait").agg(F.count(F.lit(1)).alias("n"))
    names = sorted(r.trait for r in each.where(F.col("n") >= least).collect())
    _packed(rows, names).write.parquet(f"{work_dir}/bits")
    packed = rows.sparkSession.read.parquet(f"{work_dir}/bits")
    found: list[tuple[list[str], int, int]] = []
    sets = [(i,) for i in range(len(names))]
    while sets:
        counted = zip(sets, _counted(packed, len(names), np.array(sets)).tolist())
        frequent = {s: c for s, c in counted if c[0] >= least}
        found += [([names[i] for i in s], *c) for s, c in frequent.items()]
        longer: dict[tuple, list[int]] = {}
        for s in sorted(frequent):
            longer.setdefault(s[:-1], []).append(s[-1])
        grown = (start + pair for start, ends in longer.items() for pair in combinations(ends, 2))
        sets = [s for s in grown if all(s[:i] + s[i + 1:] in frequent for i in range(len(s) - 2))]
    return found


def deadly_combinations(accidents: DataFrame, work_dir: str, min_share: float = MIN_SHARE) -> DataFrame:
    """(combinacao, qtd_acidentes, qtd_fatais, razao) of combinations deadlier than each with one trait less.

    ``accidents`` has the trait columns and ``mortos``, one row per accident.
    Only combinations that ``min_share`` of all accidents have are looked at.
    ``work_dir`` is an unused folder on shared storage.
    """
    spark = accidents.sparkSession
    fatal = F.coalesce(F.col("mortos") > 0, F.lit(False)).alias("fatal")
    accidents.select(traits(*CIRCUMSTANCES, "tipo_acidente").alias("traits"), fatal).write.parquet(f"{work_dir}/traits")
    rows = spark.read.parquet(f"{work_dir}/traits")
    total, deaths = rows.agg(F.count(F.lit(1)), F.count_if("fatal")).first()
    # A hair below the share, as the product with the row count may be rounded up past a whole number.
    found = frequent_sets(rows, max(1, min_share * total * (1 - 1e-12)), work_dir) if 0 < deaths < total else []
    sets = spark.createDataFrame([([], total, deaths), *found], "items array<string>, n long, f long")
    frequent = sets.where(F.size("items") > 0)
    without_one = frequent.select("*", F.explode("items").alias("left_out")).select(
        F.col("items").alias("whole"), F.col("n").alias("a"), F.col("f").alias("b"), F.array_remove("items", F.col("left_out")).alias("items")
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    deadlier = F.bool_and(exact("b") * exact("n") > exact("f") * exact("a"))
    return without_one.join(sets, "items").groupBy("whole", "a", "b").agg(deadlier.alias("deadlier")).where("deadlier").select(
        F.array_join("whole", " & ").alias("combinacao"), F.col("a").alias("qtd_acidentes"), F.col("b").alias("qtd_fatais"),
        (F.col("b") / F.col("a") / F.lit(deaths / total if deaths else 1.0)).alias("razao"),
    )


def fatal_risk(accidents: DataFrame, held_back_years: int = 2) -> DataFrame:
    """(id, ano, held_back, fatal, risco): each accident's chance of a death by its circumstances.

    ``accidents`` are staged rows, one per accident.  Road, light, weather,
    cause, highway, weekday and hour are weighed by a logistic regression
    fitted to all years but the last ``held_back_years``; on those it can be
    judged.  The severity class and the injured are not used, as they tell the outcome.
    With no fatal accident in the earlier years, or only such, every chance is
    their share (0 if there are none).
    """
    hour = F.substring(canonical_time("horario"), 1, 2)
    told = accidents.withColumns({"hora": hour, "dia": F.dayofweek("data_completa").cast("string")})
    last = accidents.agg(F.max("ano")).first()[0] or 0
    rows = told.select(
        "id", "ano", (F.col("ano") > last - held_back_years).alias("held_back"), F.coalesce(F.col("mortos") > 0, F.lit(False)).alias("fatal"),
        traits(*CIRCUMSTANCES, "br", "hora", "dia").alias("traits"),
    )
    known = rows.where(~F.col("held_back"))
    n, deaths = known.agg(F.count(F.lit(1)), F.count_if("fatal")).first()
    if deaths in (0, n):
        return rows.select("id", "ano", "held_back", "fatal", F.lit(float(deaths > 0)).alias("risco"))
    placed = HashingTF(numFeatures=TRAIT_PLACES, binary=True, inputCol="traits", outputCol="features")
    fitted = LogisticRegression(labelCol="label", regParam=0.01, maxIter=50, standardization=False).fit(
        placed.transform(known.withColumn("label", F.col("fatal").cast("double")))
    )
    return fitted.transform(placed.transform(rows)).select(
        "id", "ano", "held_back", "fatal", vector_to_array("probability")[1].alias("risco")
    )
