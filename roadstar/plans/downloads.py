"""A warehouse that follows a downloaded folder: revised files replace their old rows.

The staged rows of each load lie in a folder of their own and are never changed.
Which load holds a file's current rows stands in a small table beside the
star's newest run.  That table and the star's facts are published by the same
marker, so readers see staging and star before a download or after it, and a
load that broke off leaves no trace.  Such a warehouse is loaded by
:func:`sync_download` alone, by one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstar.operators.facts import FACT_COLUMNS, build_fact
from roadstar.operators.star import build_star
from roadstar.plans.raw_loads import stage_landing_files
from roadstar.plans.warehouse import StarConstraintError, fits_schema, published_runs, read_star, write_checked_star
from roadstar.schemas import FILE_STAGING_SCHEMA
from roadstar.sources.landing import file_headers, landing_lines
from roadstar.sources.tables import unique_name

#: Table beside the star: each file's lines, their fingerprint, its staged rows and the load that holds them.
FILES, _FILES_SCHEMA = "loaded_files", "source_file string, n_lines long, fingerprint long, n_rows long, load string"
_LOADED_SCHEMA = T.StructType(FILE_STAGING_SCHEMA.fields + [T.StructField("load", T.StringType())])
_COLUMNS = FILE_STAGING_SCHEMA.fieldNames()


def loaded_files(spark: SparkSession, root: str) -> DataFrame:
    """The files of the newest download in the warehouse under ``root``; none before the first."""
    runs = published_runs(spark, f"{root}/star")
    return spark.read.schema(_FILES_SCHEMA).parquet(f"{runs[-1]}/{FILES}") if runs else spark.createDataFrame([], _FILES_SCHEMA)


def _rows_of(files: DataFrame, root: str) -> DataFrame:
    spark = files.sparkSession
    loads = [r.load for r in files.select("load").distinct().collect()]
    if not loads:
        return spark.createDataFrame([], FILE_STAGING_SCHEMA)
    parts = spark.read.schema(_LOADED_SCHEMA).option("basePath", f"{root}/staging").parquet(*(f"{root}/staging/load={load}" for load in loads))
    return parts.join(files.select("source_file", "load"), ["source_file", "load"], "left_semi").select(*_COLUMNS)


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """The staged rows of the newest download, each with the name of its file."""
    return _rows_of(loaded_files(spark, root), root)


def _replaced_facts(removed: DataFrame, runs: list[str]) -> DataFrame:
    """Keys of as many facts as ``removed`` has rows, each equal to its row."""
    values = F.struct(*FACT_COLUMNS[1:]).alias("fact")
    gone = build_fact(removed).groupBy(values).agg(F.count(F.lit(1)).alias("copies"))
    facts = read_star(removed.sparkSession, *runs).ft_sinistros.select("sk_sinistro", values).join(gone, "fact")
    return facts.withColumn("copy", F.row_number().over(Window.partitionBy("fact").orderBy("sk_sinistro"))).where("copy <= copies").select("sk_sinistro")


def sync_download(lines: DataFrame, root: str, folder: str = "dados") -> DataFrame:
    """Make staging and star under ``root`` hold exactly the rows of a downloaded folder's files.

    ``lines`` are the download's lines (file_path, line_no, content).  Returns a
    row per file: source_file; change (``new``, ``unchanged`` if its lines are
    the same bytes as in the last download, else ``changed``); its staged rows
    before and after; and how many rows only the old or only the new version
    has, repeats counted.  Files that the download lacks lose their rows.

    Only new and changed files are parsed.  In the star, only facts whose row went
    or came are replaced; members keep their keys.  Rows beyond the schema's length
    limits stay in staging, are set aside from the star and lie in ``set_aside``
    of the load's folder under ``root``/loads.  Raises
    :class:`StarConstraintError`, changing nothing, if the star would break a rule.
    """
    spark, root = lines.sparkSession, root.rstrip("/")
    load, star_root = unique_name("load"), f"{root}/star"
    work = f"{root}/loads/{load}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    runs = published_runs(spark, star_root)
    landing = landing_lines(lines, folder)
    found = landing.groupBy("file_path", F.regexp_extract("file_path", "([^/]+)$", 1).alias("source_file")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.bit_xor(F.xxhash64(F.col("line_no").cast("long"), "content")).alias("fingerprint")
    )
    before = loaded_files(spark, root).select(
        "source_file", F.col("n_lines").alias("old_lines"), F.col("fingerprint").alias("old_print"), F.col("n_rows").alias("old_rows"), F.col("load").alias("old_load")
    )
    same = (F.col("n_lines") == F.col("old_lines")) & (F.col("fingerprint") == F.col("old_print"))
    change = F.when(F.col("file_path").isNull(), "gone").when(F.col("old_load").isNull(), "new").when(same, "unchanged").otherwise("changed")
    files = written(found.join(before, "source_file", "full").withColumn("change", change), "files")

    touched = files.where("change <> 'unchanged'")
    fresh_lines = landing.join(touched.select("file_path"), "file_path", "left_semi")
    headers = written(file_headers(fresh_lines, folder), "headers")
    place = f"{root}/staging/load={load}"
    stage_landing_files(fresh_lines, folder, headers=headers).select(*_COLUMNS).write.parquet(place)
    new = spark.read.schema(FILE_STAGING_SCHEMA).parquet(place)
    old = _rows_of(touched.where("old_load IS NOT NULL").select("source_file", F.col("old_load").alias("load")), root)

    # Rows that both versions have cancel out.
    sides = new.withColumn("side", F.lit(1)).unionByName(old.withColumn("side", F.lit(-1)))
    differing = written(sides.groupBy(*_COLUMNS).agg(F.sum("side").alias("more")).where("more <> 0"), "differing")
    copies = differing.withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("more").cast("int"))))
    added, removed = (copies.where(side).where(fits_schema()).select(*_COLUMNS) for side in ("more > 0", "more < 0"))
    differing.where("more > 0").where(~fits_schema()).write.parquet(f"{work}/set_aside")

    per_file = differing.groupBy("source_file").agg(
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_removed"), F.sum(F.greatest("more", F.lit(0))).alias("rows_added")
    )
    n_new = new.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_new"))
    or_zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    after = F.when(F.col("change") == "unchanged", F.col("old_rows")).otherwise(or_zero(F.col("n_new")))
    report = written(files.where("change <> 'gone'").join(n_new, "source_file", "left").join(per_file, "source_file", "left").select(
        "source_file", "change", or_zero(F.col("old_rows")).alias("rows_before"), after.alias("rows_after"),
        or_zero(F.col("rows_removed")).alias("rows_removed"), or_zero(F.col("rows_added")).alias("rows_added"),
        "n_lines", "fingerprint", F.when(F.col("change") == "unchanged", F.col("old_load")).otherwise(F.lit(load)).alias("load"),
    ), "report")
    if not touched.isEmpty():
        current = report.select("source_file", "n_lines", "fingerprint", F.col("rows_after").alias("n_rows"), "load")
        replaced = _replaced_facts(removed, runs) if runs else None
        result = write_checked_star(build_star(added), star_root, runs, replaced, {FILES: current})
        if not result.published:
            raise StarConstraintError(result.violations)
    return report.select("source_file", "change", "rows_before", "rows_after", "rows_removed", "rows_added")
