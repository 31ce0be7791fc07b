"""Loading, publishing and extending the accident star.

A load writes five Parquet tables under a new run folder.  They are checked
against the schema's constraints and only then published by a small marker,
written last, that lists the run folders the star consists of; readers take
the newest marker.  A later load adds a run with the members and facts that are
new and leaves earlier files alone.  A run that corrects accidents also lists
the facts it replaces, which readers then leave out.  A failed or rejected load never hides the
previous star.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.operators.constraints import check_constraints
from roadstar.operators.dimensions import DIMENSIONS, conform, null_safe_condition
from roadstar.operators.facts import FACT_COLUMNS, MEASURES
from roadstar.operators.star import Star, build_star
from roadstar.operators.upserts import merge_latest
from roadstar.schemas import MAX_LENGTHS, STAR_SCHEMAS

MARKER = "_published"
#: End of a run folder's name if the run replaces facts, and the table of their keys in it.
REPLACING, REPLACED = "-replacing", "replaced_facts"
log = logging.getLogger(__name__)


# What a column holds when an insert leaves it out, as the schema declares.
_DEFAULTS = {"flag_carnaval": "FALSE", **dict.fromkeys(MEASURES, "0")}


def star_ddl(database: str, location: str | None = None) -> list[str]:
    """CREATE TABLE statements of the five star tables in ``database``, kept in folders of ``location`` if one is given.

    Limited text columns are declared ``VARCHAR(n)`` as in the warehouse
    schema, so a catalog write of a longer value fails; measures default to 0 and the
    Carnival flag to false.
    """
    statements = []
    for name, schema in STAR_SCHEMAS.items():
        limits = MAX_LENGTHS.get(name, {})
        cols = []
        for f in schema.fields:
            t = f"VARCHAR({limits[f.name]})" if f.name in limits else f.dataType.simpleString().upper()
            default = f" DEFAULT {_DEFAULTS[f.name]}" if f.name in _DEFAULTS else ""
            cols.append(f"`{f.name}` {t}{default}")
        place = f" LOCATION '{location}/{name}'" if location else ""
        statements.append(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({', '.join(cols)}) USING parquet{place}")
    return statements


def create_star_tables(spark: SparkSession, database: str) -> list[str]:
    """Create the five empty star tables in ``database``; return their names."""
    for ddl in star_ddl(database):
        spark.sql(ddl)
    return [f"{database}.{name}" for name in STAR_SCHEMAS]


class StarConstraintError(RuntimeError):
    """A built star broke a rule of the warehouse schema and was not published."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        detail = ", ".join(f"{t} {r}: {n}" for t, r, n in violations)
        super().__init__(f"star not published; constraint violations: {detail}")


def write_star(star: Star, folder: str) -> Star:
    """Write the five tables under ``folder`` and return them read back."""
    spark = star.ft_sinistros.sparkSession
    for name, df in star.tables.items():
        conform(df, name).write.mode("errorifexists").parquet(f"{folder}/{name}")
    return read_star(spark, folder)


def _read(spark: SparkSession, name: str, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(STAR_SCHEMAS[name]).parquet(*(f"{folder}/{name}" for folder in folders))


def read_star(spark: SparkSession, *folders: str) -> Star:
    """The five tables of one or more run folders together, with their fixed schemas, without replaced facts."""
    tables = {name: _read(spark, name, folders) for name in STAR_SCHEMAS}
    replacing = [f"{folder}/{REPLACED}" for folder in folders if folder.endswith(REPLACING)]
    if replacing:
        keys = spark.read.schema("sk_sinistro long").parquet(*replacing)
        tables["ft_sinistros"] = tables["ft_sinistros"].join(keys, "sk_sinistro", "left_anti")
    return Star(**tables)


def new_rows(star: Star, folders: Sequence[str]) -> Star:
    """What ``star`` adds to that of ``folders``: members it lacks (NULL equal to NULL) and all facts, numbered above all there.

    Members are compared by a merge join: their files are many times smaller than the
    members in memory, so Spark would broadcast more than the driver can hold.
    """
    spark = star.ft_sinistros.sparkSession
    existing = read_star(spark, *folders)
    added = {}
    for table, members in star.dimensions.items():
        names = DIMENSIONS[table].attribute_names
        known = existing.dimensions[table].select(*(F.col(n).alias(f"_{n}") for n in names)).hint("merge")
        renamed = members.select("*", *(F.col(n).alias(f"_{n}") for n in names))
        added[table] = renamed.join(known, null_safe_condition(renamed, known, [f"_{n}" for n in names]), "left_anti").select(*members.columns)
    # The keys of replaced facts are not given out again.
    above = _read(spark, "ft_sinistros", folders).agg(F.coalesce(F.max("sk_sinistro"), F.lit(0))).first()[0]
    facts = star.ft_sinistros.withColumn("sk_sinistro", F.col("sk_sinistro") + F.lit(above))
    return Star(**added, ft_sinistros=facts)


@dataclass(frozen=True)
class LoadResult:
    """A star made of ``runs``, the last one just written: its tables, rule violations, published flag."""

    runs: list[str]
    star: Star
    violations: list[tuple[str, str, int]]

    @property
    def published(self) -> bool:
        return not self.violations


def _new_run(root: str) -> tuple[str, str]:
    """A new run folder under ``root`` and the time it was named for."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{root.rstrip('/')}/run-{stamp}-{uuid.uuid4().hex[:8]}", stamp


def _publish(spark: SparkSession, runs: list[str], stamp: str) -> None:
    marker = spark.createDataFrame([(runs, stamp)], "runs array<string>, published_at string")
    marker.coalesce(1).write.json(f"{runs[-1]}/{MARKER}")


def start_star(spark: SparkSession, root: str, database: str) -> None:
    """Create the five star tables in ``database`` and publish them, still empty, as the star under ``root``.

    Loads add to that star.  So does a row inserted into one of the tables, with
    the schema's defaults for what it leaves out.
    """
    run, stamp = _new_run(root)
    for name, schema in STAR_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{run}/{name}")
    for statement in star_ddl(database, run):
        spark.sql(statement)
    _publish(spark, [run], stamp)


def write_checked_star(star: Star, root: str, onto: Sequence[str] = (), replaced: DataFrame | None = None,
                       beside: Mapping[str, DataFrame] | None = None) -> LoadResult:
    """Write a star under a new run folder of ``root``, check it, publish if clean.

    ``onto`` lists the run folders of an existing star to add to: only what it
    lacks is written, and only that and the members are checked.  ``star`` must
    use this library's surrogate keys.  ``replaced`` holds the ``sk_sinistro``
    of facts of ``onto`` that no longer count.  ``beside`` holds further tables to
    keep in the run folder, by name; they are published with the star.  The marker that publishes the runs is
    written last and only when no rule has a violation; otherwise readers keep
    the previous star, and the refusal is logged.
    """
    spark = star.ft_sinistros.sparkSession
    run, stamp = _new_run(root)
    if replaced is not None:
        run += REPLACING
        replaced.select("sk_sinistro").write.parquet(f"{run}/{REPLACED}")
    for name, table in (beside or {}).items():
        table.write.parquet(f"{run}/{name}")
    written = write_star(new_rows(star, onto) if onto else star, run)
    whole = read_star(spark, *onto, run)
    checked = Star(**whole.dimensions, ft_sinistros=written.ft_sinistros)
    bad = check_constraints(checked).where(F.col("violations") > 0).collect()
    violations = [(r.table_name, r.rule, int(r.violations)) for r in bad]
    if violations:
        log.warning("star in %s not published; constraint violations: %s", run, violations)
    else:
        _publish(spark, [*onto, run], stamp)
    return LoadResult([*onto, run], whole, violations)


def published_runs(spark: SparkSession, root: str) -> list[str]:
    """The run folders of the newest published star under ``root``; none if there is none."""
    try:
        markers = spark.read.schema("runs array<string>, published_at string").json(f"{root.rstrip('/')}/run-*/{MARKER}")
        return markers.agg(F.max_by("runs", "published_at")).first()[0] or []
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_published_star(spark: SparkSession, root: str) -> Star:
    """The newest published star under ``root``."""
    runs = published_runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no published star under {root}")
    return read_star(spark, *runs)


def add_to_warehouse(staged: DataFrame, root: str) -> Star:
    """Add staged rows to the star published under ``root`` (or start it) and return the whole star.

    Raises :class:`StarConstraintError`, leaving the previous star in place,
    when any rule has a violation.
    """
    result = write_checked_star(build_star(staged), root, published_runs(staged.sparkSession, root))
    if not result.published:
        raise StarConstraintError(result.violations)
    return result.star


def rows_of(df: DataFrame, c: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``c`` is in the only column of ``ids``, NULL equal to NULL, however many ids there are.

    A merge join, as ids take many times the size of their file once they are broadcast.
    """
    ids = ids.toDF("_changed").hint("merge")
    return df.join(ids, F.col(c).eqNullSafe(F.col("_changed")), "left_semi")


def correct_star(rows: DataFrame, root: str, onto: Sequence[str], work_dir: str) -> tuple[LoadResult, DataFrame]:
    """Bring accidents that landed again, or for the first time, into the star of the run folders ``onto``.

    ``rows`` are staged rows with their landing columns, landed after those
    that the star was built from; the last one of each id counts.  An id whose
    only fact already says the same keeps it; otherwise its facts are replaced
    by one.  Files of earlier runs stay as they are.  Returns the result and a
    table (id_original, change) of the ids in ``rows``: new, corrected or
    unchanged.  ``work_dir`` is an unused folder on shared storage.
    """
    spark = rows.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    built = build_star(written(merge_latest(None, rows), "latest"))
    values = [c for c in FACT_COLUMNS if c not in ("sk_sinistro", "id_original")]
    fresh = built.ft_sinistros.select(F.col("id_original").alias("_id"), F.struct(*values).alias("_fresh"))
    old = read_star(spark, *onto).ft_sinistros.select("sk_sinistro", "id_original", F.struct(*values).alias("_old"))
    touched = written(fresh.join(old.hint("merge"), F.col("_id").eqNullSafe(F.col("id_original")), "left").select(
        "_id", "sk_sinistro", F.col("_old").eqNullSafe(F.col("_fresh")).alias("same")
    ), "touched")
    change = F.when(F.count("sk_sinistro") == 0, "new").when((F.count("sk_sinistro") == 1) & F.bool_and("same"), "unchanged")
    changes = written(touched.groupBy("_id").agg(change.otherwise("corrected").alias("change")), "changes")

    def of(kinds: Sequence[str], df: DataFrame, c: str) -> DataFrame:
        return rows_of(df, c, changes.where(F.col("change").isin(*kinds)).select("_id"))

    facts = of(("new", "corrected"), built.ft_sinistros, "id_original")
    result = write_checked_star(Star(**built.dimensions, ft_sinistros=facts), root, onto, of(("corrected",), touched, "_id"))
    return result, changes.withColumnRenamed("_id", "id_original")


def fits_schema() -> Column:
    """True for a staged row whose texts all fit the star's length limits."""
    fits = F.lit(True)
    for table, limits in MAX_LENGTHS.items():
        spec = DIMENSIONS[table]
        for name, attribute in zip(spec.attribute_names, spec.attributes()):
            if name in limits:
                fits = fits & F.coalesce(F.char_length(attribute) <= limits[name], F.lit(True))
    return fits
