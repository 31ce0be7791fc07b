"""End-to-end jobs, each a function of (spark, folder of input tables).

Every job reads the input tables it needs from ``folder`` (Parquet files named
after the tables) and returns a DataFrame.  Jobs that write (staging, the
star, report tables) write under a fresh run folder below the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstar.functions import (
    canonical_time,
    carnival_flag,
    day_shift,
    highway_label,
    highway_number,
    km_text,
    null_if_missing,
    parse_date,
    parse_decimal_comma,
    state_kept,
    state_matches,
)
from roadstar.operators import approx, components, profiling
from roadstar.operators.cleaning import quarantine_records, stage_records
from roadstar.operators.constraints import check_constraints
from roadstar.operators.dimensions import (
    build_dimension,
    dim_cause,
    dim_conditions,
    dim_location,
    dim_time,
    insert_missing_members,
    member_attributes,
)
from roadstar.operators.drift import yearly_format_drift as format_drift
from roadstar.operators.followers import secondary_accidents as followers
from roadstar.operators.forecast import monthly_forecast
from roadstar.operators.history import accident_versions, published_figures
from roadstar.operators.holidays import holiday_days, holidays_by_date
from roadstar.operators.locations import DETAILS, detailed_locations
from roadstar.operators.placebo import placebo_test
from roadstar.operators.posts import rescue_posts as placed_posts
from roadstar.operators.spellings import chosen_spellings, unify_spellings as unified
from roadstar.operators.star import Star, build_partial_star, build_star
from roadstar.operators.traits import CIRCUMSTANCES, deadly_combinations as combinations, fatal_risk
from roadstar.operators.upserts import LANDING_ORDER, merge_latest
from roadstar.plans import raw_loads, reports, warehouse
from roadstar.schemas import DIMENSION_TABLES, FILE_STAGING_SCHEMA, STAR_KEYS
from roadstar.sources.landing import file_encodings, file_headers, landing_files, parse_raw_lines
from roadstar.sources.staging import (
    VERSIONED_SCHEMA,
    append_staging,
    create_staging,
    merge_into_staging,
    read_staging,
    truncate_staging,
    work_database,
)
from roadstar.sources.tables import new_run_dir, read_table, shared_root, unique_name

# The cut between the existing star and a newly landed batch.
BATCH_CUT = "2025-01-01 00:00:00"
# The cut between a star and the corrections that are brought into it.
CORRECTIONS_CUT = "2024-02-01 00:00:00"
# The first landing file, by name, that the second run of a load takes.
SECOND_RUN_FROM = "acidentes2025"


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw accident records table."""
    return read_table(spark, folder, "accident_records")


def staged(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows cleaned from the accident records (not written)."""
    return stage_records(records(spark, folder), keep=keep)


def written_staging(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staging rows written once to a new run folder and read back.

    Jobs that read staging many times (several star tables, two stars) read
    this copy instead of parsing the raw records again for every branch.
    """
    path = f"{new_run_dir(spark, 'staging')}/staging_sinistros"
    staged(spark, folder, keep).write.partitionBy("ano").parquet(path)
    return spark.read.parquet(path)


def star(spark: SparkSession, folder: str) -> Star:
    """The star built from the accident records' staging rows (not written)."""
    return build_star(staged(spark, folder))


def _database(spark: SparkSession) -> str:
    return work_database(spark, f"{shared_root(spark)}/roadstar/warehouse")


def _staging_table(spark: SparkSession, prefix: str = "staging_sinistros", schema=None) -> str:
    table = f"{_database(spark)}.{unique_name(prefix)}"
    if schema is None:
        return create_staging(spark, table)
    return create_staging(spark, table, schema)


# --- scalar rules, one row per distinct raw value ---------------------------

def state_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct state spelling: whether the Bahia filter keeps it, and its rows."""
    return records(spark, folder).groupBy("uf").agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        "uf", state_kept("uf").alias("kept"), "rows"
    )


def parse_accident_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw date text: the parsed date, its year and month."""
    d = parse_date(null_if_missing("data_inversa"))
    return records(spark, folder).select("data_inversa").distinct().select(
        "data_inversa", d.alias("data_completa")
    ).select("data_inversa", "data_completa", F.year("data_completa").alias("ano"),
             F.month("data_completa").alias("mes"))


def parse_km(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw km text: its value, decimal commas accepted."""
    return records(spark, folder).select(F.col("km").alias("km_raw")).distinct().select(
        "km_raw", parse_decimal_comma("km_raw").alias("km")
    )


def carnival_flag_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct parsed date (NULL included): whether it is a Carnival day."""
    d = parse_date(null_if_missing("data_inversa"))
    return records(spark, folder).select(d.alias("data_completa")).distinct().select(
        "data_completa", carnival_flag("data_completa").alias("flag_carnaval")
    )


def holiday_flag_from_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct valid date: the calendar's holidays covering it."""
    d = parse_date(null_if_missing("data_inversa"))
    dates = records(spark, folder).select(d.alias("data_completa")).where(F.col("data_completa").isNotNull())
    calendar = holiday_days(read_table(spark, folder, "holiday_windows"))
    return holidays_by_date(dates.distinct(), calendar)


def day_shift_per_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw time text: ``Dia`` or ``Noite`` by text comparison."""
    return records(spark, folder).select("horario").distinct().select(
        "horario", day_shift("horario").alias("turno")
    )


def canonical_time_per_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw time text: the time as HH:mm:ss, NULL if impossible."""
    return records(spark, folder).select("horario").distinct().select(
        "horario", canonical_time("horario").alias("horario_canonico")
    )


def highway_number_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct raw highway code: its number and ``BR-`` label."""
    n = highway_number("br_raw")
    return records(spark, folder).select(F.col("br").alias("br_raw")).distinct().select(
        "br_raw", n.alias("br"), highway_label(n).alias("br_label")
    )


def km_text_per_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct parsed km value: its location key text."""
    km = parse_decimal_comma(null_if_missing("km"))
    return records(spark, folder).select(km.alias("km")).distinct().select("km", km_text("km").alias("km_text"))


# --- raw records -------------------------------------------------------------

def records_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the accident records into a new staging table; return its rows."""
    table = _staging_table(spark)
    append_staging(staged(spark, folder), table)
    return read_staging(spark, table)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows the staging load drops, with reasons, as their own table."""
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine_sinistros"
    quarantine_records(records(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null, token and invalid counts of every raw column."""
    return profiling.data_quality_profile(records(spark, folder))


def yearly_format_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What changed in each raw column's formats and vocabulary from one year's files to the next."""
    return format_drift(records(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that arrived in a later year's file than the year they happened."""
    return profiling.late_arrivals(records(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines loaded more than once."""
    return profiling.duplicate_lines(records(spark, folder))


def resent_accident_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids sent on more than one line, with their distinct versions."""
    return profiling.resent_accident_ids(records(spark, folder))


def carnival_accidents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Bahia Carnival accidents per year straight from the records, repeats counted."""
    d = parse_date(null_if_missing("data_inversa"))
    rows = records(spark, folder).where(state_matches("uf")).select(d.alias("d")).where(carnival_flag("d"))
    return rows.groupBy(F.year("d").alias("ano")).agg(
        F.count(F.lit(1)).cast("long").alias("qtd_acidentes")
    ).orderBy("ano")


def upsert_staging_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every staged row into a staging table that keeps the latest version of each id."""
    table = _staging_table(spark, "staging_latest", VERSIONED_SCHEMA)
    rows = staged(spark, folder, keep=("source_file", "line_no", "ingested_at"))
    merge_into_staging(rows, table, new_run_dir(spark, "staging-merge"))
    return read_staging(spark, table)


def accident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each accident with the time it was valid."""
    return accident_versions(staged(spark, folder, keep=LANDING_ORDER))


def figures_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's accidents and deaths from every moment at which late or corrected records changed them."""
    return published_figures(accident_history(spark, folder))


def latest_accidents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """``columns`` of each accident's latest version, with its id, written and read back."""
    path = f"{new_run_dir(spark, 'latest')}/accidents"
    merge_latest(None, staged(spark, folder, keep=LANDING_ORDER).select("id", *columns, *LANDING_ORDER)).write.parquet(path)
    return spark.read.parquet(path)


def secondary_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents that soon followed another one close by, from each accident's latest version."""
    return followers(latest_accidents(spark, folder, "data_completa", "horario", "br", "km"))


def rescue_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty rescue posts that reach the most accidents with dead or badly injured people."""
    accidents = latest_accidents(spark, folder, "br", "km", "mortos", "feridos_graves")
    return placed_posts(accidents.where("mortos > 0 OR feridos_graves > 0"))


def deadly_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of circumstances and accident type that are deadlier than their parts."""
    accidents = latest_accidents(spark, folder, *CIRCUMSTANCES, "tipo_acidente", "mortos")
    return combinations(accidents, new_run_dir(spark, "combinations"))


def monthly_accident_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents to expect on each highway in the coming twelve months."""
    return monthly_forecast(latest_accidents(spark, folder, "br", "data_completa"), new_run_dir(spark, "forecast"))


def fatal_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each accident's chance of a death by its circumstances, learned from all but the last two years."""
    return fatal_risk(latest_accidents(spark, folder, *CIRCUMSTANCES, "br", "horario", "data_completa", "ano", "mortos"))


def carnival_placebo_test(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's Carnival against equally long stretches of the same weekdays."""
    return placebo_test(staged(spark, folder))


def reset_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load staging, empty it and return it: no rows, same schema."""
    table = _staging_table(spark)
    append_staging(staged(spark, folder), table)
    truncate_staging(spark, table)
    return read_staging(spark, table)


# --- approximate aggregates ---------------------------------------------------

def approx_distinct_ids_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ids per year."""
    return approx.approx_distinct_ids_per_year(staged(spark, folder))


def approx_km_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile km per highway."""
    return approx.approx_km_quantiles(staged(spark, folder))


def approx_top_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten most frequent causes."""
    return approx.approx_top_causes(staged(spark, folder))


def duplicate_accident_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of staged records describing the same accident."""
    work = new_run_dir(spark, "duplicate_groups")
    return components.duplicate_accident_groups(staged(spark, folder), work)


# --- dimensions and the star ---------------------------------------------------

def dim_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension of the staged records."""
    return dim_time(staged(spark, folder))


def dim_location_job(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension of the staged records."""
    return dim_location(staged(spark, folder))


def dim_conditions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The road-conditions dimension of the staged records."""
    return dim_conditions(staged(spark, folder))


def dim_cause_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cause dimension of the staged records."""
    return dim_cause(staged(spark, folder))


def _early(rows: DataFrame, cut: str = BATCH_CUT) -> DataFrame:
    return rows.where(F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz"))


def _late(rows: DataFrame, cut: str = BATCH_CUT) -> DataFrame:
    return rows.where(~(F.col("ingested_at") < F.lit(cut).cast("timestamp_ntz")))


def dimension_key_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Keys unique, and unchanged for members of an earlier, smaller build."""
    rows = written_staging(spark, folder, keep=("ingested_at",))
    parts = []
    for table in DIMENSION_TABLES:
        key = STAR_KEYS[table]
        full = build_dimension(rows, table)
        early = build_dimension(_early(rows), table)
        names = [c for c in full.columns if c != key]
        e = early.select(F.col(key).alias("_early_key"), *[F.col(n).alias(f"_e_{n}") for n in names])
        cond = None
        for n in names:
            c = full[n].eqNullSafe(e[f"_e_{n}"])
            cond = c if cond is None else cond & c
        # Early members are distinct, so each full member matches at most one.
        stats = full.join(e, cond, "left").agg(
            F.count(F.lit(1)).cast("long").alias("members"),
            F.count_distinct(key).cast("long").alias("distinct_keys"),
            F.count("_early_key").cast("long").alias("shared_members"),
            F.count_if(F.col(key) == F.col("_early_key")).cast("long").alias("same_key"),
        )
        parts.append(stats.select(F.lit(table).alias("dimension"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_location_members(spark: SparkSession, folder: str) -> DataFrame:
    """The inherited location dimension plus the staged locations it lacks."""
    existing = read_table(spark, folder, "location_members")
    incoming = member_attributes(staged(spark, folder), "dm_local")
    return insert_missing_members(existing, incoming, "dm_local")


def fill_location_details(spark: SparkSession, folder: str) -> DataFrame:
    """The location dimension with police units and coordinates from the latest lines that have them."""
    return detailed_locations(staged(spark, folder, keep=(*LANDING_ORDER, *DETAILS)))


def written_star(spark: SparkSession, folder: str, rows: DataFrame | None = None) -> Star:
    """The star of the staged records written to a new run folder and read back.

    Not published: checks and reconciliations read the written tables, the
    way publishing checks them, instead of recomputing each dimension.
    """
    rows = written_staging(spark, folder) if rows is None else rows
    return warehouse.write_star(build_star(rows), f"{new_run_dir(spark, 'star')}/unpublished")


def star_constraint_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every schema rule of the star built from the records, with violations."""
    return check_constraints(written_star(spark, folder))


def load_star(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the records, build, check and publish the star; return its fact."""
    table = _staging_table(spark)
    append_staging(staged(spark, folder), table)
    root = new_run_dir(spark, "star")
    result = warehouse.write_checked_star(build_star(read_staging(spark, table)), root)
    # The fact as built, whether or not the rules allowed publishing it.
    return result.star.ft_sinistros


def load_star_partial_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table built with partial join keys (plain equality on a subset of attributes)."""
    # Written first: the joins' tests for NULL would otherwise reach the raw text and clean it once more.
    path = f"{new_run_dir(spark, 'staging')}/staging_sinistros"
    staged(spark, folder).write.parquet(path)
    return build_partial_star(spark.read.parquet(path)).ft_sinistros


def append_batch_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star of early rows, add the later batch to it, count each table."""
    rows = written_staging(spark, folder, keep=("ingested_at",))
    root = new_run_dir(spark, "star")
    first = warehouse.write_checked_star(build_star(_early(rows).drop("ingested_at")), root)
    final = warehouse.write_checked_star(build_star(_late(rows).drop("ingested_at")), root, first.runs).star
    counts = [
        df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in final.tables.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def apply_corrections_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star of early lines, correct it by the later ones, and return its facts with what became of each."""
    rows, root = written_staging(spark, folder, keep=LANDING_ORDER), new_run_dir(spark, "star")
    first = warehouse.write_checked_star(build_star(merge_latest(None, _early(rows, CORRECTIONS_CUT))), root)
    result, changes = warehouse.correct_star(_late(rows, CORRECTIONS_CUT), root, first.runs, f"{root}/corrections")
    ids = changes.select(F.col("id_original").alias("_id"), F.col("change").alias("_change")).hint("merge")
    found = reports.facts_with_members(result.star).join(ids, F.col("id_original").eqNullSafe(F.col("_id")), "left")
    return found.select("id_original", F.coalesce("_change", F.lit("unchanged")).alias("change"), *found.columns[1:-2])


def unify_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star again with one spelling per value; return every spelling with the one it took."""
    root, before = new_run_dir(spark, "spellings"), written_star(spark, folder)
    chosen_spellings(before).write.parquet(f"{root}/spellings")
    spellings = spark.read.parquet(f"{root}/spellings")
    warehouse.write_checked_star(unified(before, spellings), f"{root}/star")
    return spellings


def star_denormalized(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its time, location and cause attributes."""
    return reports.star_denormalized(written_star(spark, folder))


def _stack(df: DataFrame, names: list[str], value: str) -> DataFrame:
    """A one-row frame of named totals as (check_name, value) rows."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("long").alias(value))
        for n in names
    ]))
    return df.select(pairs.alias("_p")).select("_p.*")


def staging_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Staging against the star: counts, measure totals, report totals, orphans."""
    rows = written_staging(spark, folder)
    s = written_star(spark, folder, rows)
    expected = _stack(rows.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("mortos").alias("mortos_total"),
        F.sum("feridos").alias("feridos_total"), F.sum("pessoas").alias("pessoas_total"),
        F.count(F.lit(1)).alias("year_total"), F.count_if("flag_carnaval").alias("carnival_total"),
        F.lit(0).alias("orphan_keys"),
    ), ["fact_rows", "mortos_total", "feridos_total", "pessoas_total", "year_total",
        "carnival_total", "orphan_keys"], "expected")
    fact_totals = _stack(s.ft_sinistros.agg(
        F.count(F.lit(1)).alias("fact_rows"), F.sum("qtd_mortos").alias("mortos_total"),
        F.sum("qtd_feridos").alias("feridos_total"), F.sum("qtd_pessoas").alias("pessoas_total"),
    ), ["fact_rows", "mortos_total", "feridos_total", "pessoas_total"], "actual")
    year_total = _stack(reports.accidents_per_year(s).agg(F.sum("qtd_acidentes").alias("year_total")),
                        ["year_total"], "actual")
    carnival = _stack(reports.carnival_vs_rest(s).where(F.col("periodo") == "Carnaval").agg(
        F.sum("total_acidentes").alias("carnival_total")), ["carnival_total"], "actual")
    orphans = _stack(check_constraints(s).where(F.col("rule").startswith("fk:")).agg(
        F.sum("violations").alias("orphan_keys")), ["orphan_keys"], "actual")
    actual = fact_totals.unionByName(year_total).unionByName(carnival).unionByName(orphans)
    j = expected.join(actual, "check_name")
    return j.select("check_name", "expected", "actual", (F.col("expected") == F.col("actual")).alias("ok"))


def warehouse_sql(spark: SparkSession, folder: str, query: str | None = None) -> DataFrame:
    """Run SQL over the star's tables registered as views.

    Without a query, shows deaths and accidents per shift and light phase.
    """
    s = star(spark, folder)
    s.register_views(spark)
    sql = query or (
        "SELECT t.turno, c.fase_dia, COUNT(*) AS qtd_acidentes, SUM(f.qtd_mortos) AS total_mortos "
        "FROM ft_sinistros f JOIN dm_tempo t ON f.sk_tempo = t.sk_tempo "
        "JOIN dm_condicoes c ON f.sk_condicoes = c.sk_condicoes "
        "GROUP BY t.turno, c.fase_dia"
    )
    return spark.sql(sql)


# --- reports --------------------------------------------------------------------

def accidents_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Facts per year."""
    return reports.accidents_per_year(star(spark, folder))


def accidents_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and deaths per year and month."""
    return reports.accidents_per_month(star(spark, folder))


def top_highways(spark: SparkSession, folder: str) -> DataFrame:
    """The five highways with most facts."""
    return reports.top_highways(star(spark, folder))


def top_highways_by_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """The five highways with most deaths."""
    return reports.top_highways_by_deaths(star(spark, folder))


def top_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent causes."""
    return reports.top_causes(star(spark, folder))


def deaths_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Facts, deaths and deaths per 100 for every cause."""
    return reports.deaths_by_cause(star(spark, folder))


def carnival_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate during Carnival against the rest of the year."""
    return reports.carnival_vs_rest(star(spark, folder))


def carnival_vs_rest_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Carnival against the rest, year by year."""
    return reports.carnival_vs_rest_per_year(star(spark, folder))


def carnival_top_highways(spark: SparkSession, folder: str) -> DataFrame:
    """The five highways with most Carnival facts."""
    return reports.carnival_top_highways(star(spark, folder))


def conditions_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and deaths by weather and light phase."""
    return reports.conditions_breakdown(star(spark, folder))


def municipality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty municipalities with most facts."""
    return reports.municipality_ranking(star(spark, folder))


def km_segment_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty ten-kilometre stretches with most facts."""
    return reports.km_segment_hotspots(star(spark, folder))


def severity_by_highway(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fatal facts per highway."""
    return reports.severity_by_highway(star(spark, folder))


def yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's facts beside the previous year's."""
    return reports.yearly_change(star(spark, folder))


def filtered_yearly_counts(spark: SparkSession, folder: str, highway: int = 116,
                           period: str = "all") -> DataFrame:
    """Facts and deaths per year for one highway and period (BR-116, all year)."""
    return reports.filtered_yearly_counts(star(spark, folder), highway, period)


def rolling_12_month_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly facts with their trailing twelve-month sum."""
    return reports.rolling_12_month_accidents(star(spark, folder))


def injury_totals_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """People, deaths, injured, vehicles and unharmed per year."""
    return reports.injury_totals_per_year(star(spark, folder))


def weekday_shift_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and deaths by weekday and shift."""
    return reports.weekday_shift_matrix(star(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and deaths per hour of the day."""
    return reports.hourly_profile(star(spark, folder))


def holiday_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate for every holiday of the calendar table."""
    calendar = holiday_days(read_table(spark, folder, "holiday_windows"))
    return reports.holiday_daily_rates(star(spark, folder), calendar)


def partial_key_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, facts and deaths with full keys against partial keys."""
    rows = written_staging(spark, folder)
    return reports.partial_key_inflation(rows, build_star(rows))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard's four results as tables and return them stacked."""
    run = new_run_dir(spark, "dashboard")
    results = reports.dashboard_results(build_star(written_staging(spark, folder)))
    written = {}
    for name, df in results.items():
        df.write.parquet(f"{run}/{name}")
        written[name] = spark.read.parquet(f"{run}/{name}")
    return reports.stack_results(written)


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the totals of every combination of the dashboard's filters as a table and return it."""
    path = f"{new_run_dir(spark, 'dashboard')}/cube"
    reports.dashboard_cube(written_star(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


# --- raw landing files --------------------------------------------------------

def lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw file lines table."""
    return read_table(spark, folder, "csv_lines")


def written_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The landing files' headers, written and read back so that joins know how small they are."""
    path = f"{new_run_dir(spark, 'headers')}/headers"
    file_headers(lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def landing_file_list(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files in load order, with their line counts."""
    return landing_files(lines(spark, folder))


def file_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding and byte-order mark of every raw file."""
    return file_encodings(lines(spark, folder))


def file_header_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Header names, missing required columns and header group per landing file."""
    return file_headers(lines(spark, folder)).select(
        "file_path", "column_names", "missing_required", "has_uf", "header_group"
    )


def parse_raw_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing data line as named raw text fields."""
    return parse_raw_lines(lines(spark, folder), headers=written_headers(spark, folder))


def raw_files_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files into a new staging table, with a report beside it; return its rows."""
    table, run = _staging_table(spark, schema=FILE_STAGING_SCHEMA), new_run_dir(spark, "load")
    raw_loads.load_lines(lines(spark, folder), table, run)[1].write.parquet(f"{run}/report")
    return read_staging(spark, table, FILE_STAGING_SCHEMA)


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: loaded, empty or rejected, with the rows it yields."""
    ls, headers = lines(spark, folder), written_headers(spark, folder)
    return raw_loads.load_report(ls, raw_loads.stage_landing_files(ls, headers=headers), headers=headers)


def landing_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing files into one lasting warehouse in two runs; report from its star after each."""
    table, root = _staging_table(spark, schema=FILE_STAGING_SCHEMA), new_run_dir(spark, "warehouse")
    warehouse.start_star(spark, f"{root}/star", work_database(spark, f"{root}/tables", unique_name("star")))
    early = F.regexp_extract("file_path", "([^/]+)$", 1) < SECOND_RUN_FROM
    parts = []
    for run, chosen in enumerate((early, ~early), 1):
        work = f"{root}/load-{run}"
        raw_loads.load_warehouse(lines(spark, folder).where(chosen), table, f"{root}/star", work).write.parquet(f"{work}/report")
        results = reports.dashboard_results(warehouse.read_published_star(spark, f"{root}/star"))
        parts.append(reports.stack_results(results).select(F.lit(run).alias("run"), "*"))
    return parts[0].unionByName(parts[1])


def resume_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Finish the stopped load: stage the files no run committed, one per commit."""
    run = new_run_dir(spark, "resume")
    table = _staging_table(spark, schema=FILE_STAGING_SCHEMA)
    runs = read_table(spark, folder, "load_runs")
    runs.write.parquet(f"{run}/load_log")
    raw_loads.resume_load(spark, lines(spark, folder), runs, table, f"{run}/load_log", f"{run}/pending")
    return read_staging(spark, table, FILE_STAGING_SCHEMA)


def carnival_raw_check(spark: SparkSession, folder: str) -> DataFrame:
    """Carnival accidents per year recounted from the raw files."""
    return raw_loads.carnival_raw_counts(lines(spark, folder))
