"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the input tables registered as views under their own
names.  They restate the cleaning rules and the reports independently of the
Spark plans and serve as test oracles for the jobs of the same name.
"""

from __future__ import annotations

# Missing-value tokens, the empty string included.
_TOKENS = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', 'n/a')"

_RAW = [
    "id", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia",
    "sentido_via", "condicao_metereologica", "tipo_pista", "tracado_via",
    "uso_solo", "pessoas", "mortos", "feridos_leves", "feridos_graves",
    "ilesos", "ignorados", "feridos", "veiculos",
]
_COUNTS = ["pessoas", "mortos", "feridos_leves", "feridos_graves", "ilesos", "ignorados", "feridos", "veiculos"]

_NULLED = ",\n    ".join(f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" for c in _RAW)

# Carnival windows, both ends inclusive.
_CARNIVAL = """carnival(first_day, last_day) AS (VALUES
    (DATE '2015-02-13', DATE '2015-02-18'), (DATE '2016-02-05', DATE '2016-02-10'),
    (DATE '2017-02-24', DATE '2017-03-01'), (DATE '2018-02-09', DATE '2018-02-14'),
    (DATE '2019-03-01', DATE '2019-03-06'), (DATE '2020-02-21', DATE '2020-02-26'),
    (DATE '2021-02-12', DATE '2021-02-17'), (DATE '2022-04-20', DATE '2022-04-24'),
    (DATE '2023-02-17', DATE '2023-02-22'), (DATE '2024-02-09', DATE '2024-02-14'),
    (DATE '2025-02-28', DATE '2025-03-05'))"""


def _date(expr: str) -> str:
    """DuckDB expression parsing a raw date by its shape."""
    iso = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    dmy4 = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    dmy2 = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    s = f"trim({expr})"

    def build(p: str, y: int, m: int, d: int, add: str = "") -> str:
        def g(i: int) -> str:
            return f"CAST(regexp_extract({s}, '{p}', {i}) AS INTEGER)"

        return (f"CAST(try_strptime(printf('%04d-%02d-%02d', {g(y)}{add}, {g(m)}, {g(d)}), '%Y-%m-%d') AS DATE)")

    return (
        f"CASE WHEN regexp_matches({s}, '{iso}') THEN {build(iso, 1, 2, 3)} "
        f"WHEN regexp_matches({s}, '{dmy4}') THEN {build(dmy4, 3, 2, 1)} "
        f"WHEN regexp_matches({s}, '{dmy2}') THEN {build(dmy2, 3, 2, 1, ' + 2000')} END"
    )


_PLAIN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _km(expr: str) -> str:
    r = f"replace({expr}, ',', '.')"
    return f"CASE WHEN regexp_matches({r}, '{_PLAIN}') THEN TRY_CAST({r} AS DOUBLE) END"


def _int(expr: str, t: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+$') THEN TRY_CAST({expr} AS {t}) END"


def _br(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '{_PLAIN}') "
            f"THEN TRY_CAST(round_even(TRY_CAST({expr} AS DOUBLE), 0) AS INTEGER) END")


def _canonical_time(expr: str) -> str:
    p = "^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$"
    h = f"CAST(regexp_extract({expr}, '{p}', 1) AS INTEGER)"
    m = f"CAST(regexp_extract({expr}, '{p}', 2) AS INTEGER)"
    sec = f"coalesce(TRY_CAST(NULLIF(regexp_extract({expr}, '{p}', 4), '') AS INTEGER), 0)"
    return (f"CASE WHEN regexp_matches({expr}, '{p}') AND {h} <= 23 AND {m} <= 59 AND {sec} <= 59 "
            f"THEN printf('%02d:%02d:%02d', {h}, {m}, {sec}) END")


def _km_text(expr: str) -> str:
    return f"regexp_replace(CAST({expr} AS VARCHAR), '[.]0$', '')"


_TEXT = ["data_inversa", "dia_semana", "horario", "uf", "br", "municipio", "causa_acidente",
         "tipo_acidente", "classificacao_acidente", "fase_dia", "sentido_via",
         "condicao_metereologica", "tipo_pista", "tracado_via", "uso_solo"]

# Staged rows of accident_records, with provenance, as a WITH clause ending in
# "staged".
STAGED_ROWS_SQL = f"""WITH {_CARNIVAL},
nulled AS (
  SELECT source_file, line_no, ingested_at,
    {_NULLED}
  FROM accident_records
  WHERE upper(uf) = 'BA'
),
parsed AS (
  SELECT *, {_date('data_inversa')} AS data_completa FROM nulled
),
staged AS (
  SELECT {_int('id', 'BIGINT')} AS id,
    {', '.join(_TEXT[:5])},
    {_km('km')} AS km,
    {', '.join(_TEXT[5:])},
    {', '.join(_int(c) + ' AS ' + c for c in _COUNTS)},
    data_completa,
    CAST(year(data_completa) AS INTEGER) AS ano,
    CAST(month(data_completa) AS INTEGER) AS mes,
    EXISTS (SELECT 1 FROM carnival w WHERE parsed.data_completa BETWEEN w.first_day AND w.last_day)
      AS flag_carnaval,
    CASE WHEN horario >= '06:00' AND horario < '18:00' THEN 'Dia' ELSE 'Noite' END AS turno,
    source_file, line_no, ingested_at
  FROM parsed
  WHERE data_completa IS NOT NULL
)
"""

_STAGING_COLUMNS = (
    "id, data_inversa, dia_semana, horario, uf, br, km, municipio, causa_acidente, tipo_acidente, "
    "classificacao_acidente, fase_dia, sentido_via, condicao_metereologica, tipo_pista, tracado_via, "
    "uso_solo, pessoas, mortos, feridos_leves, feridos_graves, ilesos, ignorados, feridos, veiculos, "
    "data_completa, ano, mes, flag_carnaval, turno"
)

RECORDS_TO_STAGING_SQL = STAGED_ROWS_SQL + f"SELECT {_STAGING_COLUMNS} FROM staged"

ACCIDENTS_PER_YEAR_SQL = STAGED_ROWS_SQL + """
SELECT ano, COUNT(*) AS qtd_acidentes FROM staged GROUP BY ano ORDER BY ano"""

ACCIDENTS_PER_MONTH_SQL = STAGED_ROWS_SQL + """
SELECT ano, mes, COUNT(*) AS qtd_acidentes, CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
FROM staged GROUP BY ano, mes ORDER BY ano, mes"""

TOP_HIGHWAYS_SQL = STAGED_ROWS_SQL + f"""
SELECT 'BR-' || CAST(n AS VARCHAR) AS br, qtd_acidentes, total_mortos FROM (
  SELECT {_br('br')} AS n, COUNT(*) AS qtd_acidentes, CAST(SUM(mortos) AS BIGINT) AS total_mortos
  FROM staged GROUP BY 1
) ORDER BY qtd_acidentes DESC, n ASC NULLS LAST LIMIT 5"""

CARNIVAL_TOP_HIGHWAYS_SQL = STAGED_ROWS_SQL + f"""
SELECT 'BR-' || CAST(n AS VARCHAR) AS br, qtd_acidentes, total_mortos FROM (
  SELECT {_br('br')} AS n, COUNT(*) AS qtd_acidentes, CAST(SUM(mortos) AS BIGINT) AS total_mortos
  FROM staged WHERE flag_carnaval GROUP BY 1
) ORDER BY qtd_acidentes DESC, n ASC NULLS LAST LIMIT 5"""

TOP_HIGHWAYS_BY_DEATHS_SQL = STAGED_ROWS_SQL + f"""
SELECT 'BR-' || CAST(n AS VARCHAR) AS br, total_mortos, qtd_acidentes,
  round_even(total_mortos * 100.0 / qtd_acidentes * 100, 0) / 100 AS mortos_por_100 FROM (
  SELECT {_br('br')} AS n, COUNT(*) AS qtd_acidentes,
    CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
  FROM staged GROUP BY 1
) ORDER BY total_mortos DESC, qtd_acidentes DESC, n ASC NULLS LAST LIMIT 5"""

TOP_CAUSES_SQL = STAGED_ROWS_SQL + """
SELECT causa_acidente AS causa_base, COUNT(*) AS qtd_acidentes FROM staged
GROUP BY 1 ORDER BY qtd_acidentes DESC, causa_base ASC NULLS LAST LIMIT 10"""

DEATHS_BY_CAUSE_SQL = STAGED_ROWS_SQL + """
SELECT causa_acidente AS causa_base, COUNT(*) AS qtd_acidentes,
  CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos,
  round_even(coalesce(SUM(mortos), 0) * 100.0 / COUNT(*) * 100, 0) / 100 AS mortos_por_100
FROM staged GROUP BY 1"""

CARNIVAL_VS_REST_SQL = STAGED_ROWS_SQL + """
SELECT CASE WHEN flag_carnaval THEN 'Carnaval' ELSE 'Resto do Ano' END AS periodo,
  COUNT(*) AS total_acidentes, COUNT(DISTINCT data_completa) AS dias_analisados,
  CAST(SUM(mortos) AS BIGINT) AS total_mortos,
  round_even(COUNT(*) * 1.0 / COUNT(DISTINCT data_completa) * 100, 0) / 100 AS media_acidentes_por_dia
FROM staged GROUP BY 1"""

CARNIVAL_VS_REST_PER_YEAR_SQL = STAGED_ROWS_SQL + """
SELECT ano, CASE WHEN flag_carnaval THEN 'Carnaval' ELSE 'Resto do Ano' END AS periodo,
  COUNT(*) AS total_acidentes, COUNT(DISTINCT data_completa) AS dias_analisados,
  CAST(SUM(mortos) AS BIGINT) AS total_mortos,
  round_even(COUNT(*) * 1.0 / COUNT(DISTINCT data_completa) * 100, 0) / 100 AS media_acidentes_por_dia
FROM staged GROUP BY 1, 2"""

CONDITIONS_BREAKDOWN_SQL = STAGED_ROWS_SQL + """
SELECT condicao_metereologica AS condicao_tempo, fase_dia, COUNT(*) AS qtd_acidentes,
  CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
FROM staged GROUP BY 1, 2"""

MUNICIPALITY_RANKING_SQL = STAGED_ROWS_SQL + """
SELECT municipio, COUNT(*) AS qtd_acidentes, CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
FROM staged GROUP BY 1 ORDER BY qtd_acidentes DESC, municipio ASC NULLS LAST LIMIT 20"""

KM_SEGMENT_HOTSPOTS_SQL = STAGED_ROWS_SQL + f"""
SELECT br, km_inicio, COUNT(*) AS qtd_acidentes, CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
FROM (SELECT {_br('br')} AS br, CAST(10 * floor(km / 10) AS INTEGER) AS km_inicio, mortos FROM staged)
WHERE br IS NOT NULL AND km_inicio IS NOT NULL
GROUP BY 1, 2 ORDER BY qtd_acidentes DESC, br, km_inicio LIMIT 20"""

SEVERITY_BY_HIGHWAY_SQL = STAGED_ROWS_SQL + f"""
SELECT br, qtd_acidentes, qtd_fatais, round_even(qtd_fatais * 100.0 / qtd_acidentes * 100, 0) / 100 AS pct_fatais
FROM (SELECT {_br('br')} AS br, COUNT(*) AS qtd_acidentes, COUNT(*) FILTER (WHERE mortos > 0) AS qtd_fatais
      FROM staged GROUP BY 1)"""

YEARLY_CHANGE_SQL = STAGED_ROWS_SQL + """,
y AS (SELECT ano, COUNT(*) AS qtd_acidentes FROM staged GROUP BY ano)
SELECT y.ano, y.qtd_acidentes, p.qtd_acidentes AS qtd_ano_anterior,
  round_even((y.qtd_acidentes - p.qtd_acidentes) * 100.0 / p.qtd_acidentes * 100, 0) / 100 AS variacao_pct
FROM y LEFT JOIN y p ON p.ano = y.ano - 1 ORDER BY y.ano"""

FILTERED_YEARLY_COUNTS_SQL = STAGED_ROWS_SQL + f"""
SELECT ano, COUNT(*) AS qtd_acidentes, CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
FROM staged WHERE {_br('br')} = 116 GROUP BY ano ORDER BY ano"""

ROLLING_12_MONTH_ACCIDENTS_SQL = STAGED_ROWS_SQL + """,
m AS (SELECT ano, mes, ano * 12 + mes - 1 AS idx, COUNT(*) AS qtd_mes FROM staged GROUP BY ano, mes)
SELECT a.ano, a.mes, a.qtd_mes, CAST(SUM(b.qtd_mes) AS BIGINT) AS qtd_12_meses
FROM m a JOIN m b ON b.idx BETWEEN a.idx - 11 AND a.idx
GROUP BY a.ano, a.mes, a.qtd_mes ORDER BY a.ano, a.mes"""

INJURY_TOTALS_PER_YEAR_SQL = STAGED_ROWS_SQL + """
SELECT ano, CAST(coalesce(SUM(pessoas), 0) AS BIGINT) AS total_pessoas,
  CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos,
  CAST(coalesce(SUM(feridos), 0) AS BIGINT) AS total_feridos,
  CAST(coalesce(SUM(veiculos), 0) AS BIGINT) AS total_veiculos,
  CAST(coalesce(SUM(ilesos), 0) AS BIGINT) AS total_ilesos
FROM staged GROUP BY ano ORDER BY ano"""

WEEKDAY_SHIFT_MATRIX_SQL = STAGED_ROWS_SQL + """
SELECT CAST(isodow(data_completa) AS INTEGER) AS dia_num, turno, COUNT(*) AS qtd_acidentes,
  CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
FROM staged GROUP BY 1, 2"""

CARNIVAL_ACCIDENTS_PER_YEAR_SQL = STAGED_ROWS_SQL + """
SELECT ano, COUNT(*) AS qtd_acidentes FROM staged WHERE flag_carnaval GROUP BY ano ORDER BY ano"""

STATE_FILTER_SQL = """
SELECT uf, coalesce(upper(uf) = 'BA', false) AS kept, COUNT(*) AS rows FROM accident_records GROUP BY uf"""

PARSE_KM_SQL = f"""
SELECT km AS km_raw, {_km('km')} AS km FROM (SELECT DISTINCT km FROM accident_records)"""

DAY_SHIFT_SQL = """
SELECT horario, CASE WHEN horario >= '06:00' AND horario < '18:00' THEN 'Dia' ELSE 'Noite' END AS turno
FROM (SELECT DISTINCT horario FROM accident_records)"""

CANONICAL_TIME_SQL = f"""
SELECT horario, {_canonical_time('horario')} AS horario_canonico
FROM (SELECT DISTINCT horario FROM accident_records)"""

HIGHWAY_NUMBER_SQL = f"""
SELECT br_raw, br, 'BR-' || CAST(br AS VARCHAR) AS br_label
FROM (SELECT br AS br_raw, {_br('br')} AS br FROM (SELECT DISTINCT br FROM accident_records))"""

PARSE_ACCIDENT_DATE_SQL = f"""
SELECT data_inversa, d AS data_completa, CAST(year(d) AS INTEGER) AS ano, CAST(month(d) AS INTEGER) AS mes
FROM (SELECT data_inversa, {_date('data_inversa')} AS d FROM (SELECT DISTINCT data_inversa FROM accident_records))"""

CARNIVAL_FLAG_SQL = f"""WITH {_CARNIVAL}
SELECT d AS data_completa,
  EXISTS (SELECT 1 FROM carnival w WHERE x.d BETWEEN w.first_day AND w.last_day) AS flag_carnaval
FROM (SELECT DISTINCT {_date("CASE WHEN data_inversa IN " + _TOKENS + " THEN NULL ELSE data_inversa END")}
      AS d FROM accident_records) x"""

KM_TEXT_SQL = f"""
SELECT km, {_km_text('km')} AS km_text
FROM (SELECT DISTINCT {_km("CASE WHEN km IN " + _TOKENS + " THEN NULL ELSE km END")} AS km FROM accident_records)"""

DUPLICATE_LINES_SQL = """
SELECT source_file, line_no, COUNT(*) AS copies FROM accident_records
GROUP BY 1, 2 HAVING COUNT(*) > 1"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT source_file, line_no, id,
  CASE WHEN NOT coalesce(upper(uf) = 'BA', false) THEN 'state' ELSE 'date' END AS reason
FROM accident_records
WHERE NOT coalesce(upper(uf) = 'BA', false)
   OR ({_date("CASE WHEN data_inversa IN " + _TOKENS + " THEN NULL ELSE data_inversa END")}) IS NULL"""

LATE_ARRIVALS_SQL = f"""
SELECT source_file, line_no, id, d AS data_completa, file_year,
  CAST(CAST(ingested_at AS DATE) - d AS INTEGER) AS days_late
FROM (SELECT *, {_date("CASE WHEN data_inversa IN " + _TOKENS + " THEN NULL ELSE data_inversa END")} AS d,
        TRY_CAST(regexp_extract(source_file, 'acidentes([0-9]{{4}})', 1) AS INTEGER) AS file_year
      FROM accident_records)
WHERE d IS NOT NULL AND year(d) < file_year"""

DIM_CAUSE_ATTRIBUTES_SQL = STAGED_ROWS_SQL + """
SELECT DISTINCT causa_acidente AS causa_base, tipo_acidente, classificacao_acidente AS classificacao FROM staged"""

DIM_CONDITIONS_ATTRIBUTES_SQL = STAGED_ROWS_SQL + """
SELECT DISTINCT fase_dia, condicao_metereologica AS condicao_tempo, tipo_pista, tracado_via, uso_solo,
  sentido_via FROM staged"""

DIM_LOCATION_ATTRIBUTES_SQL = STAGED_ROWS_SQL + f"""
SELECT DISTINCT uf, {_br('br')} AS br, {_km_text('km')} AS km, municipio FROM staged"""

DIM_TIME_ATTRIBUTES_SQL = STAGED_ROWS_SQL + f"""
SELECT DISTINCT data_completa, ano, mes, dia_semana, {_canonical_time('horario')} AS horario, turno,
  flag_carnaval FROM staged"""

UPSERT_STAGING_LATEST_SQL = STAGED_ROWS_SQL + f"""
SELECT {_STAGING_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
  FROM staged) WHERE rn = 1"""

# Queries whose whole result the statements above state (keys aside).
ORACLE_SQL: dict[str, str] = {
    "records_to_staging": RECORDS_TO_STAGING_SQL,
    "accidents_per_year": ACCIDENTS_PER_YEAR_SQL,
    "accidents_per_month": ACCIDENTS_PER_MONTH_SQL,
    "top_highways": TOP_HIGHWAYS_SQL,
    "carnival_top_highways": CARNIVAL_TOP_HIGHWAYS_SQL,
    "top_highways_by_deaths": TOP_HIGHWAYS_BY_DEATHS_SQL,
    "top_causes": TOP_CAUSES_SQL,
    "deaths_by_cause": DEATHS_BY_CAUSE_SQL,
    "carnival_vs_rest": CARNIVAL_VS_REST_SQL,
    "carnival_vs_rest_per_year": CARNIVAL_VS_REST_PER_YEAR_SQL,
    "conditions_breakdown": CONDITIONS_BREAKDOWN_SQL,
    "municipality_ranking": MUNICIPALITY_RANKING_SQL,
    "km_segment_hotspots": KM_SEGMENT_HOTSPOTS_SQL,
    "severity_by_highway": SEVERITY_BY_HIGHWAY_SQL,
    "yearly_change": YEARLY_CHANGE_SQL,
    "filtered_yearly_counts": FILTERED_YEARLY_COUNTS_SQL,
    "rolling_12_month_accidents": ROLLING_12_MONTH_ACCIDENTS_SQL,
    "injury_totals_per_year": INJURY_TOTALS_PER_YEAR_SQL,
    "weekday_shift_matrix": WEEKDAY_SHIFT_MATRIX_SQL,
    "carnival_accidents_per_year": CARNIVAL_ACCIDENTS_PER_YEAR_SQL,
    "state_filter": STATE_FILTER_SQL,
    "parse_km": PARSE_KM_SQL,
    "day_shift": DAY_SHIFT_SQL,
    "canonical_time": CANONICAL_TIME_SQL,
    "highway_number": HIGHWAY_NUMBER_SQL,
    "parse_accident_date": PARSE_ACCIDENT_DATE_SQL,
    "carnival_flag": CARNIVAL_FLAG_SQL,
    "km_text": KM_TEXT_SQL,
    "duplicate_lines": DUPLICATE_LINES_SQL,
    "quarantine_rejected_rows": QUARANTINE_REJECTED_ROWS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "upsert_staging_latest": UPSERT_STAGING_LATEST_SQL,
}

# Attribute columns of each dimension (its key is open), for tests.
DIMENSION_ATTRIBUTES_SQL: dict[str, str] = {
    "dim_time": DIM_TIME_ATTRIBUTES_SQL,
    "dim_location": DIM_LOCATION_ATTRIBUTES_SQL,
    "dim_conditions": DIM_CONDITIONS_ATTRIBUTES_SQL,
    "dim_cause": DIM_CAUSE_ATTRIBUTES_SQL,
}

_ALL_RAW = _RAW + ["latitude", "longitude", "regional", "delegacia", "uop"]
_DAYS = """days AS (
  SELECT DISTINCT lower(trim(holiday)) AS holiday,
    CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM holiday_windows WHERE last_day IS NOT NULL AND first_day <= last_day)"""
_NULLED_DATE = _date("CASE WHEN data_inversa IN " + _TOKENS + " THEN NULL ELSE data_inversa END")

RESENT_ACCIDENT_IDS_SQL = f"""
WITH lines AS (SELECT DISTINCT id, source_file, line_no, {', '.join(_ALL_RAW[1:])} FROM accident_records)
SELECT id, COUNT(*) AS lines, COUNT(DISTINCT source_file) AS files,
  COUNT(DISTINCT row({', '.join(_ALL_RAW[1:])})) AS versions
FROM lines GROUP BY id HAVING COUNT(*) > 1"""

HOLIDAY_FLAG_FROM_CALENDAR_SQL = f"""
WITH {_DAYS},
dates AS (SELECT DISTINCT d FROM (SELECT {_NULLED_DATE} AS d FROM accident_records) WHERE d IS NOT NULL)
SELECT d AS data_completa,
  coalesce(list_sort(list(DISTINCT holiday) FILTER (WHERE holiday IS NOT NULL)), CAST([] AS VARCHAR[])) AS holidays,
  coalesce(bool_or(holiday = 'carnaval'), false) AS carnaval
FROM dates LEFT JOIN days ON days.day = dates.d GROUP BY d"""

HOLIDAY_DAILY_RATES_SQL = STAGED_ROWS_SQL + f""", {_DAYS}
SELECT holiday, COUNT(*) AS total_acidentes, COUNT(DISTINCT data_completa) AS dias_analisados,
  CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos,
  round_even(COUNT(*) * 1.0 / COUNT(DISTINCT data_completa) * 100, 0) / 100 AS media_acidentes_por_dia
FROM staged JOIN days ON days.day = staged.data_completa GROUP BY holiday"""

LANDING_FILE_LIST_SQL = """
SELECT file_path, regexp_extract(file_path, '([^/]+)$', 1) AS file_name, COUNT(*) AS line_count,
  CAST(row_number() OVER (ORDER BY regexp_extract(file_path, '([^/]+)$', 1), file_path) AS INTEGER) AS load_order
FROM csv_lines WHERE regexp_matches(file_path, '^dados/[^/]+[.]csv$') GROUP BY file_path"""


def _invalid(c: str) -> str:
    if c == "data_inversa":
        return f"({_date(c)}) IS NULL"
    if c == "horario":
        return f"({_canonical_time(c)}) IS NULL"
    if c == "br":
        return f"({_br(c)}) IS NULL"
    if c == "km":
        return f"({_km(c)}) IS NULL"
    if c == "id" or c in _COUNTS:
        return f"NOT regexp_matches({c}, '^[+-]?[0-9]+$')"
    if c in ("latitude", "longitude"):
        return f"NOT regexp_matches(replace({c}, ',', '.'), '{_PLAIN}')"
    return "false"


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE {c} IN {_TOKENS}) AS token_count, "
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN {_TOKENS} AND {_invalid(c)}) AS invalid_count "
    f"FROM accident_records"
    for c in _ALL_RAW
)

HOURLY_PROFILE_SQL = STAGED_ROWS_SQL + f"""
SELECT CAST(substr({_canonical_time('horario')}, 1, 2) AS INTEGER) AS hora, COUNT(*) AS qtd_acidentes,
  CAST(coalesce(SUM(mortos), 0) AS BIGINT) AS total_mortos
FROM staged GROUP BY 1 ORDER BY 1 NULLS LAST"""

STAR_DENORMALIZED_SQL = STAGED_ROWS_SQL + f"""
SELECT id AS id_original, pessoas AS qtd_pessoas, mortos AS qtd_mortos, feridos AS qtd_feridos,
  veiculos AS qtd_veiculos, ilesos AS qtd_ilesos, data_completa, ano, mes, dia_semana,
  {_canonical_time('horario')} AS horario, turno, flag_carnaval, uf, {_br('br')} AS br,
  {_km_text('km')} AS km, municipio, causa_acidente AS causa_base, tipo_acidente,
  classificacao_acidente AS classificacao
FROM staged"""

# Facts of the partial-key load without their (open) keys: each staged row
# once per combination of members equal on the partial columns.
PARTIAL_KEY_FACTS_SQL = STAGED_ROWS_SQL + f""",
s AS (SELECT *, {_canonical_time('horario')} AS h, {_br('br')} AS b, {_km_text('km')} AS k FROM staged),
t AS (SELECT DISTINCT data_completa, ano, mes, dia_semana, h, turno, flag_carnaval FROM s),
l AS (SELECT DISTINCT uf, b, k, municipio FROM s),
c AS (SELECT DISTINCT fase_dia, condicao_metereologica, tipo_pista, tracado_via, uso_solo, sentido_via FROM s),
x AS (SELECT DISTINCT causa_acidente, tipo_acidente, classificacao_acidente FROM s)
SELECT s.id AS id_original, s.pessoas AS qtd_pessoas, s.mortos AS qtd_mortos, s.feridos AS qtd_feridos,
  s.veiculos AS qtd_veiculos, s.ilesos AS qtd_ilesos
FROM s
JOIN t ON s.data_completa = t.data_completa AND s.h = t.h
JOIN l ON s.b = l.b AND s.k = l.k AND s.municipio = l.municipio
JOIN c ON s.fase_dia = c.fase_dia AND s.condicao_metereologica = c.condicao_metereologica
  AND s.tipo_pista = c.tipo_pista AND s.tracado_via = c.tracado_via
JOIN x ON s.causa_acidente = x.causa_acidente AND s.tipo_acidente = x.tipo_acidente
  AND s.classificacao_acidente = x.classificacao_acidente"""

ORACLE_SQL.update({
    "star_denormalized": STAR_DENORMALIZED_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "resent_accident_ids": RESENT_ACCIDENT_IDS_SQL,
    "holiday_flag_from_calendar": HOLIDAY_FLAG_FROM_CALENDAR_SQL,
    "holiday_daily_rates": HOLIDAY_DAILY_RATES_SQL,
    "landing_file_list": LANDING_FILE_LIST_SQL,
    "data_quality_profile": DATA_QUALITY_PROFILE_SQL,
})
