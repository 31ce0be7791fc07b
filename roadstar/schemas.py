"""Column lists and fixed schemas of the raw records, staging and the star.

Table names, column names and labels are Portuguese because they are the
data contract shared with the accident files; function names are English.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 accident columns of a raw file, in the order the staging table keeps
# the 25 that survive cleaning, followed by the five that are read and dropped.
RAW_COLUMNS = [
    "id", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia",
    "sentido_via", "condicao_metereologica", "tipo_pista", "tracado_via",
    "uso_solo", "pessoas", "mortos", "feridos_leves", "feridos_graves",
    "ilesos", "ignorados", "feridos", "veiculos",
    "latitude", "longitude", "regional", "delegacia", "uop",
]

# Provenance columns of a landed record: which file and line it came from and
# when that file arrived.
PROVENANCE_COLUMNS = ["source_file", "line_no", "ingested_at"]

# Accident records as they land: the raw text columns plus provenance.
RECORD_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("source_file", T.StringType()),
     T.StructField("line_no", T.IntegerType()), T.StructField("ingested_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS[1:]]
)

COUNT_COLUMNS = [
    "pessoas", "mortos", "feridos_leves", "feridos_graves",
    "ilesos", "ignorados", "feridos", "veiculos",
]

STAGING_TEXT_COLUMNS = [
    "data_inversa", "dia_semana", "horario", "uf", "br", "municipio",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia",
    "sentido_via", "condicao_metereologica", "tipo_pista", "tracado_via", "uso_solo",
]

STAGING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_TEXT_COLUMNS[:5]]
    + [T.StructField("km", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_TEXT_COLUMNS[5:]]
    + [T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS]
    + [
        T.StructField("data_completa", T.DateType()),
        T.StructField("ano", T.IntegerType()),
        T.StructField("mes", T.IntegerType()),
        T.StructField("flag_carnaval", T.BooleanType()),
        T.StructField("turno", T.StringType()),
    ]
)
STAGING_COLUMNS = STAGING_SCHEMA.fieldNames()

# Staging loaded from raw files also keeps the name of the file of each row.
FILE_STAGING_SCHEMA = T.StructType(STAGING_SCHEMA.fields + [T.StructField("source_file", T.StringType())])


def _fields(spec: list[tuple[str, T.DataType, bool]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()

DM_TEMPO = _fields([
    ("sk_tempo", _L, False), ("data_completa", T.DateType(), False), ("ano", _I, False),
    ("mes", _I, False), ("dia_semana", _S, True), ("horario", _S, True),
    ("turno", _S, True), ("flag_carnaval", T.BooleanType(), True),
])
DM_LOCAL = _fields([
    ("sk_local", _L, False), ("uf", _S, True), ("br", _I, True), ("km", _S, True),
    ("municipio", _S, True), ("regional", _S, True), ("delegacia", _S, True),
    ("uop", _S, True), ("latitude", _S, True), ("longitude", _S, True),
])
DM_CONDICOES = _fields([
    ("sk_condicoes", _L, False), ("fase_dia", _S, True), ("condicao_tempo", _S, True),
    ("tipo_pista", _S, True), ("tracado_via", _S, True), ("uso_solo", _S, True),
    ("sentido_via", _S, True),
])
DM_CAUSA = _fields([
    ("sk_causa", _L, False), ("causa_base", _S, True), ("tipo_acidente", _S, True),
    ("classificacao", _S, True),
])
FT_SINISTROS = _fields([
    ("sk_sinistro", _L, False), ("sk_tempo", _L, True), ("sk_local", _L, True),
    ("sk_condicoes", _L, True), ("sk_causa", _L, True), ("id_original", _L, True),
    ("qtd_pessoas", _I, True), ("qtd_mortos", _I, True), ("qtd_feridos", _I, True),
    ("qtd_veiculos", _I, True), ("qtd_ilesos", _I, True),
])

STAR_SCHEMAS = {
    "dm_tempo": DM_TEMPO,
    "dm_local": DM_LOCAL,
    "dm_condicoes": DM_CONDICOES,
    "dm_causa": DM_CAUSA,
    "ft_sinistros": FT_SINISTROS,
}
DIMENSION_TABLES = ["dm_tempo", "dm_local", "dm_condicoes", "dm_causa"]

# Surrogate key of each star table.
STAR_KEYS = {
    "dm_tempo": "sk_tempo",
    "dm_local": "sk_local",
    "dm_condicoes": "sk_condicoes",
    "dm_causa": "sk_causa",
    "ft_sinistros": "sk_sinistro",
}

# Columns declared NOT NULL besides the surrogate keys.
NOT_NULL_COLUMNS = {"dm_tempo": ["data_completa", "ano", "mes"]}

# VARCHAR(n) limits of the warehouse schema, in characters.
MAX_LENGTHS = {
    "dm_tempo": {"dia_semana": 20, "turno": 20},
    "dm_local": {
        "uf": 2, "km": 10, "municipio": 100, "regional": 100, "delegacia": 100,
        "uop": 100, "latitude": 20, "longitude": 20,
    },
    "dm_condicoes": {
        "fase_dia": 255, "condicao_tempo": 255, "tipo_pista": 255,
        "tracado_via": 255, "uso_solo": 255, "sentido_via": 255,
    },
    "dm_causa": {"causa_base": 255, "tipo_acidente": 255, "classificacao": 255},
}
