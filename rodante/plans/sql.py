"""DuckDB reference SQL that gives tests the expected results of the star schema queries and steps."""

from rodante.ingest.sql import DELIVERY
from rodante.registry import sql
from rodante.registry.fields import (
    PROFILE_FIELDS,
    REQUIRED_FIELDS,
    TECHNOLOGY_FIELDS,
    VEHICLE_FIELDS,
)
from rodante.registry.sql import (
    BOTH_DELIVERIES,
    PROFILE_COLUMNS,
    REGISTRATIONS,
    UPDATES,
    VEHICLE_COLUMNS,
    same,
)

_DATE_PARTS = (
    "year(fecha)::INT AS anio, month(fecha)::INT AS mes, day(fecha)::INT AS dia"
)
_QUARTER = "'Q' || quarter(fecha) AS trimestre"
_DAY_NAME = "dayname(fecha) AS dia_semana"
_WEEKEND = "isodow(fecha) >= 6 AS es_fin_semana"
_CALENDAR = f"{_DATE_PARTS}, {_QUARTER}, {_DAY_NAME}, {_WEEKEND}"
_SIZE_BAND = f"{sql.size_band('cilindraje')} AS categoria_cilindraje"
_KEY = "row_number() OVER (ORDER BY min(place))"

_SAME_VEHICLE = same("s", "v", [name for name in VEHICLE_FIELDS if name != "pais"])
_LOOKUPS = {
    "vehiculo_key": f"LEFT JOIN dim_vehiculo v ON {_SAME_VEHICLE} AND s.pais_raw IS NOT DISTINCT FROM v.pais",
    "tecnologia_key": f"LEFT JOIN dim_tecnologia c ON {same('s', 'c', TECHNOLOGY_FIELDS)}",
    "ubicacion_key": "LEFT JOIN dim_ubicacion u ON s.canton_raw IS NOT DISTINCT FROM u.canton",
    "tiempo_key": "LEFT JOIN dim_tiempo t ON s.fecha = t.fecha",
}
_KEYS = ", ".join(_LOOKUPS)
_ALL_LOOKUPS = " ".join(_LOOKUPS.values())
_TABLES = (
    "DIM_VEHICULO",
    "DIM_TECNOLOGIA",
    "DIM_UBICACION",
    "DIM_TIEMPO",
    "FACT_MATRICULACIONES",
)


def star(source: str = REGISTRATIONS, order_by: str = "row_ord") -> str:
    """Build a WITH clause that defines the five tables as CTEs over typed `source` rows."""
    return f"""
WITH staged AS (SELECT *, row_number() OVER (ORDER BY {order_by}) AS place FROM {source}),
dim_vehiculo AS (SELECT {_KEY} AS vehiculo_key, {VEHICLE_COLUMNS} FROM staged GROUP BY {VEHICLE_COLUMNS}),
dim_tecnologia AS (
    SELECT {_KEY} AS tecnologia_key, tipo_combustible, cilindraje, {_SIZE_BAND} FROM staged GROUP BY 2, 3
), dim_ubicacion AS (
    SELECT {_KEY} AS ubicacion_key, canton, left(canton, 2) AS provincia_codigo, provincia_nombre
    FROM staged GROUP BY canton_raw, canton, provincia_nombre
), dim_tiempo AS (
    SELECT {_KEY} AS tiempo_key, fecha, {_CALENDAR} FROM staged WHERE fecha IS NOT NULL GROUP BY fecha
), resolved AS (
    SELECT row_ord, categoria, {_KEYS}, avaluo, s.cilindraje FROM staged s {_ALL_LOOKUPS}
    WHERE {' AND '.join(f'{key} IS NOT NULL' for key in _LOOKUPS)}
), fact_matriculaciones AS (SELECT * EXCLUDE (row_ord) FROM resolved)
"""


ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in _TABLES
)
_FACTS_PER_DAY = "SELECT fecha, count(*) AS row_count FROM resolved JOIN dim_tiempo USING (tiempo_key) GROUP BY 1"
_CONFORMED = (
    f"(SELECT * REPLACE (pais AS pais_raw, canton AS canton_raw) FROM {REGISTRATIONS})"
)
DELIVERED = f"(WITH {DELIVERY} SELECT line_id AS row_ord, {sql.typed_select_list()} FROM records)"

TYPED_STAGING_LOAD = f"""
SELECT row_ord, categoria, {VEHICLE_COLUMNS}, tipo_combustible, canton, pais_raw, canton_raw,
    avaluo, cilindraje, fecha
FROM {REGISTRATIONS}
"""
DIM_VEHICULO = f"{star()} FROM dim_vehiculo"
DIM_TECNOLOGIA = f"{star()} FROM dim_tecnologia"
DIM_UBICACION = f"{star()} FROM dim_ubicacion"
DIM_TIEMPO = f"{star()} FROM dim_tiempo"
FACT_MATRICULACIONES = f"{star()} FROM fact_matriculaciones"
ROW_COUNT_AUDIT = f"{star()} {ROW_COUNTS}"
STAR_CONFORMED_REFRESH = f"{star(_CONFORMED)} FROM fact_matriculaciones"
STAR_REFRESH_FROM_EXPORTS = f"{star(DELIVERED)} FROM fact_matriculaciones"
STORED_DIMENSION_LOOKUP = (
    f"{star()} SELECT row_ord, {_KEYS} FROM {UPDATES} s {_ALL_LOOKUPS}"
)

STAR_DAILY_RERUN = f"""
SELECT table_name, a.row_count AS rows_first, b.row_count AS rows_second
FROM ({ROW_COUNT_AUDIT}) a JOIN ({star(BOTH_DELIVERIES, 'delivery, row_ord')} {ROW_COUNTS}) b USING (table_name)
"""

STAR_REFRESH_RESTART = f"""
SELECT 'stopped' AS phase, * FROM ({star()} {_FACTS_PER_DAY})
UNION ALL SELECT 'restarted', * FROM ({star(BOTH_DELIVERIES, 'delivery DESC, row_ord')} {_FACTS_PER_DAY})
"""

STAR_WIDE_EXPORT = f"""
SELECT categoria, {VEHICLE_COLUMNS}, tipo_combustible, cilindraje, {_SIZE_BAND}, canton, provincia_nombre,
    fecha, {_QUARTER}, avaluo
FROM {REGISTRATIONS} WHERE fecha IS NOT NULL
"""

DIM_VEHICULO_BRAND_ENRICHED = f"""{star()}, brands AS (
    SELECT {sql.cleaned('marca')} AS brand, {sql.raw('segmento')} AS segmento, {sql.raw('familia')} AS familia
    FROM brand_sheet WHERE brand <> '' QUALIFY rec_no = min(rec_no) OVER (PARTITION BY brand)
)
SELECT v.*, brand IS NOT NULL AS is_listed, segmento, familia FROM dim_vehiculo v LEFT JOIN brands ON marca = brand
"""

DIM_UBICACION_CANTON_ENRICHED = f"""{star(_CONFORMED)}, cantons AS (
    SELECT {sql.cleaned('codigo')} AS code, {sql.raw('descripcion')} AS canton_nombre,
        CASE WHEN {sql.lookup_province(sql.stripped('provincia'))} IS NOT NULL
            THEN {sql.stripped('provincia')} END AS listed
    FROM canton_fuel_sheet WHERE code <> '' QUALIFY rec_no = min(rec_no) OVER (PARTITION BY code)
)
SELECT ubicacion_key, canton, coalesce(listed, u.provincia_codigo) AS provincia_codigo,
    coalesce({sql.lookup_province('coalesce(listed, u.provincia_codigo)')}, 'NO IDENTIFICADA') AS provincia_nombre,
    canton_nombre, listed IS NOT NULL AS is_province_listed
FROM dim_ubicacion u LEFT JOIN cantons ON code = {sql.upper('canton')}
"""

DIM_REGISTRO = f"""
SELECT row_number() OVER (ORDER BY min(row_ord)) AS registro_key, record_code,
    min(row_ord) AS first_row_ord, count(*) AS row_count
FROM {REGISTRATIONS} WHERE record_code IS NOT NULL GROUP BY record_code
"""

DIM_PERFIL_WITH_KEYS = f"""{star()}, profiles AS (
    SELECT {_KEY} AS perfil_key, {PROFILE_COLUMNS} FROM staged GROUP BY {PROFILE_COLUMNS}
)
SELECT row_ord, p.* FROM staged s JOIN profiles p ON {same('s', 'p', PROFILE_FIELDS)}
"""


def _row_level_sql(columns: str, source: str = REGISTRATIONS) -> str:
    return f"SELECT row_ord, {columns} FROM {source}"


def _distinct_sql(columns: str) -> str:
    return f"SELECT {columns}, min(row_ord) AS first_row_ord FROM {REGISTRATIONS} GROUP BY ALL"


def _lookup_sql(key: str, columns: str) -> str:
    qualified_columns = ", ".join(f"s.{name}" for name in columns.split(", "))
    return f"{star()} SELECT row_ord, {qualified_columns}, {key} FROM staged s {_LOOKUPS[key]}"


_CLEANED_FIELDS = ("marca", "modelo", "pais", "tipo_combustible")
_TIME_OF_DAY = "coalesce(TRY_CAST(regexp_extract(fecha_proceso, '..:..:..') AS TIME), TIME '00:00:00')"

PROJECT_COLUMNS = _row_level_sql(", ".join(REQUIRED_FIELDS), "registrations")
DERIVE_COLUMNS = _row_level_sql(f"canton, provincia_nombre, cilindraje, {_SIZE_BAND}")
STR_UPPER = _row_level_sql(
    ", ".join(f"{sql.upper(sql.raw(name))} AS {name}" for name in _CLEANED_FIELDS),
    "registrations",
)
STR_STRIP = _row_level_sql(
    ", ".join(
        f"{sql.stripped(name)} AS {name}" for name in (*_CLEANED_FIELDS, "canton")
    ),
    "registrations",
)
STR_PREFIX = _row_level_sql("canton, left(canton, 2) AS provincia_codigo")
MAP_CODE = f"SELECT *, {sql.lookup_province('provincia_codigo')} AS provincia_nombre FROM ({STR_PREFIX})"
FILL_MISSING = _row_level_sql("canton, provincia_nombre")
TO_NUMBER = f"""
SELECT row_ord, t.avaluo, t.cilindraje, r.avaluo AS avaluo_text, r.cilindraje AS cilindraje_text
FROM {REGISTRATIONS} t JOIN registrations r USING (row_ord)
"""
IS_MISSING = _row_level_sql(
    "avaluo IS NULL AS avaluo_missing, cilindraje IS NULL AS cilindraje_missing"
)
BUCKET_DISPLACEMENT = _row_level_sql(f"cilindraje, {_SIZE_BAND}")
TO_DATE = _row_level_sql(
    f"fecha_proceso, {sql.month_first('fecha_proceso')} AS fecha", "registrations"
)
PARSE_DATETIME = _row_level_sql(
    f"fecha_proceso, fecha + {_TIME_OF_DAY} AS processed_at", f"({TO_DATE})"
)
FILTER_NULL_DATES = _row_level_sql("fecha") + " WHERE fecha IS NOT NULL"
DATE_PARTS = _row_level_sql(f"fecha, {_DATE_PARTS}")
QUARTER_LABEL = _row_level_sql(f"fecha, {_QUARTER}")
DAY_NAME = _row_level_sql(f"fecha, {_DAY_NAME}")
IS_WEEKEND = _row_level_sql(f"fecha, {_WEEKEND}")
DISTINCT_ROWS = _distinct_sql(VEHICLE_COLUMNS)
DISTINCT_RAW_CODES = _distinct_sql("canton, canton_raw")
DISTINCT_DATES = _distinct_sql("fecha") + " HAVING fecha IS NOT NULL"
CALENDAR_ATTRIBUTES = f"SELECT fecha, {_CALENDAR} FROM ({DISTINCT_DATES})"
SURROGATE_KEY = f"SELECT row_number() OVER (ORDER BY first_row_ord) AS vehiculo_key, * FROM ({DISTINCT_ROWS})"
REORDER_COLUMNS = DIM_TECNOLOGIA
TABLE_SCAN = star() + " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS table_name, * RENAME ({key} AS member_key) FROM {name}"
    for name, key in zip(_TABLES, _LOOKUPS)
)
LOOKUP_VEHICLE_KEY = _lookup_sql(
    "vehiculo_key", VEHICLE_COLUMNS.replace("pais", "pais_raw")
)
LOOKUP_TECHNOLOGY_KEY = _lookup_sql("tecnologia_key", "tipo_combustible, cilindraje")
LOOKUP_LOCATION_KEY = _lookup_sql("ubicacion_key", "canton_raw")
LOOKUP_DATE_KEY = _lookup_sql("tiempo_key", "fecha")
FILTER_UNRESOLVED_KEYS = f"{star()} SELECT row_ord, {_KEYS} FROM resolved"
