"""DuckDB reference queries that give the expected results of the audits and repairs in tests."""

from rodante.ingest.code_lists import CODE_LISTS
from rodante.ingest.sql import LISTED_CODES
from rodante.plans.sql import DIM_VEHICULO, star
from rodante.registry import sql
from rodante.registry.fields import FIELDS, RECORD_CONTENT_FIELDS, VEHICLE_FIELDS
from rodante.registry.sql import (
    BOTH_DELIVERIES,
    REGISTRATIONS,
    VEHICLE_COLUMNS,
    cells,
    cleaned,
    raw,
    same,
)

FACT_REJECTS = f"""{star()}
SELECT * FROM (
    SELECT row_ord,
        NOT EXISTS (FROM dim_vehiculo v WHERE s.pais_raw IS NOT DISTINCT FROM v.pais
            AND {same('s', 'v', [name for name in VEHICLE_FIELDS if name != 'pais'])}) AS no_vehicle,
        NOT EXISTS (FROM dim_ubicacion u WHERE s.canton_raw IS NOT DISTINCT FROM u.canton) AS no_location,
        fecha IS NULL AS no_date, r.pais, r.canton, r.fecha_proceso
    FROM staged s JOIN registrations r USING (row_ord)
) WHERE no_vehicle OR no_location OR no_date
"""

ROW_COUNT_RECONCILIATION = f"""{star()}
SELECT provincia_nombre, count(*) AS source_rows, count(*) FILTER (no_vehicle) AS lost_vehicle,
    count(*) FILTER (no_location AND NOT no_vehicle) AS lost_location,
    count(*) FILTER (no_date AND NOT no_location AND NOT no_vehicle) AS lost_date,
    coalesce(sum(facts - 1), 0)::BIGINT AS gained_rows, coalesce(sum(facts), 0)::BIGINT AS fact_rows
FROM staged LEFT JOIN ({FACT_REJECTS}) USING (row_ord)
LEFT JOIN (SELECT row_ord, count(*) AS facts FROM resolved GROUP BY 1) USING (row_ord)
GROUP BY 1
"""

LOOKUP_FANOUT_AUDIT = f"""
SELECT canton, count(DISTINCT canton_raw) AS spellings, count(*) FILTER (canton = canton_raw) AS exact_rows,
    count(*) FILTER (canton <> canton_raw) AS padded_rows, exact_rows * (spellings - 1) AS surplus_rows
FROM {REGISTRATIONS} GROUP BY 1 HAVING padded_rows > 0
"""

STAR_INTEGRITY_CHECK = star() + " UNION ALL ".join(
    f"""SELECT 'DIM_{name.upper()}' AS table_name, count(*) AS member_count,
        coalesce(max({name}_key), 0) AS max_key,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({name}_key) FROM dim_{name}))
            AS repeated_members,
        (SELECT count(*) FROM dim_{name} ANTI JOIN resolved USING ({name}_key)) AS unused_members,
        (SELECT count(*) FROM resolved ANTI JOIN dim_{name} USING ({name}_key)) AS orphan_facts
    FROM dim_{name}""" for name in ("vehiculo", "tecnologia", "ubicacion", "tiempo")
)

KEY_DRIFT_AUDIT = f"""
SELECT n.vehiculo_key AS new_key, o.vehiculo_key AS old_key,
    CASE WHEN old_key IS NULL THEN 'added' WHEN old_key = new_key THEN 'same' ELSE 'moved' END AS drift,
    count(r.row_ord) AS old_rows
FROM ({star(BOTH_DELIVERIES, 'delivery DESC, row_ord')} FROM dim_vehiculo) n
LEFT JOIN ({DIM_VEHICULO}) o ON {same('n', 'o', VEHICLE_FIELDS)}
LEFT JOIN {REGISTRATIONS} r ON {same('n', 'r', VEHICLE_FIELDS)}
GROUP BY 1, 2
"""

COLUMN_PROFILE = f"""
WITH counted AS (
    SELECT field_name, {raw('stored')} AS v, count(*) AS n FROM {cells('registrations', FIELDS)} GROUP BY ALL
)
SELECT field_name, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_count, count(v) AS distinct_count,
    min(length(v))::INT AS min_length, max(length(v))::INT AS max_length,
    first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT unnest({list(FIELDS)}) AS field_name) LEFT JOIN counted USING (field_name) GROUP BY 1
"""

CSV_NULL_TOKEN_AUDIT = f"""
SELECT field_name, stored AS stored_text, {raw('stored')} IS NULL AS read_as_null, count(*) AS row_count
FROM {cells('registrations', FIELDS)}
WHERE upper({sql.strip('stored')}) IN (SELECT upper(unnest([{sql.NULL_TOKENS_SQL}]))) GROUP BY ALL
"""

CLEANING_MERGE_AUDIT = f"""
WITH counted AS (
    SELECT field_name, stored, {cleaned('stored')} AS cleaned_value, count(*) AS n
    FROM {cells('registrations', ['marca', 'modelo', 'pais', 'tipo_combustible'])} GROUP BY ALL
)
SELECT field_name, cleaned_value, count(*) AS spellings, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (stored <> cleaned_value), 0)::BIGINT AS changed_rows,
    first(stored ORDER BY n DESC, stored) AS top_spelling
FROM counted WHERE cleaned_value IS NOT NULL GROUP BY 1, 2 HAVING spellings > 1
"""

NUMBER_COERCION_AUDIT = f"""
SELECT field_name, regexp_replace(stored, '[0-9]+', '9', 'g') AS text_shape, count(*) AS row_count,
    count(DISTINCT stored) AS distinct_values, arg_min(stored, row_ord) AS example
FROM {cells('registrations', ['avaluo', 'cilindraje'])}
WHERE {raw('stored')} IS NOT NULL AND {sql.number('stored')} IS NULL GROUP BY 1, 2
"""

DATE_AMBIGUITY_AUDIT = f"""
WITH both_ways AS (
    SELECT *, {sql.month_first('stored')} AS m, {sql.day_first('stored')} AS d
    FROM {cells('registrations', ['fecha_proceso', 'fecha_compra'])}
)
SELECT field_name,
    CASE WHEN {raw('stored')} IS NULL THEN 'missing' WHEN m IS NULL THEN 'unreadable'
        WHEN d IS NULL THEN 'month_first_only' WHEN m = d THEN 'same' ELSE 'different' END AS outcome,
    count(*) AS row_count, count(*) FILTER (quarter(m) <> quarter(d)) AS other_quarter_rows
FROM both_ways GROUP BY 1, 2
"""

_DRIFT_FIELDS = ["marca", "modelo", "pais", "clase", "tipo_combustible", "canton"]
DELIVERY_DRIFT = f"""
WITH counted AS (
    SELECT field_name, {cleaned('stored')} AS v, count(*) FILTER (NOT is_new) AS a, count(*) FILTER (is_new) AS b
    FROM (SELECT *, false AS is_new FROM {cells('registrations', _DRIFT_FIELDS)}
        UNION ALL SELECT *, true FROM {cells('registration_updates', _DRIFT_FIELDS)})
    GROUP BY 1, 2
)
SELECT field_name,
    sum(abs(a / (SELECT nullif(count(*), 0) FROM registrations)
        - b / (SELECT nullif(count(*), 0) FROM registration_updates))) / 2 AS distance,
    count(*) FILTER (a = 0) AS new_values, coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS new_value_rows,
    count(*) FILTER (b = 0) AS absent_values
FROM (SELECT unnest({_DRIFT_FIELDS}) AS field_name) LEFT JOIN counted USING (field_name) GROUP BY 1
"""

FIELD_RULE_VALIDATION = f"""
WITH rules AS (
    SELECT {cleaned('campo')} AS rule_for, {cleaned('formato')} AS kind,
        {sql.number('longitud_min')} AS shortest, {sql.number('longitud_max')} AS longest
    FROM field_sheet QUALIFY rec_no = min(rec_no) OVER (PARTITION BY rule_for)
), checked AS (
    SELECT row_ord, field_name, unnest([
        CASE WHEN length(stored) < shortest THEN 'too_short' END,
        CASE WHEN length(stored) > longest THEN 'too_long' END,
        CASE WHEN kind = 'NUMERO' AND {sql.number('stored')} IS NULL THEN 'not_number' END,
        CASE WHEN kind = 'FECHA' AND {sql.day_first('stored')} IS NULL THEN 'not_date' END]) AS violation,
        stored AS raw_value
    FROM {cells('registrations', FIELDS)} JOIN rules ON rule_for = upper(field_name)
    WHERE {raw('stored')} IS NOT NULL
)
FROM checked WHERE violation IS NOT NULL
"""

CODE_LIST_VALIDATION = f"""
SELECT field_name, code, count(*) AS row_count, min(row_ord) AS first_row_ord
FROM (SELECT *, {cleaned('stored')} AS code FROM {cells('registrations', [codes.field for codes in CODE_LISTS])})
ANTI JOIN {LISTED_CODES} USING (field_name, code) WHERE code <> '' GROUP BY 1, 2
"""

PROVINCE_RULE_AUDIT = f"""
WITH entries AS (
    SELECT {cleaned('codigo')} AS code, {raw('descripcion')} AS canton_name,
        {sql.stripped('provincia')} AS listed_code
    FROM canton_fuel_sheet QUALIFY rec_no = min(rec_no) OVER (PARTITION BY code)
)
SELECT canton, canton_name, left(canton, 2) AS rule_code, listed_code,
    CASE WHEN code IS NULL THEN 'unlisted' WHEN coalesce(listed_code, '') = '' THEN 'no_province'
        WHEN listed_code = rule_code THEN 'agrees' ELSE 'differs' END AS verdict, row_count
FROM (SELECT {cleaned('canton')} AS canton, count(*) AS row_count FROM registrations GROUP BY 1)
LEFT JOIN entries ON code = canton WHERE canton <> ''
"""

DUPLICATE_RECORD_AUDIT = f"""
SELECT {sql.record_code()} AS record_code, count(*) AS row_count,
    count(DISTINCT [{', '.join(map(raw, RECORD_CONTENT_FIELDS))}]) AS version_count, version_count > 1 AS is_conflict,
    min(row_ord) AS first_row_ord, max(row_ord) AS last_row_ord
FROM registrations WHERE record_code IS NOT NULL GROUP BY 1 HAVING row_count > 1
"""

CATEGORY_CONFLICT_AUDIT = f"""
SELECT categoria, (sum(count(*)) OVER category)::BIGINT AS row_count, count(*) OVER category AS vehicle_count,
    {VEHICLE_COLUMNS}, count(*) AS prevailing_rows
FROM {REGISTRATIONS} WHERE categoria IS NOT NULL GROUP BY categoria, {VEHICLE_COLUMNS}
WINDOW category AS (PARTITION BY categoria)
QUALIFY vehicle_count > 1 AND row_number() OVER (category ORDER BY count(*) DESC, min(row_ord)) = 1
"""

APPRAISAL_OUTLIERS = f"""
SELECT row_ord, categoria, avaluo, median(avaluo) OVER category AS median_avaluo,
    CASE WHEN avaluo > 3 * median_avaluo THEN 'high' WHEN avaluo * 3 < median_avaluo THEN 'low' END AS direction
FROM {REGISTRATIONS} WHERE categoria IS NOT NULL AND avaluo > 0
WINDOW category AS (PARTITION BY categoria)
QUALIFY count(*) OVER category >= 5 AND direction IS NOT NULL
"""

AMBIGUOUS_DATE_REPAIR = f"""
SELECT row_ord, fecha AS month_first, fecha_day_first AS day_first,
    CASE WHEN abs(month_first - received_at::DATE) < abs(day_first - received_at::DATE)
        THEN month_first ELSE day_first END AS repaired,
    (repaired - month_first)::INT AS shift_days
FROM {REGISTRATIONS} WHERE fecha <> fecha_day_first
"""

CANTON_ZERO_REPAIR = f"""
SELECT row_ord, canton, '0' || canton AS repaired_canton, provincia_nombre AS loaded_province,
    {sql.province('repaired_canton')} AS repaired_province
FROM {REGISTRATIONS}
WHERE regexp_full_match(canton, '[0-9]{{4}}') AND repaired_canton IN (SELECT {cleaned('codigo')} FROM canton_fuel_sheet)
"""

APPRAISAL_AS_OF_FILL = f"""
WITH r AS {REGISTRATIONS}
SELECT gap.row_ord, gap.categoria, donor.row_ord AS donor_row_ord, donor.avaluo AS filled_avaluo
FROM (FROM r WHERE avaluo IS NULL) gap ASOF LEFT JOIN (
    FROM r WHERE avaluo > 0 QUALIFY row_ord = max(row_ord) OVER (PARTITION BY categoria, received_at)
) donor ON donor.categoria = gap.categoria AND gap.received_at >= donor.received_at
"""
