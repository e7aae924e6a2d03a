"""DuckDB reference queries that fully recompute each incremental job's expected output for the tests."""

from rodante.plans.sql import star
from rodante.registry import sql
from rodante.registry.fields import RECORD_CONTENT_FIELDS
from rodante.registry.sql import BOTH_DELIVERIES, UPDATES, VEHICLE_COLUMNS

CURRENT_ROWS = f"""(
    SELECT *, min(delivery) OVER (PARTITION BY record_code) AS first_delivery
    FROM {BOTH_DELIVERIES} WHERE record_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_code ORDER BY received_at DESC, delivery DESC, row_ord DESC) = 1
)"""

DIM_VEHICULO_STABLE_KEYS = f"""
SELECT row_number() OVER (ORDER BY min((delivery, row_ord))) AS vehiculo_key, {VEHICLE_COLUMNS},
    min(delivery) AS first_delivery
FROM {BOTH_DELIVERIES} GROUP BY {VEHICLE_COLUMNS}
"""

_CONFORMED = f"""(
    SELECT * REPLACE (pais AS pais_raw, canton AS canton_raw, [delivery, row_ord] AS row_ord) FROM {BOTH_DELIVERIES}
)"""
FACT_INCREMENTAL_APPEND = f"""{star(_CONFORMED)}
SELECT row_ord[1]::INT AS delivery, * REPLACE (row_ord[2] AS row_ord) FROM resolved
"""

REGISTRATION_UPSERT = f"""
SELECT record_code, delivery, row_ord, received_at, categoria, canton, avaluo,
    CASE WHEN first_delivery = 2 THEN 'inserted' WHEN delivery = 2 THEN 'updated' ELSE 'kept' END AS outcome
FROM {CURRENT_ROWS}
"""

SUMMARY_INCREMENTAL_MERGE = f"""
SELECT marca, provincia_nombre, count(*) AS record_count, count(avaluo) AS valued_count, sum(avaluo) AS avaluo_sum
FROM {CURRENT_ROWS} GROUP BY 1, 2
"""

LATE_DATE_RELOAD = f"""
SELECT fecha, count(*) FILTER (delivery = 1) AS rows_before,
    count(*) FILTER (delivery = 1 AND record_code IN (SELECT record_code FROM {UPDATES})) AS rows_deleted,
    count(*) FILTER (delivery = 2) AS rows_inserted,
    count(*) FILTER (delivery = 2 OR (record_code IN (SELECT record_code FROM {UPDATES})) IS NOT TRUE) AS rows_after
FROM {BOTH_DELIVERIES} GROUP BY 1
"""

REGISTRATION_HISTORY = f"""
WITH statements AS (
    SELECT record_code, received_at, {sql.upper('canton')} AS canton, tipo_servicio, tipo_persona
    FROM {BOTH_DELIVERIES} WHERE record_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_code, received_at ORDER BY delivery DESC, row_ord DESC) = 1
), starts AS (
    FROM statements
    QUALIFY [canton, tipo_servicio, tipo_persona] IS DISTINCT FROM
        lag([canton, tipo_servicio, tipo_persona]) OVER (PARTITION BY record_code ORDER BY received_at)
)
SELECT record_code, (row_number() OVER in_time)::INT AS version_no, canton, tipo_servicio, tipo_persona,
    received_at AS valid_from, lead(received_at) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW in_time AS (PARTITION BY record_code ORDER BY received_at)
"""

FLEET_MONTH_END_SNAPSHOT = f"""
WITH coded AS (FROM {BOTH_DELIVERIES} WHERE record_code IS NOT NULL), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(received_at)), max(received_at), INTERVAL 1 MONTH)) AS month
    FROM coded
), states AS (
    SELECT month, record_code, [provincia_nombre, tipo_combustible] AS now, avaluo
    FROM months JOIN coded ON received_at < month + INTERVAL 1 MONTH
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month, record_code ORDER BY received_at DESC, delivery DESC, row_ord DESC)
), moves AS (
    SELECT *, lag(now) OVER (PARTITION BY record_code ORDER BY month) AS earlier FROM states
), sides AS (
    SELECT *, now AS side, true AS is_closing FROM moves
    UNION ALL SELECT *, earlier, false FROM moves WHERE earlier IS NOT NULL
)
SELECT month::DATE AS month_start, side[1] AS provincia_nombre, side[2] AS tipo_combustible,
    count(*) FILTER (NOT is_closing) AS opening_count, count(*) FILTER (earlier IS NULL) AS new_count,
    count(earlier) FILTER (is_closing AND earlier IS DISTINCT FROM now) AS moved_in,
    count(*) FILTER (NOT is_closing AND earlier IS DISTINCT FROM now) AS moved_out,
    count(*) FILTER (is_closing) AS closing_count, sum(avaluo) FILTER (is_closing) AS avaluo_sum
FROM sides GROUP BY 1, 2, 3
"""


def _latest(table: str) -> str:
    return f"""(
        SELECT {sql.record_code()} AS record_code, [{', '.join(map(sql.raw, RECORD_CONTENT_FIELDS))}] AS content
        FROM {table}
        QUALIFY row_number() OVER (PARTITION BY record_code ORDER BY received_at DESC, row_ord DESC) = 1
    )"""


UPDATE_FIELD_DIFF = f"""
WITH o AS MATERIALIZED {_latest('registrations')}, n AS MATERIALIZED {_latest('registration_updates')}
FROM (
    SELECT record_code, unnest({list(RECORD_CONTENT_FIELDS)}) AS field_name,
        unnest(o.content) AS old_value, unnest(n.content) AS new_value
    FROM o JOIN n USING (record_code)
) WHERE old_value IS DISTINCT FROM new_value
"""
