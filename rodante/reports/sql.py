"""DuckDB reference queries that produce the expected report results for the tests."""

from rodante.registry.sql import REGISTRATIONS, VEHICLE_COLUMNS, size_band

_DATED_REGISTRATIONS = f"(SELECT *, date_trunc('quarter', fecha)::DATE AS quarter_start FROM {REGISTRATIONS} WHERE fecha NOTNULL)"

REGISTRATION_CUBE = f"""
SELECT grouping(marca, provincia_nombre, tipo_combustible, quarter_start)::INT AS grouping_mask,
    marca, provincia_nombre, tipo_combustible, quarter_start,
    count(*) AS row_count, sum(avaluo) AS avaluo_sum, avg(avaluo) AS avaluo_mean
FROM {_DATED_REGISTRATIONS} GROUP BY CUBE (marca, provincia_nombre, tipo_combustible, quarter_start) HAVING row_count > 0
"""

GEOGRAPHY_ROLLUP = f"""
WITH levels AS (
    SELECT CASE grouping(provincia_nombre, canton) WHEN 0 THEN 'canton' WHEN 1 THEN 'province' ELSE 'total' END
            AS geo_level,
        provincia_nombre, canton, count(*) AS row_count, count(DISTINCT [{VEHICLE_COLUMNS}]) AS vehicle_count,
        sum(avaluo) AS avaluo_sum
    FROM {_DATED_REGISTRATIONS} GROUP BY ROLLUP (provincia_nombre, canton) HAVING row_count > 0
)
SELECT *, row_count / CASE geo_level WHEN 'canton' THEN max(row_count) OVER (PARTITION BY provincia_nombre)
    ELSE max(row_count) OVER () END AS parent_share
FROM levels
"""

FUEL_BAND_PIVOT = f"""
SELECT tipo_combustible, quarter_start, count(*) FILTER (cilindraje IS NULL) AS no_especificado,
    count(*) FILTER (cilindraje <= 1000) AS pequeno,
    count(*) FILTER (cilindraje > 1000 AND cilindraje <= 2000) AS mediano,
    count(*) FILTER (cilindraje > 2000 AND cilindraje <= 3000) AS grande,
    count(*) FILTER (cilindraje > 3000) AS extra_grande, count(*) AS row_count
FROM {_DATED_REGISTRATIONS} GROUP BY 1, 2
"""

DAILY_REGISTRATION_TREND = f"""
WITH observed AS (SELECT fecha_day_first AS fecha, count(*) AS n FROM {REGISTRATIONS} GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha FROM observed)
SELECT fecha, isodow(fecha) >= 6 AS es_fin_semana, coalesce(n, 0) AS row_count,
    avg(row_count) OVER (ORDER BY fecha ROWS 6 PRECEDING) AS mean_7_days,
    (sum(row_count) OVER (ORDER BY fecha))::BIGINT AS running_count
FROM calendar LEFT JOIN observed USING (fecha)
"""

UNUSUAL_INTAKE_DAYS = f"""
WITH observed AS (SELECT received_at::DATE AS fecha, count(*) AS n FROM {REGISTRATIONS} GROUP BY 1),
calendar AS (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha FROM observed)
SELECT fecha, coalesce(n, 0) AS row_count,
    median(row_count::DOUBLE) OVER (PARTITION BY isodow(fecha) ORDER BY fecha ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
        AS usual_count,
    CASE WHEN row_count > 2 * usual_count THEN 'rush' WHEN row_count = 0 AND usual_count > 0 THEN 'closed'
        WHEN row_count * 2 < usual_count THEN 'slow' END AS kind
FROM calendar LEFT JOIN observed USING (fecha) QUALIFY kind IS NOT NULL
"""

TOP_MODELS_BY_PROVINCE = f"""
SELECT provincia_nombre, (row_number() OVER (province ORDER BY count(*) DESC, marca, modelo))::INT AS rank_no,
    marca, modelo, count(*) AS row_count, count(*) / sum(count(*)) OVER province AS province_share
FROM {_DATED_REGISTRATIONS} WHERE marca <> '' AND modelo <> '' GROUP BY provincia_nombre, marca, modelo
WINDOW province AS (PARTITION BY provincia_nombre) QUALIFY rank_no <= 10
"""

BRAND_MONTHLY_SHARE = f"""
WITH counted AS (
    SELECT marca, date_trunc('month', fecha_day_first)::DATE AS month_start, count(*) AS row_count
    FROM {REGISTRATIONS} WHERE fecha_day_first IS NOT NULL AND marca <> '' GROUP BY 1, 2
)
SELECT c.*, c.row_count / sum(c.row_count) OVER (PARTITION BY c.month_start) AS market_share,
    (rank() OVER (PARTITION BY c.month_start ORDER BY c.row_count DESC))::INT AS rank_no,
    coalesce(p.row_count, 0) AS previous_count,
    (sum(c.row_count) OVER (PARTITION BY c.marca, year(c.month_start) ORDER BY c.month_start))::BIGINT
        AS year_to_date
FROM counted c LEFT JOIN counted p ON p.marca = c.marca AND p.month_start + INTERVAL 1 MONTH = c.month_start
"""

CANTON_BRAND_CONCENTRATION = f"""
WITH shares AS (
    SELECT canton, clase_cleaned, marca, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY canton, clase_cleaned) AS brand_share
    FROM {_DATED_REGISTRATIONS} WHERE marca <> '' GROUP BY 1, 2, 3
)
SELECT canton, clase_cleaned AS clase, sum(n)::BIGINT AS row_count, count(*) AS brand_count,
    sum(brand_share * brand_share) AS concentration, first(marca ORDER BY n DESC, marca) AS top_marca,
    max(brand_share) AS top_share
FROM shares GROUP BY 1, 2
"""

MODEL_VOLUME_RANKING = f"""
WITH ranked AS (
    SELECT marca, modelo, count(*) AS row_count, row_number() OVER ranking AS rank_no,
        sum(count(*)) OVER ranking AS so_far, sum(count(*)) OVER () AS total
    FROM {_DATED_REGISTRATIONS} WHERE marca <> '' AND modelo <> '' GROUP BY 1, 2
    WINDOW ranking AS (ORDER BY count(*) DESC, marca, modelo)
)
SELECT marca, modelo, row_count, rank_no, so_far / total AS cumulative_share,
    CASE WHEN (so_far - row_count) * 5 < total * 4 THEN 'A' WHEN (so_far - row_count) * 20 < total * 19 THEN 'B'
        ELSE 'C' END AS volume_class
FROM ranked
"""

MODEL_LAUNCH_COHORTS = f"""
WITH placed AS (
    SELECT [marca, modelo] AS model, received_at,
        date_trunc('month', min(received_at) OVER (PARTITION BY marca, modelo))::DATE AS cohort_month
    FROM {REGISTRATIONS} WHERE marca <> '' AND modelo <> ''
)
SELECT cohort_month, date_diff('month', cohort_month, received_at::DATE)::INT AS months_since, cohort_models,
    count(DISTINCT model) AS active_models, count(*) AS row_count
FROM placed JOIN (SELECT cohort_month, count(DISTINCT model) AS cohort_models FROM placed GROUP BY 1)
USING (cohort_month) GROUP BY 1, 2, 3
"""

APPRAISAL_PERCENTILES = f"""
SELECT clase_cleaned AS clase, {size_band('cilindraje')} AS categoria_cilindraje, count(*) AS row_count,
    quantile_cont(avaluo, 0.25) AS p25, quantile_cont(avaluo, 0.5) AS p50,
    quantile_cont(avaluo, 0.75) AS p75, quantile_cont(avaluo, 0.95) AS p95
FROM {REGISTRATIONS} WHERE avaluo > 0 GROUP BY 1, 2
"""

PURCHASE_TO_REGISTRATION_LAG = f"""
SELECT provincia_nombre, tipo_transaccion, tipo_persona, count(*) AS row_count,
    count(*) FILTER (waited < 0) AS negative_count, count(*) FILTER (waited > 30) AS over_30_count,
    avg(waited) FILTER (waited >= 0) AS mean_days, median(waited::DOUBLE) FILTER (waited >= 0) AS median_days
FROM (SELECT *, fecha_day_first - compra_day_first AS waited FROM {REGISTRATIONS})
WHERE waited IS NOT NULL GROUP BY 1, 2, 3
"""

PROVINCE_TRANSFER_FLOWS = f"""
WITH moves AS (
    SELECT record_code, lag(provincia_nombre) OVER in_time AS from_province, provincia_nombre AS to_province,
        (epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_time) / 86400e6 AS days_between
    FROM {REGISTRATIONS} WHERE record_code IS NOT NULL AND provincia_nombre <> 'NO IDENTIFICADA'
    WINDOW in_time AS (PARTITION BY record_code ORDER BY received_at, row_ord)
)
SELECT from_province, to_province, count(*) AS transfer_count, count(DISTINCT record_code) AS record_count,
    avg(days_between) AS mean_days
FROM moves WHERE from_province <> to_province GROUP BY 1, 2
"""
