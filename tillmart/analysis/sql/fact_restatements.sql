-- Both versions are built side by side, each from its own winning reports.
WITH versions AS (
    SELECT *, (source_date + INTERVAL 1 YEAR)::DATE AS report_date,
           unnest(if(loaded_at < '2025-01-01', ['before', 'after'], ['after'])) AS version
    FROM $clean_reports SEMI JOIN $catalog_universe USING (product_id)
    WHERE source_date IS NOT NULL
      AND (scenario != 'Real' OR year(source_date) IN (2023, 2024) AND source_date != '2024-02-29')
), winners AS (
    FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY version, scenario, product_id, report_date
        ORDER BY loaded_at DESC, units DESC NULLS LAST, price DESC NULLS LAST) = 1
), days AS (
    FROM winners JOIN $business_weeks USING (report_date)
    QUALIFY scenario = 'Real'
         OR bool_or(scenario = 'Forecast base') OVER (PARTITION BY version, product_id, report_date)
), prices AS (
    SELECT version, product_id, (sum(price) * 10000)::HUGEINT AS steps, count(price) AS n,
           (sign(steps) * ((2 * abs(steps) + n) // (2 * n)))::BIGINT * 0.0001 AS mean_price
    FROM days
    WHERE year_label = 2025
    GROUP BY version, product_id
), weeks AS (
    SELECT DISTINCT version, product_id, year_week_key, unnest(CASE
               WHEN year_label IN (2024, 2025) THEN ['Real']
               WHEN year_label = 2026
                   THEN ['Forecast base', 'Forecast optimista', 'Forecast pesimista']
           END) AS scenario
    FROM days
), totals AS (
    SELECT version, product_id, year_week_key, scenario, sum(units) AS total FROM days GROUP BY ALL
), figures AS (
    SELECT version, product_id, year_week_key, scenario, coalesce(total, 0) AS units,
           coalesce(mean_price, catalog_price, 0)::DECIMAL(18, 4) AS unit_price,
           round(units * unit_price, 4)::DECIMAL(18, 4) AS sales_value
    FROM weeks
    LEFT JOIN totals USING (version, product_id, year_week_key, scenario)
    LEFT JOIN prices USING (version, product_id)
    JOIN $catalog_universe USING (product_id)
)
SELECT product_id, year_week_key, scenario,
       CASE WHEN b.version IS NULL THEN 'added' WHEN a.version IS NULL THEN 'removed'
            WHEN b.units != a.units THEN 'revised' ELSE 'repriced' END AS change_type,
       b.units::DOUBLE AS units_before, a.units::DOUBLE AS units_after,
       b.unit_price AS unit_price_before, a.unit_price AS unit_price_after,
       b.sales_value AS sales_value_before, a.sales_value AS sales_value_after,
       (coalesce(a.sales_value, 0) - coalesce(b.sales_value, 0))::DECIMAL(28, 4) AS value_change,
       coalesce(round(b.units * a.unit_price, 4) - b.sales_value, 0)::DECIMAL(28, 4)
           AS price_effect,
       (value_change - price_effect)::DECIMAL(28, 4) AS units_effect
FROM (FROM figures WHERE version = 'before') AS b
FULL JOIN (FROM figures WHERE version = 'after') AS a USING (product_id, year_week_key, scenario)
WHERE b.units IS DISTINCT FROM a.units OR b.unit_price IS DISTINCT FROM a.unit_price
