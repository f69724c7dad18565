-- The fact with one row per scenario, from a single scan. The year is read from the fact's own
-- key, so that a filter on it skips the other years' partitions.
WITH dated AS (
    SELECT *, CAST(left(year_week_key, 4) AS INT) AS year_label,
           CAST(right(year_week_key, 2) AS INT) AS week_number
    FROM $fact_ventas
)
SELECT /*+ BROADCAST(scenarios) */
       product_id, category_id, provider_id, year_label, week_number, scenario, year_week_key,
       CASE series WHEN 0 THEN actual_units WHEN 1 THEN base_units
                   WHEN 2 THEN optimistic_units ELSE pessimistic_units END AS units,
       CASE series WHEN 0 THEN actual_value WHEN 1 THEN base_value
                   WHEN 2 THEN optimistic_value ELSE pessimistic_value END AS sales_value,
       CASE series WHEN 0 THEN actual_units_adjusted WHEN 1 THEN base_units_adjusted
                   WHEN 2 THEN optimistic_units_adjusted ELSE pessimistic_units_adjusted
       END AS units_adjusted,
       CASE series WHEN 0 THEN actual_value_adjusted WHEN 1 THEN base_value_adjusted
                   WHEN 2 THEN optimistic_value_adjusted ELSE pessimistic_value_adjusted
       END AS sales_value_adjusted
FROM dated
JOIN (VALUES ($last_year, 'Real', 0), ($this_year, 'Real', 0), ($next_year, 'Forecast base', 1),
             ($next_year, 'Forecast optimista', 2), ($next_year, 'Forecast pesimista', 3))
    AS scenarios(year_label, scenario, series) USING (year_label)
