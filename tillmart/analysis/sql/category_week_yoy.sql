-- Units are summed as whole grid steps, so that the totals do not depend on the order of rows.
WITH weeks AS (
    SELECT category_id AS id, year_label, week_number, scenario, year_week_key,
           sum(floor(units * 1e4 + 0.5)) / 1e4 AS units,
           CAST(sum(sales_value) AS DECIMAL(28, 4)) AS sales_value,
           sum(floor(units_adjusted * 6e5 + 0.5)) / 6e5 AS units_adjusted,
           CAST(sum(sales_value_adjusted) AS DECIMAL(28, 4)) AS sales_value_adjusted
    FROM $long_fact
    GROUP BY category_id, year_label, week_number, scenario, year_week_key
), compared AS (
    SELECT *, max(year_week_key) OVER earlier AS year_week_key_prior,
           max(units) OVER earlier AS units_prior,
           max(sales_value) OVER earlier AS sales_value_prior,
           max(units_adjusted) OVER earlier AS units_adjusted_prior,
           max(sales_value_adjusted) OVER earlier AS sales_value_adjusted_prior
    FROM weeks
    WINDOW earlier AS (PARTITION BY id, week_number ORDER BY year_label
                       RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
), comparison AS (
    $_changed
)
SELECT category_id, category, category_family, category_format, year_label, week_number, scenario,
       year_week_key, week_label, week_start, week_end, is_partial_week, is_campaign_week,
       campaign_name, campaign_group, year_week_key_prior, week_label_prior, period_label,
       units, units_prior, units_change, units_growth,
       sales_value, sales_value_prior, sales_value_change, sales_value_growth,
       units_adjusted, units_adjusted_prior, units_adjusted_change, units_adjusted_growth,
       sales_value_adjusted, sales_value_adjusted_prior,
       sales_value_adjusted_change, sales_value_adjusted_growth
FROM comparison JOIN $dim_categoria ON category_id = id
