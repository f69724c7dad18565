-- Each product's weeks beside its actuals a year earlier. Those are stacked under the weeks that
-- they are compared with, so a filter on the year, the product or the supplier reaches both scans
-- of the fact. One shuffle by product serves the comparison and every later join.
WITH stacked AS (
    SELECT product_id, category_id, provider_id, year_label, week_number, scenario, year_week_key,
           units, sales_value, units_adjusted, sales_value_adjusted, false AS is_prior
    FROM $long_fact
    UNION ALL
    SELECT product_id, NULL, provider_id, CAST(left(year_week_key, 4) AS INT) + 1,
           CAST(right(year_week_key, 2) AS INT), NULL, year_week_key,
           actual_units, actual_value, actual_units_adjusted, actual_value_adjusted, true
    FROM $fact_ventas
    WHERE left(year_week_key, 4) IN ('$last_year', '$this_year')
), paired AS (
    SELECT *, max(CASE WHEN is_prior THEN year_week_key END) OVER same_week AS year_week_key_prior,
           max(CASE WHEN is_prior THEN units END) OVER same_week AS units_prior,
           max(CASE WHEN is_prior THEN sales_value END) OVER same_week AS sales_value_prior,
           max(CASE WHEN is_prior THEN units_adjusted END) OVER same_week AS units_adjusted_prior,
           max(CASE WHEN is_prior THEN sales_value_adjusted END) OVER same_week
               AS sales_value_adjusted_prior
    FROM (SELECT /*+ REPARTITION(product_id) */ * FROM stacked) AS gathered
    WINDOW same_week AS (PARTITION BY product_id, week_number, year_label, provider_id)
), compared AS (
    SELECT product_id, provider_id, year_label, week_number, category_id, scenario, year_week_key,
           units, sales_value, units_adjusted, sales_value_adjusted, year_week_key_prior,
           units_prior, sales_value_prior, units_adjusted_prior, sales_value_adjusted_prior
    FROM paired
    WHERE NOT is_prior
), comparison AS (
    $_changed
)
SELECT comparison.*, product_name, brand, category, supplier
FROM comparison JOIN $product_attributes AS p ON p.product_id = comparison.product_id
