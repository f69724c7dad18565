SELECT product_id, year_label, scenario, count(*) AS n_weeks,
       sum(units::DECIMAL(18, 4))::DOUBLE AS units,
       sum(sales_value)::DECIMAL(28, 4) AS sales_value,
       sum(units::DECIMAL(28, 4) * (420 // n_days))::DOUBLE / 60 AS units_adjusted,
       sum(sales_value_adjusted)::DECIMAL(28, 4) AS sales_value_adjusted
FROM $long_fact JOIN $dim_calendario USING (year_week_key, year_label)
GROUP BY product_id, year_label, scenario
