SELECT product_id, year_week_key, week_start, count(*) AS n_days_reported,
       coalesce(sum(units::DECIMAL(18, 4)), 0)::DOUBLE AS actual_units,
       actual_units * 7 / n_days AS actual_units_adjusted
FROM $prepare_history JOIN $business_weeks ON report_date = sale_date
GROUP BY product_id, year_week_key, week_start, n_days
