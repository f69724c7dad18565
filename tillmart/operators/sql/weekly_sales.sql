SELECT product_id, w.* EXCLUDE (report_date, observed_number), count(*) AS n_days_reported,
       coalesce(sum(units::DECIMAL(18, 4)), 0)::DOUBLE AS units
FROM $prepare_history JOIN $business_weeks AS w ON report_date = sale_date
GROUP BY ALL
