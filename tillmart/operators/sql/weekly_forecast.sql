SELECT product_id, w.* EXCLUDE (report_date, observed_number), count(*) AS n_days_reported,
       coalesce(sum(COLUMNS('_units')::DECIMAL(18, 4)), 0)::DOUBLE
FROM $combine_scenarios JOIN $business_weeks AS w ON report_date = forecast_date
GROUP BY ALL
