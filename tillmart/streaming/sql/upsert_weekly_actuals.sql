SELECT product_id, year_week_key, actual_units, unit_price, actual_value,
       max(CASE WHEN loaded_at < '2024-12-01' THEN 1
                WHEN loaded_at < '2025-01-01' THEN 2 ELSE 3 END)
           AS last_load
FROM $winning_reports
JOIN $business_weeks USING (report_date)
JOIN $weekly_fact USING (product_id, year_week_key)
WHERE scenario = 'Real'
GROUP BY ALL
