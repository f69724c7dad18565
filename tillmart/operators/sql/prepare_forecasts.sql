SELECT scenario, product_id, report_date AS forecast_date, cluster_id, units::DOUBLE AS units
FROM $winning_reports
WHERE scenario != 'Real'
