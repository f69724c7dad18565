SELECT product_id, report_date AS sale_date, cluster_id, units::DOUBLE AS units, price, is_outlier
FROM $winning_reports
WHERE scenario = 'Real'
