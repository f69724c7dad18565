SELECT table_name, product_id, source_date, count(*) AS n_rows, count(*) - 1 AS surplus_rows,
       count(DISTINCT units) AS n_quantities
FROM $clean_reports
WHERE product_id IS NOT NULL AND source_date IS NOT NULL
GROUP BY table_name, product_id, source_date
HAVING count(*) > 1
