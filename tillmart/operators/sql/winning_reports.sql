SELECT *, (source_date + INTERVAL 1 YEAR)::DATE AS report_date
FROM $clean_reports SEMI JOIN $catalog_universe USING (product_id)
WHERE source_date IS NOT NULL
  AND (scenario != 'Real' OR year(source_date) IN (2023, 2024) AND source_date != '2024-02-29')
QUALIFY row_number() OVER (
    PARTITION BY scenario, product_id, report_date
    ORDER BY loaded_at DESC, units DESC NULLS LAST, price DESC NULLS LAST,
             cluster_id DESC NULLS LAST, is_outlier DESC NULLS LAST) = 1
