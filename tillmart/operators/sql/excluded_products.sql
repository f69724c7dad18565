SELECT product_id,
       bool_or(table_name = 'daily_history') AS in_history,
       bool_or(table_name = 'forecast_base') AS in_base,
       bool_or(table_name = 'forecast_optimistic') AS in_optimistic,
       bool_or(table_name = 'forecast_pessimistic') AS in_pessimistic
FROM $clean_reports ANTI JOIN $catalog_universe USING (product_id)
WHERE product_id IS NOT NULL AND (scenario != 'Real' OR year(source_date) IN (2023, 2024))
GROUP BY product_id
