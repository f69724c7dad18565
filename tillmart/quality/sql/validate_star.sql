WITH violations(table_name, check_name, n_violations) AS (
    SELECT table_name, 'primary_key', n_rows - n_keys FROM $publish_star
    UNION ALL SELECT 'dim_producto', 'category_id', count(*)
              FROM $dim_producto ANTI JOIN $dim_categoria USING (category_id)
    UNION ALL SELECT 'dim_producto', 'provider_id', count(*)
              FROM $dim_producto ANTI JOIN $dim_proveedor USING (provider_id)
    UNION ALL SELECT 'fact_ventas', 'category_id', count(*)
              FROM $fact_ventas ANTI JOIN $dim_categoria USING (category_id)
    UNION ALL SELECT 'fact_ventas', 'provider_id', count(*)
              FROM $fact_ventas ANTI JOIN $dim_proveedor USING (provider_id)
    UNION ALL SELECT 'fact_ventas', 'product_id', count(*)
              FROM $fact_ventas ANTI JOIN $dim_producto USING (product_id)
    UNION ALL SELECT 'fact_ventas', 'year_week_key', count(*)
              FROM $fact_ventas ANTI JOIN $dim_calendario USING (year_week_key)
    UNION ALL SELECT 'fact_ventas', 'single_price', count(*) FROM $check_prices WHERE n_prices > 1
    UNION ALL SELECT 'fact_ventas', 'zero_price', count(*)
              FROM $fact_ventas WHERE unit_price IS NULL OR unit_price = 0
    UNION ALL SELECT 'fact_ventas', 'actual_period', count(*)
              FROM $weekly_fact WHERE actual_units != 0 AND year_label NOT IN (2024, 2025)
    UNION ALL SELECT 'fact_ventas', 'forecast_period', count(*)
              FROM $weekly_fact
              WHERE (base_units, optimistic_units, pessimistic_units) != (0, 0, 0)
                AND year_label != 2026
)
SELECT table_name, check_name, n_rows, n_violations, n_violations = 0 AS passed
FROM violations JOIN $publish_star USING (table_name)
