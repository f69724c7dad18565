SELECT *,
       (SELECT count(*) FROM $catalog_universe) AS n_catalog_products,
       (SELECT count(*) FROM $excluded_products) AS n_excluded_products
FROM (SELECT 'ventas_2024_2025_preparadas' AS dataset, count(*) AS n_rows,
             count(DISTINCT product_id) AS n_products,
             min(sale_date) AS first_date, max(sale_date) AS last_date
      FROM $prepare_history
      UNION ALL
      SELECT 'forecast_2026_preparado', count(*), count(DISTINCT product_id),
             min(forecast_date), max(forecast_date)
      FROM $combine_scenarios)
