WITH delivered AS (
    SELECT 'daily_history' AS table_name, product_id, sale_date, cluster_id, sales_quantity,
           precio_medio
    FROM $daily_history
    UNION ALL BY NAME SELECT * EXCLUDE (scenario, loaded_at) FROM $raw_forecasts
    UNION ALL BY NAME SELECT 'product_catalog' AS table_name, product_id FROM $product_catalog
), cells AS (
    SELECT table_name,
           unnest(['product_id', 'sale_date', 'forecast_date', 'cluster_id', 'sales_quantity',
                   'precio_medio', 'y_pred_estacional']) AS column_name,
           unnest([d.product_id IS NULL, sale_date IS NULL, forecast_date IS NULL,
                   cluster_id IS NULL, sales_quantity IS NULL, precio_medio IS NULL,
                   y_pred_estacional IS NULL]) AS is_null,
           unnest([ids.product_id IS NOT NULL, sale_date IS NOT NULL, forecast_date IS NOT NULL,
                   trim(cluster_id, $white_space) NOT IN ($missing_markers),
                   isfinite(sales_quantity), isfinite(precio_medio),
                   isfinite(y_pred_estacional)]) AS is_usable
    FROM delivered AS d LEFT JOIN $normalize_product_ids AS ids ON raw_id = d.product_id
), required AS (
    SELECT table_name, unnest(columns) AS column_name
    FROM (SELECT 'daily_history' AS table_name,
                 ['product_id', 'sale_date', 'cluster_id', 'sales_quantity', 'precio_medio']
                     AS columns
          UNION ALL
          SELECT unnest(['forecast_base', 'forecast_optimistic', 'forecast_pessimistic']),
                 ['product_id', 'forecast_date', 'cluster_id', 'y_pred_estacional']
          UNION ALL SELECT 'product_catalog', ['product_id'])
)
SELECT table_name, column_name, count(is_null) AS n_rows, count(*) FILTER (is_null) AS n_null,
       n_rows - count(*) FILTER (is_usable) AS n_missing
FROM required LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
