-- All rows of the four daily sources, cleaned but neither filtered nor re-dated.
WITH delivered AS (
    SELECT 'Real' AS scenario, 'daily_history' AS table_name, product_id AS raw_id,
           sale_date AS source_date, trim(cluster_id, $white_space) AS cluster,
           sales_quantity AS quantity, precio_medio, is_outlier, loaded_at
    FROM $daily_history
    UNION ALL
    SELECT scenario, table_name, product_id, forecast_date, trim(cluster_id, $white_space),
           y_pred_estacional, NULL, NULL, loaded_at
    FROM $raw_forecasts
)
SELECT scenario, table_name, product_id, source_date,
       if(cluster IN ($missing_markers), NULL, cluster) AS cluster_id,
       if(isfinite(quantity), quantity::TEXT, NULL)::DECIMAL(18, 4) AS units,
       if(isfinite(precio_medio), precio_medio::TEXT, NULL)::DECIMAL(18, 4) AS price,
       is_outlier, loaded_at
FROM delivered LEFT JOIN $normalize_product_ids USING (raw_id)
