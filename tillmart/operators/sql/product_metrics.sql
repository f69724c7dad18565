SELECT product_id, coalesce(COLUMNS('product_name|brand|supplier|category'), 'Desconocido'),
       coalesce(catalog_cluster, sales_cluster, 'Sin cluster') AS cluster_final,
       coalesce(avg_price_ty, catalog_price) AS price_final,
       units_ly, a.units_ty, value_ly,
       round(a.units_ty::DECIMAL(20, 4) * price_final, 4)::DECIMAL(28, 4) AS value_ty,
       a.units_growth_ty, value_growth_ty, active_weeks, cv, peak_share, profile,
       base_units_ny, optimistic_units_ny, pessimistic_units_ny, forecast_growth,
       units_ly > 0 AS has_sales_ly, a.units_ty > 0 AS has_sales_ty,
       (base_units_ny > 0) IS TRUE AS has_forecast_ny
FROM $annual_metrics AS a
JOIN $catalog_universe USING (product_id)
JOIN $behaviour_profile USING (product_id)
JOIN $forecast_uplift USING (product_id)
