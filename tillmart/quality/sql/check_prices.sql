SELECT product_id, count(year_week_key) AS n_fact_rows, count(DISTINCT f.unit_price) AS n_prices,
       min(f.unit_price) AS unit_price,
       CASE WHEN count(avg_price_ty) > 0 THEN 'history'
            WHEN count(catalog_price) > 0 THEN 'catalog'
            ELSE 'none' END AS price_source,
       count(*) FILTER (f.unit_price <= 0) > 0 AS needs_review
FROM $catalog_universe
LEFT JOIN $annual_metrics USING (product_id)
LEFT JOIN $weekly_fact AS f USING (product_id)
GROUP BY product_id
