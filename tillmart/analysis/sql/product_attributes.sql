SELECT product_id, category_id, provider_id, product_name, brand, cluster_final, profile,
       unit_price, category, category_family, category_format,
       supplier, country, region_name, supplier_type, lead_time_days_sim, min_order_sim
FROM $dim_producto
LEFT JOIN $dim_categoria USING (category_id)
LEFT JOIN $dim_proveedor USING (provider_id)
