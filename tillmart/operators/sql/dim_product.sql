SELECT product_id, c.member_id AS category_id, s.member_id AS provider_id,
       coalesce(u.product_name, 'Desconocido') AS product_name,
       coalesce(u.brand, 'Desconocido') AS brand, ean13, pack_size,
       coalesce(uom, 'Desconocido') AS uom,
       coalesce(cluster_final, 'Desconocido') AS cluster_final,
       coalesce(profile, 'Desconocido') AS profile
FROM $catalog_universe AS u
LEFT JOIN $product_metrics USING (product_id)
JOIN $surrogate_keys AS c
    ON c.dimension = 'category' AND c.member = coalesce(u.category, 'Desconocido')
JOIN $surrogate_keys AS s
    ON s.dimension = 'supplier' AND s.member = coalesce(u.supplier, 'Desconocido')
