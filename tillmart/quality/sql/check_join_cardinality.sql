WITH keyed(table_name, key) AS (
    SELECT 'product_catalog', ids.product_id
    FROM $product_catalog AS c JOIN $normalize_product_ids AS ids ON raw_id = c.product_id
    UNION ALL SELECT table_name, source_date || product_id FROM $clean_reports
    UNION ALL SELECT 'supplier_directory', match_key
              FROM $supplier_directory JOIN $match_keys ON name = provider_name_norm
    UNION ALL SELECT 'category_attributes', categoria FROM $category_attributes
    UNION ALL SELECT 'product_images', product_id FROM $product_images
), counts AS (
    SELECT table_name, count(*) AS n FROM keyed WHERE key IS NOT NULL GROUP BY table_name, key
)
SELECT table_name, count(n) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
       coalesce(sum(n) - count(n), 0)::BIGINT AS surplus_rows,
       coalesce(max(n), 0) AS max_rows_per_key, surplus_rows = 0 AS is_unique
FROM unnest(['product_catalog', 'forecast_base', 'forecast_optimistic', 'forecast_pessimistic',
             'supplier_directory', 'category_attributes', 'product_images']) AS lookups(table_name)
LEFT JOIN counts USING (table_name)
GROUP BY table_name
