WITH tested(relation, key, found) AS (
    SELECT table_name, product_id, product_id IN (SELECT product_id FROM $catalog_universe)
    FROM $clean_reports
    UNION ALL
    SELECT 'product_images', product_id, product_id IN (SELECT product_id FROM $catalog_universe)
    FROM $product_images
    UNION ALL
    SELECT 'category', category, category IN (SELECT categoria FROM $category_attributes)
    FROM $catalog_universe
    UNION ALL
    SELECT 'supplier', match_key, matched
    FROM $catalog_universe LEFT JOIN $enrich_supplier USING (supplier)
)
SELECT relations.relation, count(tested.relation) AS n_rows, n_rows - count(key) AS n_null_keys,
       count(key) FILTER (NOT found) AS n_orphan_rows,
       count(DISTINCT key) FILTER (NOT found) AS n_orphan_keys
FROM unnest(['daily_history', 'forecast_base', 'forecast_optimistic', 'forecast_pessimistic',
             'product_images', 'category', 'supplier']) AS relations(relation)
LEFT JOIN tested ON tested.relation = relations.relation
GROUP BY relations.relation
