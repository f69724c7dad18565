WITH members AS (
    SELECT 'category' AS dimension, 'CAT' AS prefix, coalesce(category, 'Desconocido') AS member
    FROM $catalog_universe
    UNION ALL SELECT 'supplier', 'PRV', coalesce(supplier, 'Desconocido') FROM $catalog_universe
)
SELECT dimension, member,
       printf('%s_%03d', prefix, row_number() OVER (PARTITION BY dimension ORDER BY member))
           AS member_id,
       count(*) AS n_products
FROM members
GROUP BY dimension, prefix, member
