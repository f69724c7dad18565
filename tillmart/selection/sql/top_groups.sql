WITH totals AS (
    SELECT dimension, member, coalesce(sum(value_ty), 0)::DECIMAL(28, 4) AS value_ty,
           count(*) AS n_products
    FROM (SELECT unnest(['category', 'supplier']) AS dimension,
                 unnest([category, supplier]) AS member, value_ty
          FROM $product_metrics)
    GROUP BY dimension, member
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY value_ty DESC, member) AS place
    FROM totals
)
SELECT dimension, member, place::INT AS group_position, value_ty, n_products,
       place <= 12 AS must_cover, if(dimension = 'category' AND place = 1, 15, NULL) AS product_cap
FROM placed
WHERE place <= if(dimension = 'category', 15, 6)
