WITH placed AS (
    SELECT *, row_number() OVER (
                  PARTITION BY provider_id ORDER BY sales_value DESC, product_id) AS place
    FROM $product_ranks JOIN $product_attributes USING (product_id)
    WHERE year_label = $this_year
)
SELECT s.provider_id, s.supplier, s.sales_value AS supplier_value_ty, product_id AS top_product_id,
       product_name AS top_product_name, category AS top_product_category,
       p.units AS top_product_units, p.sales_value AS top_product_value,
       CAST(p.sales_value AS DOUBLE) / nullif(s.sales_value, 0) AS top_product_share
FROM placed AS p
JOIN $supplier_ranks AS s ON s.provider_id = p.provider_id AND s.year_label = p.year_label
WHERE place = 1
