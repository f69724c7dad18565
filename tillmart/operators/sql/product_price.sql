SELECT *
FROM $dim_product
LEFT JOIN (SELECT DISTINCT product_id, unit_price FROM $final_fact) USING (product_id)
