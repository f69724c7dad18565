-- Every compared product week, once under its supplier's id and once under 'ALL'.
SELECT w.*, unnest([provider_id, 'ALL']) AS provider_id
FROM $product_week_yoy AS w JOIN $dim_product USING (product_id)
