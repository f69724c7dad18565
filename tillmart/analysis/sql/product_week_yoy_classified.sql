SELECT w.*, product_class, class_order, class_description,
       rank_ty, share_ty, value_growth_ty, base_value_ny, value_growth_ny
FROM $product_week_yoy AS w LEFT JOIN $product_classification AS c ON c.product_id = w.product_id
