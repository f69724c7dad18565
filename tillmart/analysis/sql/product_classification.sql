SELECT product_id, value_ly, value_ty, base_value_ny, rank_ty, share_ty,
       value_growth_ty, value_growth_ny, product_class, class_order, class_description
FROM $product_records
WHERE rank_ty IS NOT NULL
