SELECT product_id, provider_id,
       row_number() OVER (PARTITION BY provider_id ORDER BY value_ty DESC, product_id)
           AS list_position,
       product_name, category, product_class, profile, value_ty, units_ty, value_growth_ty,
       base_value_ny, rank_ty
FROM $product_summary
WHERE value_ty IS NOT NULL
