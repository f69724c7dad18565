SELECT p.*, units_ly, value_ly, units_adjusted_ly, value_adjusted_ly,
       units_ty, value_ty, units_adjusted_ty, value_adjusted_ty, n_weeks_ty,
       units_ty / n_weeks_ty AS weekly_units_ty,
       CAST(value_ty AS DOUBLE) / n_weeks_ty AS weekly_value_ty,
       value_ty / nullif(units_ty, 0) AS value_per_unit_ty,
       round(units_ty - units_ly, 4) / nullif(units_ly, 0) AS units_growth_ty, value_growth_ty,
       rank_ty, share_ty, cumulative_share_ty, base_units_ny, base_value_ny,
       optimistic_units_ny, optimistic_value_ny, pessimistic_units_ny, pessimistic_value_ny,
       rank_ny, value_growth_ny, top_campaign_name, top_campaign_value, product_class, class_order
FROM $product_attributes AS p
LEFT JOIN $product_standings AS s ON s.product_id = p.product_id
LEFT JOIN $top_campaign AS c ON c.product_id = p.product_id
WHERE unit_price IS NOT NULL
