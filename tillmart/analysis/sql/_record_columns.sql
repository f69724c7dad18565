-- The columns of a product's record that its weekly rows do not have already.
w.category_id, w.provider_id,
cluster_final, profile, unit_price, category_family, category_format,
country, region_name, supplier_type, lead_time_days_sim, min_order_sim,
units_ly, value_ly, units_adjusted_ly, value_adjusted_ly,
units_ty, value_ty, units_adjusted_ty, value_adjusted_ty,
n_weeks_ty, weekly_units_ty, weekly_value_ty, value_per_unit_ty, units_growth_ty, value_growth_ty,
rank_ty, share_ty, cumulative_share_ty, base_units_ny, base_value_ny,
optimistic_units_ny, optimistic_value_ny, pessimistic_units_ny, pessimistic_value_ny,
rank_ny, value_growth_ny, top_campaign_name, top_campaign_value,
product_class, class_order, class_description
