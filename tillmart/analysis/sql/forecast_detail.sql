SELECT /*+ BROADCAST(c, earlier, s) */
       w.*, if(year_week_key_prior IS NULL, NULL, earlier.week_start) AS week_start_prior,
       if(year_week_key_prior IS NULL, NULL, earlier.week_end) AS week_end_prior,
       make_date(w.year_label, c.month_start_num, 1) AS month_start,
       c.month_start_num AS month_number, c.quarter_start_num AS quarter_number,
       left(CAST(w.week_start AS STRING), 7) AS year_month_key,
       concat(c.month_start_short_name, ' ', w.year_label) AS month_label,
       concat('T', c.quarter_start_num) AS quarter_label,
       if(scenario_order = 1, units, NULL) AS base_units,
       if(scenario_order = 1, sales_value, NULL) AS base_value,
       if(scenario_order = 2, units, NULL) AS optimistic_units,
       if(scenario_order = 2, sales_value, NULL) AS optimistic_value,
       if(scenario_order = 3, units, NULL) AS pessimistic_units,
       if(scenario_order = 3, sales_value, NULL) AS pessimistic_value,
       units_ny, value_ny, units_adjusted_ny, value_adjusted_ny,
       units_ty, value_ty, units_adjusted_ty, value_adjusted_ty,
       units_growth_ny, value_growth_ny, value_per_unit_ny,
       rank_ny, share_ny, cumulative_share_ny, high_potential,
       category_id, provider_id, cluster_final, profile, unit_price,
       category_family, category_format, country, region_name, supplier_type,
       lead_time_days_sim, min_order_sim,
       scenario_name, scenario_label, scenario_description, scenario_order,
       total_units_ny, total_value_ny, total_units_ty, total_value_ty,
       total_units_growth, total_value_growth, total_value_per_unit, n_high_potential
FROM $product_week_yoy AS w
JOIN $dim_calendario AS c ON c.year_week_key = w.year_week_key
LEFT JOIN $dim_calendario AS earlier
    ON earlier.year_label = w.year_label - 1 AND earlier.week_number = w.week_number
LEFT JOIN $product_attributes AS p ON p.product_id = w.product_id
LEFT JOIN $forecast_product AS f ON f.product_id = w.product_id AND f.scenario = w.scenario
LEFT JOIN $scenario_totals AS s ON s.scenario = w.scenario
WHERE w.year_label = $next_year
