SELECT /*+ BROADCAST(c) */
       p.*, year_label, week_number, f.year_week_key, week_label, week_start, week_end,
       is_partial_week, is_campaign_week, campaign_name, campaign_group,
       month_start_name, quarter_start_label,
       actual_units, base_units, optimistic_units, pessimistic_units,
       actual_value, base_value, optimistic_value, pessimistic_value,
       actual_units_adjusted, base_units_adjusted,
       optimistic_units_adjusted, pessimistic_units_adjusted,
       actual_value_adjusted, base_value_adjusted,
       optimistic_value_adjusted, pessimistic_value_adjusted
FROM $fact_ventas AS f
JOIN $dim_calendario AS c ON c.year_week_key = f.year_week_key
JOIN $product_attributes AS p ON p.product_id = f.product_id
