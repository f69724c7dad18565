-- The published columns of a compared product week "w".
w.product_id, w.product_name, w.brand, w.category, w.supplier, year_label, week_number, scenario,
year_week_key, week_label, week_start, week_end, is_partial_week, is_campaign_week,
campaign_name, campaign_group, year_week_key_prior, week_label_prior, period_label,
units, units_prior, units_change, units_growth,
sales_value, sales_value_prior,
CAST(sales_value_change AS DECIMAL(18, 4)) AS sales_value_change, sales_value_growth,
units_adjusted, units_adjusted_prior, units_adjusted_change, units_adjusted_growth,
sales_value_adjusted, sales_value_adjusted_prior,
CAST(sales_value_adjusted_change AS DECIMAL(18, 4)) AS sales_value_adjusted_change,
sales_value_adjusted_growth
