SELECT year_label, scenario, provider_id, supplier, country, region_name, supplier_type,
       lead_time_days_sim, min_order_sim,
       n_products, units, sales_value, value_rank, value_share, cumulative_share
FROM $supplier_ranks
