WITH ranks AS (
    SELECT *, provider_id AS id,
           max(n_products) OVER (PARTITION BY provider_id ORDER BY year_label
                                 RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS n_products_prior
    FROM $supplier_ranking
), moved AS (
    $_moved
)
SELECT year_label, scenario, provider_id, supplier, country, region_name, supplier_type,
       lead_time_days_sim, min_order_sim,
       n_products, n_products_prior, n_products - n_products_prior AS n_products_change,
       units, sales_value, value_rank, value_share, cumulative_share,
       units_prior, sales_value_prior, value_rank_prior, value_share_prior, cumulative_share_prior,
       units_change, sales_value_change, value_rank_change, value_share_change,
       units_growth, sales_value_growth, rank_status, period_label
FROM moved
