WITH ranks AS (
    SELECT *, product_id AS id FROM $product_ranking
), moved AS (
    $_moved
)
SELECT year_label, scenario, product_id, product_name, brand, category, supplier,
       units, sales_value, value_rank, value_share, cumulative_share,
       units_prior, sales_value_prior, value_rank_prior, value_share_prior, cumulative_share_prior,
       units_change, sales_value_change, value_rank_change, value_share_change,
       units_growth, sales_value_growth, rank_status, period_label
FROM moved
