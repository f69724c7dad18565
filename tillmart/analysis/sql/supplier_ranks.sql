WITH totals AS (
    SELECT year_label, scenario, provider_id, supplier, country, region_name, supplier_type,
           lead_time_days_sim, min_order_sim, count(DISTINCT product_id) AS n_products,
           sum(units::DECIMAL(18, 4))::DOUBLE AS units,
           sum(sales_value)::DECIMAL(28, 4) AS sales_value
    FROM $long_fact JOIN $dim_proveedor USING (provider_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (whole ORDER BY sales_value DESC) AS value_rank,
       sales_value::DOUBLE / nullif(sum(sales_value) OVER whole, 0) AS value_share,
       (sum(sales_value) OVER (whole ORDER BY sales_value DESC, provider_id))::DOUBLE
           / nullif(sum(sales_value) OVER whole, 0) AS cumulative_share,
       count(*) OVER whole AS n_ranked
FROM totals
WINDOW whole AS (PARTITION BY year_label, scenario)
