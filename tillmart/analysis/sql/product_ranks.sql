SELECT *, rank() OVER (whole ORDER BY sales_value DESC) AS value_rank,
       sales_value::DOUBLE / nullif(sum(sales_value) OVER whole, 0) AS value_share,
       (sum(sales_value) OVER (whole ORDER BY sales_value DESC, product_id))::DOUBLE
           / nullif(sum(sales_value) OVER whole, 0) AS cumulative_share,
       count(*) OVER whole AS n_ranked
FROM $annual_totals
WINDOW whole AS (PARTITION BY year_label, scenario)
