SELECT year_label, scenario, product_id, category, supplier, sales_value,
       rank() OVER (PARTITION BY year_label, scenario ORDER BY sales_value DESC) AS value_rank,
       rank() OVER (PARTITION BY year_label, scenario, category ORDER BY sales_value DESC)
           AS category_rank,
       rank() OVER (PARTITION BY year_label, scenario, supplier ORDER BY sales_value DESC)
           AS supplier_product_rank
FROM $product_ranking
