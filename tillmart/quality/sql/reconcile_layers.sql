WITH days AS (
    SELECT year(sale_date) AS year_label, 'Real' AS scenario, units FROM $prepare_history
    UNION ALL
    SELECT year(forecast_date),
           unnest(['Forecast base', 'Forecast optimista', 'Forecast pesimista']),
           unnest([base_units, optimistic_units, pessimistic_units])
    FROM $combine_scenarios
)
SELECT weekly.year_label, scenario, coalesce(daily_total, 0)::DOUBLE AS daily_units, weekly_units,
       weekly_value, product_value, supplier_value, n_products, n_supplier_products,
       daily_units = weekly_units AND weekly_value = product_value
           AND weekly_value = supplier_value AND n_products = n_supplier_products AS consistent
FROM (SELECT year_label, scenario, sum(units::DECIMAL(18, 4))::DOUBLE AS weekly_units,
             sum(sales_value)::DECIMAL(28, 4) AS weekly_value
      FROM $scenario_weeks GROUP BY ALL) AS weekly
JOIN (SELECT year_label, scenario, sum(sales_value)::DECIMAL(28, 4) AS product_value,
             count(*) AS n_products
      FROM $product_ranking GROUP BY ALL) USING (year_label, scenario)
JOIN (SELECT year_label, scenario, sum(sales_value)::DECIMAL(28, 4) AS supplier_value,
             sum(n_products)::BIGINT AS n_supplier_products
      FROM $supplier_ranking GROUP BY ALL) USING (year_label, scenario)
LEFT JOIN (SELECT year_label, scenario, sum(units::DECIMAL(18, 4)) AS daily_total
           FROM days GROUP BY ALL) USING (year_label, scenario)
