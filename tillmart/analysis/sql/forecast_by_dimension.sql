SELECT scenario, dimension, member, sum(units::DECIMAL(18, 4))::DOUBLE AS units_ny,
       sum(sales_value)::DECIMAL(28, 4) AS value_ny
FROM (SELECT *, unnest(['category', 'supplier', 'product']) AS dimension,
             unnest([category, supplier, product_id]) AS member
      FROM $scenario_weeks
      WHERE year_label = $next_year)
GROUP BY scenario, dimension, member
