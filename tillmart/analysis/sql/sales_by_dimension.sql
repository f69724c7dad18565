SELECT dimension, member, sum(units::DECIMAL(18, 4))::DOUBLE AS units_ty,
       sum(sales_value)::DECIMAL(28, 4) AS value_ty
FROM (SELECT *, unnest(['category', 'supplier', 'brand']) AS dimension,
             unnest([category, supplier, brand]) AS member
      FROM $scenario_weeks
      WHERE year_label = $this_year)
GROUP BY dimension, member
