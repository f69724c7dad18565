SELECT scenario, grain, period_start, sum(units::DECIMAL(18, 4))::DOUBLE AS units_ny,
       sum(sales_value)::DECIMAL(28, 4) AS value_ny,
       sum(sales_value_prior)::DECIMAL(28, 4) AS matched_value_ty
FROM (SELECT *, unnest(['week', 'month']) AS grain,
             unnest([week_start, date_trunc('month', week_start)::DATE]) AS period_start
      FROM $product_week_yoy
      WHERE year_label = $next_year)
GROUP BY scenario, grain, period_start
