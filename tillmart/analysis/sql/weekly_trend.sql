SELECT provider_id, week_start, sum(sales_value)::DECIMAL(28, 4) AS value_ty,
       sum(sales_value_adjusted)::DECIMAL(28, 4) AS value_adjusted_ty,
       sum(sales_value_prior)::DECIMAL(28, 4) AS matched_value_ly,
       sum(sales_value_adjusted_prior)::DECIMAL(28, 4) AS matched_value_adjusted_ly
FROM $supplier_weeks
WHERE scenario = 'Real'
GROUP BY provider_id, week_start
