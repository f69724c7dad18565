SELECT product_id, forecast_date, b.cluster_id,
       b.units AS base_units, o.units AS optimistic_units, p.units AS pessimistic_units
FROM (FROM $prepare_forecasts WHERE scenario = 'Forecast base') AS b
LEFT JOIN (FROM $prepare_forecasts WHERE scenario = 'Forecast optimista') AS o
    USING (product_id, forecast_date)
LEFT JOIN (FROM $prepare_forecasts WHERE scenario = 'Forecast pesimista') AS p
    USING (product_id, forecast_date)
