WITH days AS (
    SELECT product_id, forecast_date, list(scenario) AS present,
           max(units) FILTER (scenario = 'Forecast base') AS base,
           max(units) FILTER (scenario = 'Forecast optimista') AS optimistic,
           max(units) FILTER (scenario = 'Forecast pesimista') AS pessimistic
    FROM $prepare_forecasts
    GROUP BY product_id, forecast_date
)
SELECT product_id, count(*) AS n_days,
       count(*) FILTER ('Forecast base' NOT IN present) AS n_without_base,
       count(*) FILTER ('Forecast optimista' NOT IN present) AS n_without_optimistic,
       count(*) FILTER ('Forecast pesimista' NOT IN present) AS n_without_pessimistic,
       count(*) FILTER (pessimistic > base OR base > optimistic) AS n_out_of_order,
       count(*) FILTER (year(forecast_date) != 2026) AS n_outside_year
FROM days
GROUP BY product_id
