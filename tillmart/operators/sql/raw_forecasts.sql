SELECT 'Forecast base' AS scenario, 'forecast_base' AS table_name, * FROM $forecast_base
UNION ALL SELECT 'Forecast optimista', 'forecast_optimistic', * FROM $forecast_optimistic
UNION ALL SELECT 'Forecast pesimista', 'forecast_pessimistic', * FROM $forecast_pessimistic
