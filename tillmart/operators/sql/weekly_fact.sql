-- Each series is a row of its own until the end. Adjusted values are rounded in whole numbers.
WITH days AS (
    SELECT product_id, sale_date AS report_date, 'actual' AS series, units FROM $prepare_history
    UNION ALL
    SELECT product_id, forecast_date, unnest(['base', 'optimistic', 'pessimistic']),
           unnest([base_units, optimistic_units, pessimistic_units])
    FROM $combine_scenarios
), weeks AS (
    SELECT product_id, w.* EXCLUDE (report_date, observed_number),
           coalesce(avg_price_ty, catalog_price, 0) AS unit_price, series,
           coalesce(sum(units::DECIMAL(18, 4)), 0) AS total
    FROM days
    JOIN $business_weeks AS w USING (report_date)
    JOIN $catalog_universe USING (product_id)
    LEFT JOIN $annual_metrics USING (product_id)
    GROUP BY ALL
), valued AS (
    SELECT *, (total * 10000)::HUGEINT * (unit_price::DECIMAL(38, 4) * 10000)::HUGEINT * 7 AS steps,
           total::DOUBLE AS u, round(total * unit_price, 4) AS v,
           (total * 7)::DOUBLE / n_days AS ua,
           (sign(steps) * ((abs(steps) + n_days * 5000) // (n_days * 10000)))::BIGINT * 0.0001 AS va
    FROM weeks
)
SELECT * EXCLUDE (series, total, steps, u, v, ua, va),
       sum(if(series = 'actual', u, 0)) AS actual_units,
       sum(if(series = 'base', u, 0)) AS base_units,
       sum(if(series = 'optimistic', u, 0)) AS optimistic_units,
       sum(if(series = 'pessimistic', u, 0)) AS pessimistic_units,
       sum(if(series = 'actual', v, 0))::DECIMAL(18, 4) AS actual_value,
       sum(if(series = 'base', v, 0))::DECIMAL(18, 4) AS base_value,
       sum(if(series = 'optimistic', v, 0))::DECIMAL(18, 4) AS optimistic_value,
       sum(if(series = 'pessimistic', v, 0))::DECIMAL(18, 4) AS pessimistic_value,
       sum(if(series = 'actual', ua, 0)) AS actual_units_adjusted,
       sum(if(series = 'base', ua, 0)) AS base_units_adjusted,
       sum(if(series = 'optimistic', ua, 0)) AS optimistic_units_adjusted,
       sum(if(series = 'pessimistic', ua, 0)) AS pessimistic_units_adjusted,
       sum(if(series = 'actual', va, 0))::DECIMAL(18, 4) AS actual_value_adjusted,
       sum(if(series = 'base', va, 0))::DECIMAL(18, 4) AS base_value_adjusted,
       sum(if(series = 'optimistic', va, 0))::DECIMAL(18, 4) AS optimistic_value_adjusted,
       sum(if(series = 'pessimistic', va, 0))::DECIMAL(18, 4) AS pessimistic_value_adjusted
FROM valued
GROUP BY ALL
