WITH touched AS (
    SELECT campaign_name, campaign_year, year_week_key,
           row_number() OVER (PARTITION BY year_week_key
                              ORDER BY min(campaign_priority), campaign_name, campaign_year)
               AS place
    FROM $campaign_periods
    JOIN $business_weeks
        ON start_date <= end_date AND start_date <= week_end AND week_start <= end_date
    GROUP BY campaign_name, campaign_year, year_week_key
)
SELECT campaign_name, campaign_year, scenario, category,
       count(DISTINCT year_week_key) AS n_weeks, count(DISTINCT product_id) AS n_products,
       sum(units::DECIMAL(18, 4))::DOUBLE AS units, sum(sales_value)::DECIMAL(28, 4) AS sales_value,
       sum(if(place = 1, sales_value, 0))::DECIMAL(28, 4) AS primary_value
FROM $scenario_weeks JOIN touched USING (year_week_key)
GROUP BY campaign_name, campaign_year, scenario, category
