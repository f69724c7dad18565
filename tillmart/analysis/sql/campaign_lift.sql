WITH weeks AS (
    SELECT year_label, w.campaign_name, year_week_key, n_days, is_campaign_week,
           bool_or(week_start <= end_date AND week_end >= start_date) AS flagged
    FROM $dim_calendario JOIN $campaign_windows AS w USING (year_label)
    GROUP BY ALL
), days AS (
    SELECT year_label, campaign_name, CAST(sum(if(flagged, n_days, 0)) AS INT) AS campaign_days,
           CAST(sum(if(is_campaign_week, 0, n_days)) AS INT) AS ordinary_days
    FROM weeks
    GROUP BY ALL
    HAVING bool_or(flagged)
), totals AS (
    SELECT year_label, scenario, product_id, campaign_name, campaign_days, ordinary_days,
           sum(if(flagged, round(units * 1e4), 0)) / 1e4 AS campaign_units,
           sum(if(is_campaign_week, 0, round(units * 1e4))) / 1e4 AS ordinary_units,
           CAST(sum(if(flagged, sales_value, 0)) AS DECIMAL(28, 4)) AS campaign_value
    FROM $long_fact
    JOIN weeks USING (year_label, year_week_key)
    JOIN days USING (year_label, campaign_name)
    GROUP BY ALL
)
SELECT t.* EXCLUDE (campaign_value),
       t.campaign_units * t.ordinary_days / nullif(t.ordinary_units * t.campaign_days, 0) AS lift,
       t.campaign_value, p.campaign_value AS campaign_value_prior,
       CAST(t.campaign_value - p.campaign_value AS DOUBLE) / nullif(p.campaign_value, 0)
           AS campaign_value_growth
FROM totals AS t
LEFT JOIN totals AS p
    ON p.product_id = t.product_id AND p.campaign_name = t.campaign_name
    AND p.year_label = t.year_label - 1
