SELECT product_id, campaign_name AS top_campaign_name, campaign_value AS top_campaign_value
FROM (SELECT product_id, campaign_name, CAST(sum(actual_value) AS DECIMAL(28, 4)) AS campaign_value,
             row_number() OVER (
                 PARTITION BY product_id ORDER BY sum(actual_value) DESC, campaign_name) AS place
      FROM $fact_ventas JOIN $dim_calendario USING (year_week_key)
      WHERE year_label = $this_year AND (is_campaign_week OR $ordinary_weeks_compete)
      GROUP BY product_id, campaign_name) AS campaigns
WHERE place = 1
