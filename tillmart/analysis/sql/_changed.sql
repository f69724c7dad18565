-- The rows of "compared" for this and next year, with their changes and their weeks' details.
WITH changed AS (
    SELECT *, floor((units - units_prior) * 1e4 + 0.5) / 1e4 AS units_change,
           CAST(sales_value - sales_value_prior AS DECIMAL(28, 4)) AS sales_value_change,
           floor((units_adjusted - units_adjusted_prior) * 6e5 + 0.5) / 6e5
               AS units_adjusted_change,
           CAST(sales_value_adjusted - sales_value_adjusted_prior AS DECIMAL(28, 4))
               AS sales_value_adjusted_change
    FROM compared
    WHERE year_label >= $this_year
)
SELECT /*+ BROADCAST(c, p) */
       w.*, c.week_label, c.week_start, c.week_end, c.is_partial_week,
       c.is_campaign_week, c.campaign_name, c.campaign_group,
       CASE WHEN year_week_key_prior IS NOT NULL THEN p.week_label END AS week_label_prior,
       CASE WHEN year_week_key_prior IS NOT NULL
            THEN concat(p.year_label, ' Real vs ', w.year_label, ' ', scenario) END AS period_label,
       units_change / nullif(units_prior, 0) AS units_growth,
       CAST(sales_value_change AS DOUBLE) / nullif(sales_value_prior, 0) AS sales_value_growth,
       units_adjusted_change / nullif(units_adjusted_prior, 0) AS units_adjusted_growth,
       CAST(sales_value_adjusted_change AS DOUBLE) / nullif(sales_value_adjusted_prior, 0)
           AS sales_value_adjusted_growth
FROM changed AS w
JOIN $dim_calendario AS c ON c.year_week_key = w.year_week_key
LEFT JOIN $dim_calendario AS p ON p.year_label = w.year_label - 1 AND p.week_number = w.week_number
