WITH grid AS (
    SELECT year_label, scenario, product_id, week_number, week_end
    FROM $product_ranks JOIN $dim_calendario USING (year_label)
    WHERE year_label >= $this_year
), own AS (
    SELECT g.*, sum(if(w.week_number <= g.week_number, round(units * 1e4), 0)) / 1e4 AS units_ytd,
           sum(if(w.week_number <= g.week_number, sales_value, 0)) AS value_ytd
    FROM grid AS g JOIN $long_fact AS w USING (year_label, scenario, product_id)
    GROUP BY ALL
), earlier AS (
    SELECT g.*,
           sum(if(w.week_number <= g.week_number, round(units * 1e4), 0)) / 1e4 AS units_ytd_prior,
           sum(if(w.week_number <= g.week_number, sales_value, 0)) AS value_ytd_prior
    FROM grid AS g
    JOIN $long_fact AS w ON w.product_id = g.product_id AND w.year_label = g.year_label - 1
    GROUP BY ALL
)
SELECT year_label, scenario, product_id, week_number, week_end, units_ytd, units_ytd_prior,
       round(units_ytd - units_ytd_prior, 4) / nullif(units_ytd_prior, 0) AS units_ytd_growth,
       CAST(value_ytd AS DECIMAL(28, 4)) AS value_ytd,
       CAST(value_ytd_prior AS DECIMAL(28, 4)) AS value_ytd_prior,
       CAST(value_ytd - value_ytd_prior AS DOUBLE) / nullif(value_ytd_prior, 0) AS value_ytd_growth
FROM own LEFT JOIN earlier USING (year_label, scenario, product_id, week_number, week_end)
