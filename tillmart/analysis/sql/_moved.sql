-- The rows of "ranks" for this and next year, against the one row of actuals a year earlier.
WITH compared AS (
    SELECT *, max(units) OVER earlier AS units_prior,
           max(sales_value) OVER earlier AS sales_value_prior,
           max(value_rank) OVER earlier AS value_rank_prior,
           max(value_share) OVER earlier AS value_share_prior,
           max(cumulative_share) OVER earlier AS cumulative_share_prior
    FROM ranks
    WINDOW earlier AS (PARTITION BY id ORDER BY year_label
                       RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
)
SELECT *, round(units - units_prior, 4) AS units_change,
       CAST(sales_value - sales_value_prior AS DECIMAL(28, 4)) AS sales_value_change,
       value_rank - value_rank_prior AS value_rank_change,
       value_share - value_share_prior AS value_share_change,
       round(units - units_prior, 4) / nullif(units_prior, 0) AS units_growth,
       CAST(sales_value - sales_value_prior AS DOUBLE) / nullif(sales_value_prior, 0)
           AS sales_value_growth,
       CASE WHEN value_rank_prior IS NULL THEN 'Nuevo en ranking'
            WHEN value_rank < value_rank_prior THEN 'Sube posiciones'
            WHEN value_rank > value_rank_prior THEN 'Baja posiciones'
            ELSE 'Mantiene posición' END AS rank_status,
       CASE WHEN value_rank_prior IS NOT NULL
            THEN concat(year_label - 1, ' Real vs ', year_label, ' ', scenario) END AS period_label
FROM compared
WHERE year_label >= $this_year
