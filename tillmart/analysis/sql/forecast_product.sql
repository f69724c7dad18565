WITH compared AS (
    SELECT *, max(units) OVER earlier AS units_ty, max(sales_value) OVER earlier AS value_ty,
           max(units_adjusted) OVER earlier AS units_adjusted_ty,
           max(sales_value_adjusted) OVER earlier AS value_adjusted_ty
    FROM $product_ranks
    WHERE year_label >= $this_year
    WINDOW earlier AS (PARTITION BY product_id ORDER BY year_label
                       RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
), grown AS (
    SELECT *, CAST(sales_value - value_ty AS DOUBLE) / nullif(value_ty, 0) AS value_growth_ny
    FROM compared
    WHERE year_label = $next_year
)
SELECT product_id, scenario, units AS units_ny, sales_value AS value_ny,
       units_adjusted AS units_adjusted_ny, sales_value_adjusted AS value_adjusted_ny,
       units_ty, value_ty, units_adjusted_ty, value_adjusted_ty,
       round(units - units_ty, 4) / nullif(units_ty, 0) AS units_growth_ny, value_growth_ny,
       sales_value / nullif(units, 0) AS value_per_unit_ny,
       value_rank AS rank_ny, value_share AS share_ny, cumulative_share AS cumulative_share_ny,
       coalesce(round(value_growth_ny, 9) >= $high_potential_from, false) AS high_potential
FROM grown
