-- One row per product with its totals, ranks, growth and strategic class.
WITH figures AS (
    SELECT product_id,
           max(if(year_label = $last_year, units, NULL)) AS units_ly,
           max(if(year_label = $last_year, sales_value, NULL)) AS value_ly,
           max(if(year_label = $last_year, units_adjusted, NULL)) AS units_adjusted_ly,
           max(if(year_label = $last_year, sales_value_adjusted, NULL)) AS value_adjusted_ly,
           max(if(year_label = $this_year, units, NULL)) AS units_ty,
           max(if(year_label = $this_year, sales_value, NULL)) AS value_ty,
           max(if(year_label = $this_year, units_adjusted, NULL)) AS units_adjusted_ty,
           max(if(year_label = $this_year, sales_value_adjusted, NULL)) AS value_adjusted_ty,
           max(if(year_label = $this_year, n_weeks, NULL)) AS n_weeks_ty,
           max(if(year_label = $this_year, value_rank, NULL)) AS rank_ty,
           max(if(year_label = $this_year, value_share, NULL)) AS share_ty,
           max(if(year_label = $this_year, cumulative_share, NULL)) AS cumulative_share_ty,
           max(if(year_label = $this_year, ceil($leader_share * n_ranked), NULL)) AS last_leader,
           max(if(scenario = 'Forecast base', value_rank, NULL)) AS rank_ny,
           max(if(scenario = 'Forecast base', units, NULL)) AS base_units_ny,
           max(if(scenario = 'Forecast base', sales_value, NULL)) AS base_value_ny,
           max(if(scenario = 'Forecast optimista', units, NULL)) AS optimistic_units_ny,
           max(if(scenario = 'Forecast optimista', sales_value, NULL)) AS optimistic_value_ny,
           max(if(scenario = 'Forecast pesimista', units, NULL)) AS pessimistic_units_ny,
           max(if(scenario = 'Forecast pesimista', sales_value, NULL)) AS pessimistic_value_ny
    FROM $product_ranks
    GROUP BY product_id
), grown AS (
    SELECT *, CAST(value_ty - value_ly AS DOUBLE) / nullif(value_ly, 0) AS value_growth_ty,
           CAST(base_value_ny - value_ty AS DOUBLE) / nullif(value_ty, 0) AS value_growth_ny
    FROM figures
), classed AS (
    SELECT *, CASE WHEN rank_ty IS NULL THEN NULL
                   WHEN rank_ty <= last_leader
                       THEN if(round(least(value_growth_ty, value_growth_ny), 9) < $at_risk_below,
                               2, 1)
                   WHEN round(value_growth_ty, 9) > $emerging_above
                        AND round(value_growth_ny, 9) > $emerging_above THEN 3
                   ELSE 4 END AS class_order
    FROM grown
)
SELECT classed.*, product_class, class_description
FROM classed
LEFT JOIN (VALUES $class_wording) AS wording(class_order, product_class, class_description)
    ON wording.class_order = classed.class_order
