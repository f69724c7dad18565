WITH totals AS (
    SELECT scenario, sum(floor(units_ny * 1e4 + 0.5)) / 1e4 AS total_units_ny,
           CAST(sum(value_ny) AS DECIMAL(28, 4)) AS total_value_ny,
           sum(floor(units_ty * 1e4 + 0.5)) / 1e4 AS total_units_ty,
           CAST(sum(value_ty) AS DECIMAL(28, 4)) AS total_value_ty,
           count(*) FILTER (WHERE high_potential) AS n_high_potential
    FROM $forecast_product
    GROUP BY scenario
)
SELECT scenario, scenario_name, upper(scenario_name) AS scenario_label, scenario_description,
       scenario_order, total_units_ny, total_value_ny, total_units_ty, total_value_ty,
       round(total_units_ny - total_units_ty, 4) / nullif(total_units_ty, 0) AS total_units_growth,
       CAST(total_value_ny - total_value_ty AS DOUBLE) / nullif(total_value_ty, 0)
           AS total_value_growth,
       total_value_ny / nullif(total_units_ny, 0) AS total_value_per_unit, n_high_potential
FROM totals
JOIN (VALUES $scenario_wording)
    AS wording(scenario_order, scenario, scenario_name, scenario_description) USING (scenario)
