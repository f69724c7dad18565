WITH figures AS (
    SELECT 'value_ty' AS metric, [30, 40, 50, 90] AS pcts, count(value_ty) AS n_values,
           quantile_cont(value_ty::DOUBLE, [0.3, 0.4, 0.5, 0.9]) AS thresholds
    FROM $product_metrics
    UNION ALL
    SELECT 'cv', [25, 75], count(cv), quantile_cont(cv, [0.25, 0.75]) FROM $product_metrics
    UNION ALL
    SELECT 'peak_share', [75], count(peak_share), quantile_cont(peak_share, [0.75])
    FROM $product_metrics
)
SELECT metric, unnest(pcts) AS pct, n_values, unnest(thresholds) AS threshold FROM figures
