WITH products AS (
    SELECT product_id, category, profile, units_ly, active_weeks,
           value_ty AS v, units_ty AS u, base_units_ny AS b,
           round(units_growth_ty, 9) AS g, round(forecast_growth, 9) AS f,
           round(cv, 9) AS c, round(peak_share, 9) AS p,
           quantile_cont(value_ty::DECIMAL(38, 8), 0.3) OVER () AS q30,
           quantile_cont(value_ty::DECIMAL(38, 8), 0.4) OVER () AS q40,
           quantile_cont(value_ty::DECIMAL(38, 8), 0.9) OVER () AS q90
    FROM $product_metrics
), eligible AS (
    SELECT * FROM products
    WHERE category IN (SELECT member FROM $top_groups WHERE dimension = 'category')
)
SELECT 1 AS pool_number, product_id, 'Core valor 2025' AS reason,
       row_number() OVER (ORDER BY v DESC, u DESC, product_id) AS pool_position
FROM products WHERE v > 0
UNION ALL
SELECT 2, product_id, 'Crecimiento YoY', row_number() OVER (ORDER BY g DESC, v DESC, product_id)
FROM eligible WHERE units_ly > 0 AND u > 0 AND g > 0.10 AND v BETWEEN q40 AND q90
UNION ALL
SELECT 3, product_id, 'Oportunidad forecast 2026',
       row_number() OVER (ORDER BY f DESC, b DESC, v DESC, product_id)
FROM eligible WHERE u > 0 AND b > 0 AND f > 0.05 AND v >= q30
UNION ALL
SELECT 4, product_id, 'Producto estable', row_number() OVER (ORDER BY c, v DESC, product_id)
FROM eligible WHERE active_weeks >= 40 AND v >= q40 AND c IS NOT NULL
UNION ALL
SELECT 5, product_id, 'Producto estacional/irregular',
       row_number() OVER (ORDER BY p DESC, c DESC, v DESC, product_id)
FROM eligible WHERE profile = 'Estacional/Irregular' AND v >= q30
UNION ALL
SELECT 6, product_id, 'Producto a revisar', row_number() OVER (ORDER BY v DESC, g, f, product_id)
FROM eligible WHERE u > 0 AND v >= q40 AND (g <= 0 OR f <= 0.02)
