WITH totals AS (
    SELECT product_id,
           coalesce(sum(units::DECIMAL(18, 4)) FILTER (year(sale_date) = 2024), 0) AS ly,
           coalesce(sum(units::DECIMAL(18, 4)) FILTER (year(sale_date) = 2025), 0) AS ty,
           (sum(price) FILTER (year(sale_date) = 2025) * 10000)::HUGEINT AS steps,
           count(price) FILTER (year(sale_date) = 2025) AS n
    FROM $prepare_history
    GROUP BY product_id
), yearly_modes AS (
    SELECT product_id, cluster_id
    FROM $prepare_history
    WHERE cluster_id IS NOT NULL
    GROUP BY product_id, year(sale_date), cluster_id
    QUALIFY row_number() OVER (
        PARTITION BY product_id, year(sale_date) ORDER BY count(*) DESC, cluster_id) = 1
), modes AS (
    SELECT product_id, cluster_id
    FROM yearly_modes
    GROUP BY product_id, cluster_id
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, cluster_id) = 1
)
SELECT product_id, ly::DOUBLE AS units_ly, ty::DOUBLE AS units_ty,
       ((sign(steps) * ((2 * abs(steps) + n) // (2 * n)))::BIGINT * 0.0001)::DECIMAL(18, 4)
           AS avg_price_ty,
       round(ly * avg_price_ty, 4)::DECIMAL(28, 4) AS value_ly,
       round(ty * avg_price_ty, 4)::DECIMAL(28, 4) AS value_ty,
       (ty - ly)::DOUBLE AS units_change_ty,
       (value_ty - value_ly)::DECIMAL(28, 4) AS value_change_ty,
       units_change_ty / nullif(units_ly, 0) AS units_growth_ty,
       value_change_ty::DOUBLE / nullif(value_ly, 0) AS value_growth_ty,
       cluster_id AS sales_cluster
FROM totals LEFT JOIN modes USING (product_id)
