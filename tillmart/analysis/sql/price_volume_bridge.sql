-- Units and money are whole numbers of ten-thousandths until the end.
WITH valued AS (
    SELECT product_id, (max(unit_price)::DECIMAL(38, 4) * 10000)::HUGEINT AS one_price,
           coalesce(sum(actual_value) FILTER (year_label = 2024), 0) AS estimated_value_ly,
           coalesce(sum(actual_value) FILTER (year_label = 2025), 0) AS estimated_value_ty
    FROM $weekly_fact
    GROUP BY product_id
), days AS (
    SELECT product_id, year(sale_date) AS year_label,
           (units::DECIMAL(38, 4) * 10000)::HUGEINT AS sold,
           sold * coalesce((price::DECIMAL(38, 4) * 10000)::HUGEINT, one_price) AS charged
    FROM $prepare_history JOIN valued USING (product_id)
), totals AS (
    SELECT product_id,
           coalesce(sum(sold) FILTER (year_label = 2024), 0) AS u0,
           coalesce(sum(sold) FILTER (year_label = 2025), 0) AS u1,
           coalesce(sum(charged) FILTER (year_label = 2024), 0) AS c0,
           coalesce(sum(charged) FILTER (year_label = 2025), 0) AS c1
    FROM days
    GROUP BY product_id
), rounded AS (
    SELECT *, sign(c0) * ((abs(c0) + 5000) // 10000) AS r0,
           sign(c1) * ((abs(c1) + 5000) // 10000) AS r1, (u1 - u0) * r0 AS scaled,
           if(u0 = 0 OR u1 = 0, r1 - r0,
              sign(scaled) * sign(u0) * ((2 * abs(scaled) + abs(u0)) // (2 * abs(u0)))) AS volume
    FROM totals
)
SELECT product_id, u0 / 1e4 AS units_ly, u1 / 1e4 AS units_ty,
       r0::DECIMAL(28, 0) * 0.0001 AS revenue_ly, r1::DECIMAL(28, 0) * 0.0001 AS revenue_ty,
       estimated_value_ly, estimated_value_ty,
       estimated_value_ly - revenue_ly AS estimate_error_ly,
       estimated_value_ty - revenue_ty AS estimate_error_ty,
       revenue_ty - revenue_ly AS revenue_change,
       volume::DECIMAL(28, 0) * 0.0001 AS volume_effect,
       revenue_change - volume_effect AS price_effect
FROM rounded JOIN valued USING (product_id)
