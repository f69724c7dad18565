WITH weeks AS (
    SELECT *, sum(sales_value) OVER (PARTITION BY category) AS category_value,
           sum(sales_value) OVER (PARTITION BY product_id) AS product_value
    FROM $product_week_yoy
    WHERE scenario = 'Real'
)
SELECT sum(sales_value)::DECIMAL(28, 4) AS value_ty, sum(units::DECIMAL(18, 4))::DOUBLE AS units_ty,
       sum(sales_value_prior)::DECIMAL(28, 4) AS matched_value_ly,
       (value_ty - matched_value_ly)::DOUBLE / nullif(matched_value_ly, 0) AS value_growth_ty,
       first(category ORDER BY category_value DESC, category) AS top_category,
       max(category_value)::DECIMAL(28, 4) AS top_category_value,
       first(product_id ORDER BY product_value DESC, product_id) AS top_product_id,
       first(product_name ORDER BY product_value DESC, product_id) AS top_product_name,
       max(product_value)::DECIMAL(28, 4) AS top_product_value
FROM weeks
