WITH own AS (
    SELECT year_label, scenario, product_id, week_number, sales_value AS own_value
    FROM $long_fact
    WHERE year_label >= $this_year
), earlier AS (
    SELECT s.year_label, s.scenario, product_id, week_number, sales_value AS old_value
    FROM $long_fact AS w
    JOIN (SELECT DISTINCT year_label, scenario FROM own) AS s ON s.year_label = w.year_label + 1
), sides AS (
    SELECT *, count(own_value) OVER product > 0 AS is_current,
           count(old_value) OVER product > 0 AS is_old
    FROM own FULL JOIN earlier USING (year_label, scenario, product_id, week_number)
    WINDOW product AS (PARTITION BY year_label, scenario, product_id)
), totals AS (
    SELECT year_label, scenario, category,
           sum(own_value) AS sales_value,
           sum(own_value) FILTER (old_value IS NOT NULL) AS matched_value,
           sum(own_value) FILTER (old_value IS NULL AND is_old) AS new_week_value,
           sum(own_value) FILTER (NOT is_old) AS new_product_value,
           sum(old_value) AS sales_value_prior,
           sum(old_value) FILTER (own_value IS NOT NULL) AS matched_value_prior,
           sum(old_value) FILTER (own_value IS NULL AND is_current) AS lost_week_value,
           sum(old_value) FILTER (NOT is_current) AS lost_product_value,
           count(DISTINCT product_id) FILTER (NOT is_old) AS n_new_products,
           count(DISTINCT product_id) FILTER (NOT is_current) AS n_lost_products
    FROM sides JOIN $product_attributes USING (product_id)
    GROUP BY ALL
), filled AS (
    SELECT year_label, scenario, category,
           CAST(coalesce(COLUMNS('value'), 0) AS DECIMAL(28, 4)), n_new_products, n_lost_products
    FROM totals
)
SELECT *,
       CAST(sales_value - sales_value_prior AS DOUBLE) / nullif(sales_value_prior, 0)
           AS annual_growth,
       CAST(sales_value - matched_value_prior AS DOUBLE) / nullif(matched_value_prior, 0)
           AS dashboard_growth
FROM filled
