SELECT 'dim_categoria' AS table_name, 1 AS load_order, count(*) AS n_rows,
       count(DISTINCT category_id) AS n_keys, NULL::DECIMAL(28, 4) AS actual_value
FROM $dim_categoria
UNION ALL SELECT 'dim_proveedor', 2, count(*), count(DISTINCT provider_id), NULL FROM $dim_proveedor
UNION ALL SELECT 'dim_producto', 3, count(*), count(DISTINCT product_id), NULL FROM $dim_producto
UNION ALL
SELECT 'dim_calendario', 4, count(*), count(DISTINCT year_week_key), NULL FROM $dim_calendario
UNION ALL
SELECT 'fact_ventas', 5, count(*), count(DISTINCT (product_id, year_week_key)),
       sum(actual_value)::DECIMAL(28, 4)
FROM $fact_ventas
