SELECT *
FROM (SELECT count(*) AS n_fact_rows,
             count(*) - count(DISTINCT (product_id, year_week_key)) AS n_repeated_fact_keys,
             count(*) - count(category_id) AS n_fact_rows_without_category,
             count(*) - count(provider_id) AS n_fact_rows_without_supplier,
             count(*) - count(year_week_key) AS n_fact_rows_without_week,
             count(*) - count(unit_price) AS n_fact_rows_without_price
      FROM $fact_ventas)
POSITIONAL JOIN (SELECT count(*) AS n_products,
                        count(*) - count(DISTINCT product_id) AS n_repeated_products,
                        count(*) - count(category_id) AS n_products_without_category,
                        count(*) - count(provider_id) AS n_products_without_supplier
                 FROM $dim_producto)
POSITIONAL JOIN (SELECT n_categories, n_repeated_ids AS n_repeated_categories
                 FROM $category_summary)
POSITIONAL JOIN (SELECT n_suppliers, n_repeated_ids AS n_repeated_suppliers FROM $supplier_summary)
POSITIONAL JOIN (SELECT count(*) - count(unit_price) AS n_products_without_price FROM $dim_producto)
