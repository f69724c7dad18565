SELECT count(*) AS n_categories, count(DISTINCT category_family) AS n_families,
       count(DISTINCT category_format) AS n_formats,
       count(*) - count(DISTINCT category_id) AS n_repeated_ids,
       count(*) - count(DISTINCT display_order) AS n_repeated_orders,
       count(*) - count(category_family) AS n_without_family,
       count(*) - count(display_order) AS n_without_order,
       count(*) - count(category_format) AS n_without_format
FROM $dim_category
