SELECT count(*) AS n_rows, count(DISTINCT product_id) AS n_products,
       count(DISTINCT year_week_key) AS n_weeks,
       min(week_start) AS first_date, max(week_end) AS last_date,
       coalesce(sum(COLUMNS('_units$$')::DECIMAL(18, 4)), 0)::DOUBLE,
       coalesce(sum(COLUMNS('(actual|base)_value$$')), 0)::DECIMAL(28, 4),
       count(*) FILTER (n_days < 7) AS n_partial_rows,
       count(*) FILTER (year(week_start) != year_label) AS n_cross_year_rows
FROM $weekly_fact
