-- Cells are compared as text; adding zero keeps -0.0 from counting apart from 0.0.
-- The outer joins give an empty table one row that is not present, so its columns are still listed.
WITH calendar AS (
    FROM (SELECT 'dim_calendar' AS table_name)
    LEFT JOIN (SELECT true AS present, COLUMNS(*)::TEXT FROM $dim_calendar) ON true
), products AS (
    FROM (SELECT 'dim_product' AS table_name)
    LEFT JOIN (SELECT true AS present, COLUMNS(*)::TEXT
               FROM (SELECT * REPLACE (pack_size + 0 AS pack_size) FROM $dim_product)) ON true
), suppliers AS (
    FROM (SELECT 'dim_supplier' AS table_name)
    LEFT JOIN (SELECT true AS present, COLUMNS(*)::TEXT FROM $dim_supplier) ON true
), categories AS (
    FROM (SELECT 'dim_category' AS table_name)
    LEFT JOIN (SELECT true AS present, COLUMNS(*)::TEXT FROM $dim_category) ON true
), cells AS (
    FROM calendar UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, present)))
    UNION ALL
    FROM products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, present)))
    UNION ALL
    FROM suppliers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, present)))
    UNION ALL
    FROM categories
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, present)))
)
SELECT table_name, column_name, count(present) AS n_rows, count(cell) AS n_filled,
       count(DISTINCT cell) AS n_distinct, n_filled - n_distinct AS n_repeats,
       CASE WHEN regexp_matches(column_name, '^(is|crosses)_')
            THEN count(*) FILTER (cell = 'true') END AS n_true
FROM cells
GROUP BY table_name, column_name
