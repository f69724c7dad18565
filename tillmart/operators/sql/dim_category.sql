WITH matched AS (
    SELECT member_id, member, orden_categoria,
           trim(familia_categoria, $white_space) AS family,
           trim(formato_categoria, $white_space) AS form
    FROM $surrogate_keys LEFT JOIN $category_attributes ON categoria = member
    WHERE dimension = 'category'
)
SELECT member_id AS category_id, member AS category,
       if(family NOT IN ($missing_markers), family, 'No clasificada') AS category_family,
       coalesce(orden_categoria,
                coalesce(max(orden_categoria) OVER (), 0)
                    + count(*) FILTER (orden_categoria IS NULL) OVER (ORDER BY member))::INT
           AS display_order,
       if(form NOT IN ($missing_markers), form, 'Mixto / No dominante') AS category_format
FROM matched
