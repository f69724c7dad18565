WITH lines AS (
    SELECT ids.product_id, nombre AS product_name, marca AS brand, proveedor AS supplier,
           categoria AS category, cluster_catalogo AS catalog_cluster, ean13, uom, pack_size,
           precio_medio, is_outlier
    FROM $product_catalog AS c JOIN $normalize_product_ids AS ids ON c.product_id = ids.raw_id
    WHERE ids.product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ids.product_id ORDER BY line_no) = 1
), stripped AS (
    SELECT product_id, precio_medio, is_outlier,
           trim(COLUMNS(* EXCLUDE (product_id, precio_medio, is_outlier)), $white_space)
    FROM lines
), cleaned AS (
    SELECT product_id, precio_medio, is_outlier,
           CASE WHEN COLUMNS(* EXCLUDE (product_id, precio_medio, is_outlier))
                     NOT IN ($missing_markers)
                THEN COLUMNS(* EXCLUDE (product_id, precio_medio, is_outlier)) END
    FROM stripped
)
SELECT product_id, product_name, brand, supplier, category, catalog_cluster, ean13, uom,
       if(isfinite(precio_medio), precio_medio::TEXT, NULL)::DECIMAL(18, 4) AS catalog_price,
       CASE WHEN regexp_full_match(pack_size, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(pack_size AS DOUBLE) END AS pack_size,
       is_outlier
FROM cleaned
