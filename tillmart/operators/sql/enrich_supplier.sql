WITH stripped AS (
    SELECT match_key,
           trim(COLUMNS('cif|pais|ccaa|provincia|ciudad|tipo_proveedor'), $white_space)
    FROM $supplier_directory JOIN $match_keys ON name = provider_name_norm
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY provider_name_norm) = 1
), entries AS (
    SELECT match_key, true AS found,
           CASE WHEN COLUMNS(* EXCLUDE (match_key)) NOT IN ($missing_markers)
                THEN COLUMNS(* EXCLUDE (match_key)) END
    FROM stripped
)
SELECT member_id AS provider_id, member AS supplier, match_key, found IS TRUE AS matched,
       cif AS tax_id, coalesce(pais, 'España') AS country,
       coalesce(ccaa, if(country = 'España', 'No disponible', 'No aplica')) AS region_name,
       coalesce(provincia, 'No disponible') AS province, coalesce(ciudad, 'No disponible') AS city,
       CASE WHEN match_key LIKE '%MEDICAL%' THEN 'Especializado / medical'
            WHEN tipo_proveedor IS NOT NULL THEN tipo_proveedor
            WHEN country = 'España' THEN 'Distribuidor nacional'
            ELSE 'Distribuidor internacional' END AS supplier_type
FROM $surrogate_keys JOIN $match_keys ON name = member LEFT JOIN entries USING (match_key)
WHERE dimension = 'supplier'
