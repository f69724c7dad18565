SELECT count(*) AS n_suppliers, count(*) - count(DISTINCT provider_id) AS n_repeated_ids,
       count(COLUMNS(* EXCLUDE (provider_id, supplier))) AS 'n_with_\0',
       count(DISTINCT country) AS n_countries, count(DISTINCT supplier_type) AS n_supplier_types
FROM $dim_supplier
