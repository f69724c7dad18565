WITH terms(supplier_type, lo, hi, orders) AS (VALUES
    ('Fabricante nacional', 3, 5, [150, 250, 350]),
    ('Distribuidor nacional', 4, 6, [200, 300, 500]),
    ('Especializado / medical', 5, 7, [120, 240, 360]),
    ('Fabricante internacional', 7, 10, [400, 600, 800]),
    ('Distribuidor internacional', 9, 14, [500, 750, 1000])
), hashed AS (
    SELECT *, list_sum([unicode(c) FOR c IN string_split(provider_id, '')])::INT AS h
    FROM $enrich_supplier
)
SELECT hashed.* EXCLUDE (match_key, matched, h),
       coalesce(lo + h % (hi - lo + 1), 4 + h % 4) AS lead_time_days_sim,
       coalesce(orders, [200, 300, 500])[h % 3 + 1]::DECIMAL(18, 2) AS min_order_sim
FROM hashed LEFT JOIN terms USING (supplier_type)
