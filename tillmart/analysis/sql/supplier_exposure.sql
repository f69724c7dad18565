WITH totals AS (
    SELECT provider_id, max(supplier) AS supplier, count(*) AS n_products,
           sum(floor(units_ty * 1e4 + 0.5)) / 1e4 AS supplier_units_ty,
           CAST(sum(value_ty) AS DECIMAL(28, 4)) AS supplier_value_ty,
           count(*) FILTER (WHERE class_order = 1) AS n_consolidated,
           count(*) FILTER (WHERE class_order = 2) AS n_leader_at_risk,
           count(*) FILTER (WHERE class_order = 3) AS n_emerging,
           count(*) FILTER (WHERE class_order = 4) AS n_lagging,
           count(*) FILTER (WHERE class_order IN (2, 4)) AS n_at_risk,
           CAST(sum(if(class_order = 2, value_ty, 0)) AS DECIMAL(28, 4)) AS leader_at_risk_value,
           CAST(sum(if(class_order = 4, value_ty, 0)) AS DECIMAL(28, 4)) AS lagging_value,
           CAST(sum(if(class_order IN (2, 4), value_ty, 0)) AS DECIMAL(28, 4)) AS at_risk_value
    FROM $product_records
    WHERE rank_ty IS NOT NULL
    GROUP BY provider_id
)
SELECT *,
       CAST(leader_at_risk_value AS DOUBLE) / nullif(supplier_value_ty, 0) AS leader_at_risk_share,
       CAST(lagging_value AS DOUBLE) / nullif(supplier_value_ty, 0) AS lagging_share,
       CAST(at_risk_value AS DOUBLE) / nullif(supplier_value_ty, 0) AS at_risk_share
FROM totals
