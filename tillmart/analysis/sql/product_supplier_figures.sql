SELECT product_id, p.provider_id, supplier_units_ty, s.supplier_value_ty, supplier_rank,
       supplier_share, supplier_cumulative_share, dependency, dependency_order,
       priority, priority_order, priority_reason, needs_review,
       n_products, n_consolidated, n_leader_at_risk, n_emerging, n_lagging, n_at_risk,
       leader_at_risk_value, lagging_value, at_risk_value,
       leader_at_risk_share, lagging_share, at_risk_share,
       top_product_id, top_product_name, top_product_category,
       top_product_units, top_product_value, top_product_share
FROM $dim_producto AS p
LEFT JOIN $assessed_suppliers AS s ON s.provider_id = p.provider_id
LEFT JOIN $supplier_concentration AS c ON c.provider_id = p.provider_id
