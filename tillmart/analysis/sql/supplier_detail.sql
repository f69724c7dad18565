-- A supplier's figures are stored with each of its products, so nothing is joined on the supplier.
SELECT $_week_columns,
       $_record_columns,
       supplier_units_ty, supplier_value_ty, supplier_rank, supplier_share,
       supplier_cumulative_share, dependency, dependency_order,
       priority, priority_order, priority_reason, needs_review,
       n_products, n_consolidated, n_leader_at_risk, n_emerging, n_lagging, n_at_risk,
       leader_at_risk_value, lagging_value, at_risk_value,
       leader_at_risk_share, lagging_share, at_risk_share,
       top_product_id, top_product_name, top_product_category,
       top_product_units, top_product_value, top_product_share
FROM $compared_product_weeks AS w
LEFT JOIN $product_records AS p ON p.product_id = w.product_id
LEFT JOIN $product_supplier_figures AS s ON s.product_id = w.product_id
WHERE year_label = $this_year
