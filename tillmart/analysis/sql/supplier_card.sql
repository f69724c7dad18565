SELECT provider_id, s.supplier, country, region_name, supplier_type, s.lead_time_days_sim,
       min_order_sim, supplier_value_ty, supplier_share, supplier_rank, n_at_risk, at_risk_share,
       dependency, priority, priority_reason, needs_review
FROM $assessed_suppliers JOIN $dim_supplier AS s USING (provider_id)
