SELECT provider_id, supplier, dependency, lead_time_days_sim, lead_time_p75,
       rule_number, priority, priority_order, priority_reason, needs_review
FROM $assessed_suppliers
