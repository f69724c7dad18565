-- This year's suppliers with their dependency, exposure and review priority.
WITH figures AS (
    SELECT e.*, supplier_rank, supplier_share, supplier_cumulative_share,
           dependency, dependency_order, lead_time_days_sim,
           round(leader_at_risk_share, 9) AS leaders, round(at_risk_share, 9) AS at_risk,
           (SELECT CAST(percentile_disc($slow_lead_time_quantile)
                        WITHIN GROUP (ORDER BY lead_time_days_sim) AS INT)
            FROM $supplier_ranks
            WHERE year_label = $this_year) AS lead_time_p75
    FROM $supplier_exposure AS e
    JOIN $supplier_dependency AS d ON d.provider_id = e.provider_id
    JOIN $dim_proveedor AS s ON s.provider_id = e.provider_id
), ruled AS (
    SELECT *, CASE WHEN dependency_order = 1 AND leaders >= $leaders_at_risk THEN 1
                   WHEN dependency_order = 1 AND at_risk >= $severe_risk THEN 2
                   WHEN dependency_order = 1 AND at_risk >= $high_risk
                        AND lead_time_days_sim >= lead_time_p75 THEN 3
                   WHEN leaders > 0 THEN 4
                   WHEN dependency_order = 1 AND at_risk >= $notable_risk THEN 5
                   WHEN dependency_order = 2 AND at_risk >= $high_risk THEN 6
                   WHEN dependency_order = 2 AND lead_time_days_sim >= lead_time_p75 THEN 7
                   ELSE 8 END AS rule_number
    FROM figures
)
SELECT ruled.*, priority, priority_reason, priority = 'Alta' AS needs_review,
       CASE priority WHEN 'Alta' THEN 1 WHEN 'Media' THEN 2 ELSE 3 END AS priority_order
FROM ruled
JOIN (VALUES $priority_wording) AS wording(rule_number, priority, priority_reason)
    ON wording.rule_number = ruled.rule_number
