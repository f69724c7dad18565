SELECT product_id, units_growth_ty, active_weeks, cv, peak_share,
       CASE WHEN active_weeks >= 10
                 AND (round(peak_share, 9) >= round(quantile_cont(peak_share, 0.75) OVER (), 9)
                      OR round(cv, 9) >= round(quantile_cont(cv, 0.75) OVER (), 9))
                THEN 'Estacional/Irregular'
            WHEN active_weeks >= 40 AND round(cv, 9) <= round(quantile_cont(cv, 0.25) OVER (), 9)
                THEN 'Estable'
            WHEN round(units_growth_ty, 9) > 0 THEN 'Creciente'
            ELSE 'Mixto' END AS profile
FROM $annual_metrics LEFT JOIN $weekly_volatility USING (product_id)
