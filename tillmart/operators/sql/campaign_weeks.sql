WITH touched AS (
    SELECT year_week_key, list(coalesce(campaign_name, '')) AS names,
           min({'priority': coalesce(campaign_priority, 999),
                'name': coalesce(campaign_name, 'No campaña'),
                'kind': coalesce(campaign_group, 'No campaña')}) AS main
    FROM $business_weeks
    LEFT JOIN $campaign_windows ON week_start <= end_date AND start_date <= week_end
    GROUP BY year_week_key
)
SELECT year_week_key,
       'Black Friday' IN names AS is_black_friday_week,
       'Cyber Monday' IN names AS is_cyber_monday_week,
       'Navidad' IN names AS is_navidad_week,
       'Rebajas Invierno' IN names AS is_rebajas_invierno_week,
       'Rebajas Verano' IN names AS is_rebajas_verano_week,
       'San Valentín' IN names AS is_san_valentin_week,
       'Vuelta al cole' IN names AS is_vuelta_al_cole_week,
       'Agosto' IN names AS is_agosto_week,
       'Prime Day' IN names AS is_prime_day_week,
       'Semana Santa' IN names AS is_semana_santa_week,
       main.priority < 999 AS is_campaign_week,
       main.name AS campaign_name, main.kind AS campaign_group, main.priority AS campaign_priority
FROM touched
