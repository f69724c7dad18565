WITH years AS (
    SELECT DISTINCT year_label AS y,
           make_date(year_label, 11, 30)
               - ((isodow(make_date(year_label, 11, 30)) + 2) % 7)::INT AS last_friday
    FROM $business_weeks
), windows(year_label, campaign_priority, campaign_name, start_date, end_date) AS (
    SELECT y, 1, 'Black Friday', last_friday, last_friday FROM years
    UNION ALL SELECT y, 2, 'Cyber Monday', last_friday + 3, last_friday + 3 FROM years
    UNION ALL SELECT y, 3, 'Navidad', make_date(y, 12, 15), make_date(y, 12, 31) FROM years
    UNION ALL SELECT y, 4, 'Rebajas Invierno', make_date(y, 1, 1), make_date(y, 1, 15) FROM years
    UNION ALL SELECT y, 5, 'Rebajas Verano', make_date(y, 7, 1), make_date(y, 7, 15) FROM years
    UNION ALL SELECT y, 6, 'Prime Day', make_date(y, 7, 8), make_date(y, 7, 14) FROM years
    UNION ALL SELECT y, 7, 'Semana Santa', palm_sunday, palm_sunday + 7
              FROM years
              JOIN (VALUES (DATE '2024-03-24'), (DATE '2025-04-13'), (DATE '2026-03-29'))
                  AS holy(palm_sunday) ON year(palm_sunday) = y
    UNION ALL SELECT y, 8, 'Vuelta al cole', make_date(y, 9, 1), make_date(y, 9, 15) FROM years
    UNION ALL SELECT y, 9, 'San Valentín', make_date(y, 2, 10), make_date(y, 2, 14) FROM years
    UNION ALL SELECT y, 10, 'Agosto', make_date(y, 8, 1), make_date(y, 8, 31) FROM years
)
SELECT year_label, campaign_name,
       CASE WHEN campaign_priority IN (1, 2, 4, 5, 6) THEN 'Promoción comercial'
            WHEN campaign_priority = 10 THEN 'Estacionalidad'
            ELSE 'Campaña estacional' END AS campaign_group,
       campaign_priority, start_date, end_date
FROM windows
