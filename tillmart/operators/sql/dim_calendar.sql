WITH weeks AS (
    SELECT DISTINCT * EXCLUDE (report_date, observed_number, week_key) FROM $business_weeks
), days AS (
    SELECT day, strftime(day, '%Y%m%d')::INT AS day_key,
           quarter(day)::INT AS quarter_num, month(day)::INT AS month_num,
           ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
            'Octubre', 'Noviembre', 'Diciembre'][month(day)] AS name,
           strftime(day, '%Y%m')::INT AS month_key, strftime(day, '%Y-') || name[:3] AS label
    FROM (SELECT week_start AS day FROM weeks UNION SELECT week_end FROM weeks)
)
SELECT weeks.*, s.day_key AS week_start_key, e.day_key AS week_end_key,
       s.quarter_num AS quarter_start_num, 'Q' || s.quarter_num AS quarter_start_label,
       s.month_num AS month_start_num, s.name AS month_start_name,
       s.name[:3] AS month_start_short_name, s.month_key AS year_month_key_start,
       s.label AS year_month_label_start, s.month_key AS yearmonth_start,
       s.month_key AS yearmonth_start_num, s.label AS yearmonth_start_text,
       e.quarter_num AS quarter_end_num, 'Q' || e.quarter_num AS quarter_end_label,
       e.month_num AS month_end_num, e.name AS month_end_name,
       e.name[:3] AS month_end_short_name, e.month_key AS year_month_key_end,
       e.label AS year_month_label_end, e.month_key AS yearmonth_end,
       e.month_key AS yearmonth_end_num, e.label AS yearmonth_end_text,
       s.month_num != e.month_num AS crosses_month,
       s.quarter_num != e.quarter_num AS crosses_quarter,
       rank() OVER (PARTITION BY year_label ORDER BY week_number) = 1 AS is_first_week_of_year,
       rank() OVER (PARTITION BY year_label ORDER BY week_number DESC) = 1 AS is_last_week_of_year,
       campaigns.* EXCLUDE (year_week_key)
FROM weeks
JOIN $campaign_weeks AS campaigns USING (year_week_key)
JOIN days AS s ON s.day = week_start
JOIN days AS e ON e.day = week_end
