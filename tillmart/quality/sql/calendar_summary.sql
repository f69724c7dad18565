SELECT count(*) AS n_weeks, count(DISTINCT year_label) AS n_years,
       min(week_start) AS first_date, max(week_end) AS last_date,
       count(*) FILTER (n_days < 7) AS n_partial_weeks,
       count(*) - count(DISTINCT year_week_key) AS n_repeated_keys,
       (SELECT count(*) FROM $campaign_weeks WHERE campaign_priority < 999) AS n_campaign_weeks,
       count(nullif(COLUMNS('^is_(.*)_week$$'), false)) AS 'n_\1_weeks',
       count(DISTINCT campaign_name) AS n_primary_campaigns
FROM (SELECT * EXCLUDE (is_partial_week, is_campaign_week) FROM $dim_calendar)
