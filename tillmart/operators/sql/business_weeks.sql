-- Every day of each year is listed, and a week's number is the count of Mondays since 1 January.
WITH reported AS (
    SELECT sale_date AS report_date FROM $prepare_history
    UNION SELECT forecast_date FROM $combine_scenarios
), days AS (
    SELECT year_label, unnest(range(make_date(year_label, 1, 1), make_date(year_label + 1, 1, 1),
                                    INTERVAL 1 DAY))::DATE AS report_date
    FROM (SELECT DISTINCT year(report_date)::INT AS year_label FROM reported)
), numbered AS (
    SELECT *, 1 + (count(*) FILTER (isodow(report_date) = 1 AND dayofyear(report_date) > 1)
                   OVER (PARTITION BY year_label ORDER BY report_date))::INT AS week_number
    FROM days
), spans AS (
    SELECT *, min(report_date) OVER w AS week_start, max(report_date) OVER w AS week_end,
           (count(*) OVER w)::INT AS n_days
    FROM numbered
    WINDOW w AS (PARTITION BY year_label, week_number)
)
SELECT report_date, printf('%d_W%02d', year_label, week_number) AS year_week_key,
       year_label, week_number,
       (dense_rank() OVER (PARTITION BY year_label ORDER BY week_number))::INT AS observed_number,
       year_label * 100 + week_number AS week_key, week_start, week_end,
       strftime(week_start, '%d/%m/%Y - ') || strftime(week_end, '%d/%m/%Y') AS week_label,
       n_days, n_days < 7 AS is_partial_week
FROM spans JOIN reported USING (report_date)
