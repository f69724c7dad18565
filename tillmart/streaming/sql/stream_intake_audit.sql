WITH arrivals AS (
    SELECT loaded_at::DATE AS load_date, load_date - source_date > 1 AS is_late,
           CASE WHEN product_id IS NULL OR source_date IS NULL THEN 'no key'
                WHEN year(source_date) NOT IN (2023, 2024) OR source_date = '2024-02-29'
                    THEN 'out of period'
                WHEN product_id NOT IN (SELECT product_id FROM $catalog_universe) THEN 'unknown'
                ELSE 'accepted' END AS outcome
    FROM $clean_reports
    WHERE table_name = 'daily_history'
)
SELECT load_date, count(*) AS n_rows, count(*) FILTER (outcome = 'no key') AS n_no_key,
       count(*) FILTER (outcome = 'out of period') AS n_out_of_period,
       count(*) FILTER (outcome = 'unknown') AS n_unknown_product,
       count(*) FILTER (outcome = 'accepted') AS n_accepted,
       count(*) FILTER (outcome = 'accepted' AND is_late) AS n_late
FROM arrivals
GROUP BY load_date
