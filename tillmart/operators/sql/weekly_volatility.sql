WITH weeks AS (
    SELECT product_id, coalesce(sum(units::DECIMAL(18, 4)), 0) AS total
    FROM $prepare_history
    WHERE year(sale_date) = 2025
    GROUP BY product_id, date_trunc('week', sale_date - 1)
)
SELECT product_id, count(*) AS n_weeks, count(*) FILTER (total > 0) AS active_weeks,
       sum(total)::DOUBLE / count(*) AS weekly_mean,
       if(min(total) = max(total), 0, stddev_samp(total)) AS weekly_std,
       max(total)::DOUBLE AS weekly_max,
       weekly_std / nullif(weekly_mean, 0) AS cv,
       weekly_max / nullif(weekly_mean * active_weeks, 0) AS peak_share
FROM weeks
GROUP BY product_id
