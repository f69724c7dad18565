-- A number is taken apart into its significant digits and a power of ten.
WITH spellings AS (
    SELECT product_id AS raw_id, count(*) AS n_rows
    FROM (SELECT product_id FROM $daily_history
          UNION ALL SELECT product_id FROM $raw_forecasts
          UNION ALL SELECT product_id FROM $product_catalog)
    WHERE product_id IS NOT NULL
    GROUP BY product_id
), parsed AS (
    SELECT *,
           trim(raw_id, $white_space) AS txt,
           regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
           regexp_extract(txt, '\.([0-9]*)', 1) AS fraction,
           ltrim(regexp_extract(txt, '^[+-]?([0-9]*)', 1) || fraction, '0') AS digits,
           rtrim(digits, '0') AS significant,
           coalesce(try_cast(regexp_extract(txt, '[eE](.+)', 1) AS DOUBLE), 0)
               - length(fraction) + length(digits) - length(significant) AS zeros
    FROM spellings
)
SELECT raw_id,
       CASE WHEN txt IN ($missing_markers) THEN NULL
            WHEN is_number AND significant = '' THEN '0'
            WHEN is_number AND zeros BETWEEN 0 AND 18 - length(significant)
                THEN if(txt LIKE '-%', '-', '') || significant || repeat('0', zeros::INT)
            WHEN txt LIKE '%.0' THEN left(txt, -2)
            ELSE txt END AS product_id,
       n_rows
FROM parsed
