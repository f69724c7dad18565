-- DuckDB's upper() works letter by letter, so the sharp s is spelled out first.
SELECT name, regexp_replace(trim(upper(replace(name, 'ß', 'ss')), $white_space),
                            '[,' || $white_space || ']+', ' ', 'g') AS match_key
FROM (SELECT provider_name_norm AS name FROM $supplier_directory
      UNION SELECT member FROM $surrogate_keys)
