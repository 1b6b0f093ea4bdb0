SELECT column_name, count(*) AS null_count, 100 * count(*) / (SELECT count(*) FROM incidents) AS null_pct
FROM {{ dedup_by_key }} UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
WHERE value IS NULL OR list_contains({{ markers }}, upper(trim(value, ' ')))
GROUP BY column_name
