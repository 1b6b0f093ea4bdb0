SELECT column_name,
    CASE WHEN value IS NULL THEN '(null)' WHEN trim(value, ' ') = '' THEN '(empty)'
        ELSE upper(trim(value, ' ')) END AS marker,
    count(*) AS value_count, greatest(count(DISTINCT value), 1) AS spelling_count
FROM incidents UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
WHERE value IS NULL OR list_contains({{ markers }}, upper(trim(value, ' ')))
GROUP BY column_name, marker
