SELECT count(*) AS rows_before,
    count(*) FILTER (department = 'MONTEVIDEO') AS rows_after,
    count(*) FILTER (department IS DISTINCT FROM 'MONTEVIDEO') AS rows_removed
FROM incident_counts
