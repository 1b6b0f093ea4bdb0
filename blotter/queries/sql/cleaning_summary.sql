SELECT *, rows_in - rows_out AS rows_removed, 100 * (rows_in - rows_out) / nullif(rows_in, 0) AS removed_pct
FROM (SELECT (SELECT count(*) FROM incidents) AS rows_in, (SELECT count(*) FROM {{ clean_incidents }}) AS rows_out)
