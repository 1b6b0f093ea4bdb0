SELECT CAST(coalesce(sum(incident_count), 0) AS BIGINT) AS incident_count, count(*) AS fact_rows
FROM {{ filter_department }}
