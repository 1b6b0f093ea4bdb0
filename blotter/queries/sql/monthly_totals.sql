SELECT event_year, month_name, CAST(sum(incident_count) AS BIGINT) AS incident_count
FROM {{ filter_department }} GROUP BY event_year, month_name
