SELECT offense, CAST(sum(incident_count) AS BIGINT) AS incident_count FROM {{ filter_department }} GROUP BY offense
