SELECT CAST(row_number() OVER () AS INT) AS row_no, *
FROM (SELECT * FROM incident_counts ORDER BY ALL NULLS LAST LIMIT 20)
