SELECT CAST(row_number() OVER (ORDER BY sum(incident_count) DESC, neighborhood) AS INT) AS rank,
    neighborhood, CAST(sum(incident_count) AS BIGINT) AS incident_count
FROM {{ filter_department }}
GROUP BY neighborhood
QUALIFY rank <= 10
