WITH leaders AS {{ top_neighborhoods }}
SELECT neighborhood, incident_count, incident_count - (SELECT incident_count FROM leaders WHERE rank = 2) AS gap
FROM leaders WHERE rank = 1
