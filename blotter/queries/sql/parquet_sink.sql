SELECT * FROM incident_counts
