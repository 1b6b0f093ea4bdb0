SELECT * FROM incident_counts WHERE department = 'MONTEVIDEO'
