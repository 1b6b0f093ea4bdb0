SELECT nullif(COLUMNS(['neighborhood', 'month_name']), ''), event_year,
    nullif(COLUMNS(['offense', 'jurisdiction', 'weekday_name', 'time_band', 'department']), ''),
    nullif(COLUMNS(['robbery_victim', 'theft_victim']), ''),
    attempted_count, completed_count, incident_count
FROM incident_counts
