SELECT first(event_year ORDER BY incident_count DESC, event_year) AS busiest_year,
    max(incident_count) AS busiest_year_count,
    first(event_year ORDER BY incident_count, event_year) AS quietest_year, min(incident_count) AS quietest_year_count
FROM {{ yearly_totals }}
