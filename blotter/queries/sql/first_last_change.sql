SELECT CASE WHEN len(totals) > 1 THEN first_year END AS base_year,
    CASE WHEN len(totals) > 1 THEN 100 * (totals[-1] - totals[1]) / nullif(totals[1], 0) END AS change_pct,
    CASE WHEN change_pct > 0 THEN 'AUMENTO' WHEN change_pct <= 0 THEN 'REDUCCION' END AS direction
FROM (SELECT min(event_year) AS first_year, list(incident_count ORDER BY event_year) AS totals FROM {{ yearly_totals }})
