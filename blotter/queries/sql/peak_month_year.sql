SELECT month_name, event_year, incident_count
FROM {{ monthly_totals }} JOIN {{ months }} USING (month_name)
ORDER BY incident_count DESC, month_position, event_year
LIMIT 1
