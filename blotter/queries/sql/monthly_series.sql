SELECT make_date(event_year, month_no, 1) AS month_start, incident_count
FROM {{ monthly_totals }} JOIN {{ months }} USING (month_name)
WHERE month_name <> 'SETIEMBRE' AND event_year BETWEEN 1 AND 9999
