-- Every neighborhood's incidents in every month of the calendar.
SELECT neighborhood, month_start, CAST(coalesce(sum(incident_count), 0) AS BIGINT) AS incident_count
FROM (SELECT DISTINCT neighborhood FROM {{ capital_months }})
CROSS JOIN {{ capital_calendar }}
LEFT JOIN {{ capital_months }} USING (neighborhood, month_start)
GROUP BY ALL
