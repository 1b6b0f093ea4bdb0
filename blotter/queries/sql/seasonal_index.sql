WITH dated AS {{ capital_months }}, years AS (
    SELECT offense, event_year, sum(incident_count) AS of_year
    FROM dated
    WHERE event_year IN (SELECT event_year FROM dated GROUP BY event_year HAVING count(DISTINCT month_no) = 12)
    GROUP BY ALL HAVING of_year > 0
)
SELECT offense, month_no, count(*) AS year_count, avg(12 * coalesce(n, 0) / of_year) AS seasonal_index
FROM years
CROSS JOIN (SELECT DISTINCT month_no FROM {{ months }})
LEFT JOIN (SELECT offense, event_year, month_no, sum(incident_count) AS n FROM dated GROUP BY ALL)
    USING (offense, event_year, month_no)
GROUP BY offense, month_no
