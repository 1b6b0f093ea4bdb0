WITH clean AS (SELECT * FROM {{ clean_incidents }} WHERE department = 'MONTEVIDEO')
SELECT offense, event_hour, count(attempted) AS incident_count, count(*) FILTER (attempted = 'SI') AS attempted_count,
    100 * count(attempted) / sum(count(attempted)) OVER (PARTITION BY offense) AS share_pct,
    row_number() OVER (PARTITION BY offense ORDER BY count(attempted) DESC, event_hour) = 1 AS is_peak
FROM (SELECT DISTINCT offense FROM clean)
CROSS JOIN (SELECT CAST(range AS INT) AS event_hour FROM range(24))
LEFT JOIN clean USING (offense, event_hour)
GROUP BY offense, event_hour
