WITH standard AS (
    SELECT upper(trim(COLUMNS(['neighborhood', 'month_name', 'offense', 'jurisdiction']), ' ')), event_year, attempted
    FROM {{ dedup_exact }}
)
SELECT neighborhood, month_name, event_year, offense, jurisdiction,
    count(*) FILTER (attempted = 1) AS attempted_count,
    count(*) FILTER (attempted IS DISTINCT FROM 1) AS completed_count,
    count(*) AS incident_count
FROM standard CROSS JOIN {{ markers }} AS known (markers)
WHERE offense NOT IN markers AND neighborhood NOT IN markers AND jurisdiction NOT IN markers
    AND event_year BETWEEN 2005 AND 2025 AND month_name IN (SELECT month_name FROM {{ months }})
GROUP BY ALL
