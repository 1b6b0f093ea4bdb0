WITH victims AS (
    SELECT 'robbery' AS victim_group, robbery_victim AS victim, * FROM {{ filter_department }}
    UNION ALL
    SELECT 'theft', theft_victim, * FROM {{ filter_department }}
)
SELECT victim_group, victim, event_year, CAST(sum(incident_count) AS BIGINT) AS incident_count,
    100 * sum(incident_count) / nullif(sum(sum(incident_count)) OVER (PARTITION BY victim_group, event_year), 0)
        AS share_pct,
    100 * sum(attempted_count) / nullif(sum(attempted_count + completed_count), 0) AS attempt_rate_pct
FROM victims
WHERE victim IS NOT NULL
GROUP BY victim_group, victim, event_year
