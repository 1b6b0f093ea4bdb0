WITH sides AS (
    SELECT *, 'before' AS side FROM {{ incident_fact }}
    UNION ALL
    SELECT *, 'after' FROM {{ incremental_fact_refresh }}
)
SELECT neighborhood, event_year, month_name,
    CAST(coalesce(sum(incident_count) FILTER (side = 'before'), 0) AS BIGINT) AS count_before,
    CAST(coalesce(sum(incident_count) FILTER (side = 'after'), 0) AS BIGINT) AS count_after,
    count_after - count_before AS count_change
FROM sides
WHERE department = 'MONTEVIDEO'
GROUP BY neighborhood, event_year, month_name
HAVING count_change <> 0
