SELECT *,
    CASE WHEN count(*) OVER twelve = 12 THEN CAST(sum(incident_count) OVER twelve AS BIGINT) END AS rolling_12_count,
    100 * (incident_count - lag(incident_count, 12) OVER along) / nullif(lag(incident_count, 12) OVER along, 0)
        AS year_change_pct
FROM {{ neighborhood_months }}
WINDOW along AS (PARTITION BY neighborhood ORDER BY month_start), twelve AS (along ROWS 11 PRECEDING)
