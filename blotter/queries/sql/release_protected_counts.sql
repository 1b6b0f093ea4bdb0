-- Each row sinks from depth 7 until the rows still with it in its group reach five incidents.
WITH RECURSIVE sinking AS (
    SELECT 8 AS depth, false AS is_released, incident_count,
        [department, CAST(event_year AS VARCHAR), offense, jurisdiction, neighborhood, month_name, time_band] AS path
    FROM incident_counts
    WHERE incident_count > 0
    UNION ALL
    SELECT depth - 1, sum(incident_count) OVER (PARTITION BY path[:depth - 1]) >= 5, incident_count, path[:depth - 1]
    FROM sinking
    WHERE NOT is_released AND depth > 0
)
SELECT depth, path[1] AS department, CAST(path[2] AS INT) AS event_year, path[3] AS offense, path[4] AS jurisdiction,
    path[5] AS neighborhood, path[6] AS month_name, path[7] AS time_band,
    CAST(sum(incident_count) AS BIGINT) AS incident_count
FROM sinking
WHERE is_released
GROUP BY depth, path
