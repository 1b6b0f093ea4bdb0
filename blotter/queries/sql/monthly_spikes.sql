SELECT neighborhood, month_start, incident_count, s / 12 AS baseline_mean, sqrt(12 * q - s * s) / 12 AS baseline_stddev
FROM (
    SELECT *, count(*) OVER baseline AS months, sum(incident_count) OVER baseline AS s,
        sum(CAST(incident_count AS HUGEINT) * incident_count) OVER baseline AS q
    FROM {{ neighborhood_months }}
    WINDOW baseline AS (PARTITION BY neighborhood ORDER BY month_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
)
WHERE months = 12 AND incident_count >= 5 AND 12 * incident_count > s
    AND (12 * incident_count - s) * (12 * incident_count - s) > 9 * (12 * q - s * s)
