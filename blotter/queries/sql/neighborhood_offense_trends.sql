WITH points AS (
    SELECT [neighborhood, offense] AS series, month_start, coalesce(sum(incident_count), 0) AS incident_count
    FROM (SELECT DISTINCT neighborhood, offense FROM {{ capital_months }})
    CROSS JOIN {{ capital_calendar }}
    LEFT JOIN {{ capital_months }} USING (neighborhood, offense, month_start)
    GROUP BY ALL
)
SELECT series[1] AS neighborhood, series[2] AS offense, total AS incident_count, slope, intercept, r_squared
FROM {{ fitted_points }}
