SELECT neighborhood,
    CAST(row_number() OVER (PARTITION BY neighborhood ORDER BY n DESC, weekday_name, time_band) AS INT) AS rank,
    weekday_name, time_band, CAST(n AS BIGINT) AS incident_count,
    100 * n / nullif(sum(n) OVER (PARTITION BY neighborhood), 0) AS share_pct
FROM (
    SELECT neighborhood, weekday_name, time_band, sum(incident_count) AS n
    FROM {{ filter_department }}
    WHERE time_band IS NOT NULL AND weekday_name <> 'DESCONOCIDO'
    GROUP BY ALL
)
QUALIFY rank <= 3
