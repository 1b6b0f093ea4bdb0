WITH RECURSIVE observed AS (
    SELECT neighborhood, offense, time_band, sum(incident_count) AS n
    FROM {{ filter_department }} WHERE time_band IS NOT NULL AND incident_count > 0 GROUP BY ALL
), cells AS (
    SELECT neighborhood, offense, time_band, CAST(coalesce(n, 0) AS BIGINT) AS n
    FROM (SELECT DISTINCT neighborhood, offense FROM observed)
    JOIN (SELECT DISTINCT neighborhood, time_band FROM observed) USING (neighborhood)
    JOIN (SELECT DISTINCT offense, time_band FROM observed) USING (offense, time_band)
    LEFT JOIN observed USING (neighborhood, offense, time_band)
), fitting AS (
    SELECT *, 0 AS step, CAST(1 AS DOUBLE) AS fitted FROM cells
    UNION ALL
    SELECT neighborhood, offense, time_band, n, step + 1, fitted * sum(n) OVER pair / sum(fitted) OVER pair
    FROM fitting WHERE step < 30
    WINDOW pair AS (PARTITION BY
        CASE WHEN step % 3 <> 2 THEN neighborhood END,
        CASE WHEN step % 3 <> 1 THEN offense END,
        CASE WHEN step % 3 <> 0 THEN time_band END)
)
SELECT neighborhood, offense, time_band, n AS observed_count, fitted AS expected_count FROM fitting WHERE step = 30
