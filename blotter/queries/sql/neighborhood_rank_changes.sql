WITH ranked AS (
    SELECT neighborhood, event_year, CAST(sum(incident_count) AS BIGINT) AS incident_count,
        CAST(row_number() OVER (PARTITION BY event_year ORDER BY sum(incident_count) DESC, neighborhood) AS INT) AS rank
    FROM {{ filter_department }} GROUP BY neighborhood, event_year
), runs AS (
    SELECT neighborhood, event_year, event_year - row_number() OVER (PARTITION BY neighborhood ORDER BY event_year)
        AS run
    FROM ranked WHERE rank <= 10
), streaks AS (
    SELECT *, row_number() OVER (PARTITION BY neighborhood, run ORDER BY event_year) AS streak FROM runs
)
SELECT ranked.*, earlier.rank AS previous_rank, earlier.rank - ranked.rank AS places_gained,
    CAST(coalesce(streak, 0) AS INT) AS top10_streak
FROM ranked
LEFT JOIN streaks USING (neighborhood, event_year)
LEFT JOIN ranked AS earlier
    ON earlier.neighborhood = ranked.neighborhood AND earlier.event_year = CAST(ranked.event_year AS BIGINT) - 1
