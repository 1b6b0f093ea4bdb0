WITH RECURSIVE places AS (
    SELECT CASE WHEN 'null_jurisdiction' NOT IN failed THEN upper(trim(jurisdiction, ' ')) END AS jurisdiction,
        CASE WHEN 'null_neighborhood' NOT IN failed THEN upper(trim(neighborhood, ' ')) END AS neighborhood,
        count(*) AS n
    FROM {{ ruled_events }} WHERE upper(trim(department, ' ')) = 'MONTEVIDEO' GROUP BY ALL
), cells AS (
    SELECT cell.*, coalesce(j.n, 0) AS only_jurisdiction, coalesce(b.n, 0) AS only_neighborhood
    FROM places AS cell
    LEFT JOIN places AS j ON j.jurisdiction = cell.jurisdiction AND j.neighborhood IS NULL
    LEFT JOIN places AS b ON b.neighborhood = cell.neighborhood AND b.jurisdiction IS NULL
    WHERE cell.jurisdiction IS NOT NULL AND cell.neighborhood IS NOT NULL
), weights AS (
    SELECT *, 0 AS step, CAST(n AS DOUBLE) AS weight FROM cells
    UNION ALL
    SELECT jurisdiction, neighborhood, n, only_jurisdiction, only_neighborhood, step + 1,
        n + only_jurisdiction * weight / sum(weight) OVER (PARTITION BY jurisdiction)
            + only_neighborhood * weight / sum(weight) OVER (PARTITION BY neighborhood)
    FROM weights WHERE step < 10
)
SELECT jurisdiction, neighborhood, n AS observed_count, weight AS estimated_count FROM weights WHERE step = 10
